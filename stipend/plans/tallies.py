"""Person counts per municipality, maintained incrementally instead of recomputed.

Each counter is backed by a ledger table holding the state of every (municipality, person) pair.
Any ledger change, whether a payment batch, an id change or a delete, applies a delta to the
counts: the affected persons' new contributions minus their previous ones. The ledger and counts
are committed atomically, so they cannot drift apart.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipend.operators.counters import COUNTER_COLUMN, PAIR_KEY, first_payment
from stipend.operators.joins import semi_join
from stipend.session import run_concurrently
from stipend.sources.scratch import materialize
from stipend.sources.warehouse import Transaction, Snapshot

CONTINUOUS_MONTHS = "continuous_months"


@dataclass(frozen=True)
class CounterSpec:
    """Defines how the `counts` table is derived from the `ledger` table.

    `merge` maps columns to the SQL aggregates that reduce the ledger to one row per municipality
    and person. `contributions` maps all ledger rows of a set of persons to a `municipality_id` and
    additive measures. If `every_municipality` is set, `counts` has a row per stored municipality.
    """

    counts: str
    ledger: str
    merge: dict[str, str]
    contributions: Callable[[DataFrame], DataFrame]
    every_municipality: bool = True

    def merged(self, facts: DataFrame) -> DataFrame:
        """Aggregate `facts` to one ledger row per municipality and person."""
        agg_exprs = [
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in self.merge.items()
        ]
        return (
            facts.groupBy(*PAIR_KEY).agg(*agg_exprs)
            if agg_exprs
            else facts.select(*PAIR_KEY).distinct()
        )

    def record(self, draft: Transaction, facts: DataFrame) -> None:
        """Append the ledger rows that `facts` adds or changes, and update the counts."""
        facts = materialize(self.merged(facts))
        ledger = draft.read_or_empty(self.ledger, facts.schema)
        before = materialize(self.merged(semi_join(ledger, facts, "person_id")))
        after = self.merged(before.unionByName(facts))
        run_concurrently(
            draft.spark,
            lambda: draft.append(self.ledger, after.subtract(before)),
            lambda: self.adjust(draft, before, after),
        )

    def adjust(self, draft: Transaction, before: DataFrame, after: DataFrame) -> None:
        """Update the counts by the delta between two versions of the same persons' ledger rows."""
        increments = self.contributions(after)
        decrements = self.contributions(before)
        key, *measure_cols = increments.columns
        current_counts = draft.read_or_empty(self.counts, increments.schema).select(
            key, *measure_cols
        )
        counts = (
            current_counts.union(increments)
            .union(decrements.select(key, *(-F.col(name) for name in measure_cols)))
            .groupBy(key)
            .agg(*(F.sum(name).alias(name) for name in measure_cols))
        )
        if self.every_municipality:
            municipalities = draft.read("municipalities").drop(*measure_cols)
            counts = municipalities.join(counts, key, "left").fillna(0, measure_cols)
        draft.replace(self.counts, counts)


def _beneficiary_contributions(pairs: DataFrame) -> DataFrame:
    return pairs.select("municipality_id", F.lit(1).alias(COUNTER_COLUMN))


def _new_person_contributions(facts: DataFrame) -> DataFrame:
    """Count each registered person in the municipality of their first payment.

    A row with a null `municipality_id` marks the person as registered.
    """
    persons = facts.groupBy("person_id").agg(
        F.bool_or(F.isnull("municipality_id")).alias("registered"),
        first_payment().alias("first"),
    )
    return _beneficiary_contributions(
        persons.filter("registered").select("first.municipality_id").dropna()
    )


def _dependency_contributions(pairs: DataFrame, months: int) -> DataFrame:
    months_paid = F.bit_count("months")
    return pairs.select(
        "municipality_id",
        F.lit(1).alias("total_persons"),
        (months_paid == months).cast("int").alias("continuous_persons"),
        (months_paid > months).cast("int").alias("longer_persons"),
    )


STORED_COUNTER = CounterSpec(
    "municipalities", "counted_pairs", {}, _beneficiary_contributions
)
BENEFICIARY_COUNTER = CounterSpec(
    "beneficiary_counts", "streamed_pairs", {}, _beneficiary_contributions
)
NEW_PERSON_COUNTER = CounterSpec(
    "new_person_counts",
    "streamed_first_payments",
    {"reference_month": "min"},
    _new_person_contributions,
)


def build_dependency_counter(months: int) -> CounterSpec:
    """Build a counter of all persons, those paid for exactly `months` months, and those for more.

    The ledger's `months` column is a bitmask of paid months.
    """
    contributions = partial(_dependency_contributions, months=months)
    return CounterSpec(
        "dependency_counts",
        "streamed_months",
        {"months": "bit_or"},
        contributions,
        False,
    )


def get_maintained_counters(snapshot: Snapshot) -> list[CounterSpec]:
    """Return the counters whose ledger table exists in `snapshot`."""
    months = snapshot.marks.get(CONTINUOUS_MONTHS, 0)
    counters = (
        STORED_COUNTER,
        BENEFICIARY_COUNTER,
        NEW_PERSON_COUNTER,
        build_dependency_counter(months),
    )
    return [counter for counter in counters if counter.ledger in snapshot.tables]


@contextmanager
def adjusting(draft: Transaction, keys: DataFrame) -> Iterator[None]:
    """Update each counter on exit to reflect the block's changes to ledger rows matching `keys`."""
    initial_snapshot = draft.pinned()
    yield
    for counter in get_maintained_counters(draft):
        if draft.parts(counter.ledger) != initial_snapshot.parts(counter.ledger):
            ledgers = [
                snapshot.read(counter.ledger) for snapshot in (initial_snapshot, draft)
            ]
            affected_persons = keys
            if "person_id" not in keys.columns:
                affected_persons = materialize(
                    semi_join(ledgers[0], keys, *keys.columns)
                )
            versions = (
                counter.merged(semi_join(ledger, affected_persons, "person_id"))
                for ledger in ledgers
            )
            counter.adjust(draft, *versions)
