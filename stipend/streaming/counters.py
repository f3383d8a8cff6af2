"""Streams that maintain beneficiary counts. Late data is always accepted, so none has a watermark.

Each counter is a `CounterSpec`, which accounts for new municipalities, id changes and merged
persons between batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stipend import defaults
from stipend.functions.bits import bit_mask
from stipend.operators.counters import PAIR_KEY
from stipend.operators.joins import prefilter_by_keys
from stipend.operators.selection import join_municipalities, filter_reference_year
from stipend.plans import steps, tallies
from stipend.plans.counter_upkeep import add_counter
from stipend.sources.warehouse import Transaction, Snapshot, Warehouse
from stipend.streaming.loads import stream_checked_append
from stipend.streaming.sink import start_stream

BENEFICIARY_COUNTS_TABLE = tallies.BENEFICIARY_COUNTER.counts
NEW_PERSON_COUNTS_TABLE = tallies.NEW_PERSON_COUNTER.counts
DEPENDENCY_COUNTS_TABLE = tallies.build_dependency_counter(
    defaults.CONTINUOUS_MONTHS
).counts
DEPENDENCY_YEAR = "dependency_year"


def _filter_countable_payments(snapshot: Snapshot, payments: DataFrame) -> DataFrame:
    """Return the payments with a non-null `person_id` and an existing municipality."""
    municipality_ids = snapshot.read("municipalities").select("municipality_id")
    return join_municipalities(
        payments.filter(F.col("person_id").isNotNull()), municipality_ids
    )


def stream_live_counter(
    warehouse: Warehouse, payments: DataFrame, *, interval: str | None = None
) -> StreamingQuery:
    """Insert incoming payments and increment the counter stored in the municipality table.

    Adds the incrementally maintained counter if needed, then runs `stream_checked_append`.
    After each batch, lookups and medians are consistent with the stored payments.
    """
    if steps.COUNTED_PAIRS_TABLE not in warehouse.tables:
        add_counter(warehouse, keep_current=True)
    return stream_checked_append(warehouse, payments, interval=interval)


def stream_beneficiary_counts(
    warehouse: Warehouse, payments: DataFrame, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain `beneficiary_counts`, the stream's distinct person count per municipality.

    The payments themselves are not stored. For all-time counts, backfill the stream with
    historical payments first.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        tallies.BENEFICIARY_COUNTER.record(txn, _filter_countable_payments(txn, batch))

    return start_stream(
        payments.select(*PAIR_KEY),
        warehouse,
        BENEFICIARY_COUNTS_TABLE,
        process_batch,
        interval,
    )


def stream_new_person_counts(
    warehouse: Warehouse,
    registrations: DataFrame,
    payments: DataFrame,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `new_person_counts`, the number of new persons first paid in each municipality.

    A person is new if they are not in the person table when their registration arrives. A payment
    may arrive before the registration. A late-arriving payment for an earlier month reassigns the
    person to that payment's municipality.
    """
    registration_events = registrations.select(
        "person_id", F.lit(True).alias("registered")
    )
    payment_events = payments.select(*PAIR_KEY, "reference_month")

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        registered_ids = batch.filter("registered").select("person_id").dropna()
        existing_persons = prefilter_by_keys(
            txn.read("persons"), registered_ids, "person_id"
        )
        new_ids = registered_ids.distinct().join(
            existing_persons, "person_id", "left_anti"
        )
        facts = _filter_countable_payments(txn, batch).unionByName(
            new_ids, allowMissingColumns=True
        )
        tallies.NEW_PERSON_COUNTER.record(txn, facts)

    events = payment_events.unionByName(registration_events, allowMissingColumns=True)
    return start_stream(
        events, warehouse, NEW_PERSON_COUNTS_TABLE, process_batch, interval
    )


def stream_continuous_dependency(
    warehouse: Warehouse,
    payments: DataFrame,
    *,
    year: int = defaults.YEAR,
    months: int = defaults.CONTINUOUS_MONTHS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `dependency_counts`, person counts per municipality by months paid in `year`.

    Counts all paid persons, those paid for exactly `months` months and those paid for more.
    Restarting with a different `year` or `months` raises `ValueError`.
    """
    parameters = {DEPENDENCY_YEAR: year, tallies.CONTINUOUS_MONTHS: months}
    for name, value in parameters.items():
        if warehouse.marks.get(name, value) != value:
            raise ValueError(
                f"this stream was started with {name} {warehouse.marks[name]}"
            )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.marks.update(parameters)
        tallies.build_dependency_counter(months).record(
            txn, _filter_countable_payments(txn, batch)
        )

    month_mask = bit_mask(F.month("reference_month")).alias("months")
    year_payments = filter_reference_year(payments, year).select(*PAIR_KEY, month_mask)
    return start_stream(
        year_payments, warehouse, DEPENDENCY_COUNTS_TABLE, process_batch, interval
    )
