"""Stage the rows of all periods in one write, then commit them one period at a time.

Mistyped dates can produce thousands of periods. Each adds a small file but no extra Spark job.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stipend.operators.counters import COUNTER_COLUMN, PAIR_KEY
from stipend.operators.joins import prefilter_by_keys
from stipend.plans import steps
from stipend.session import run_concurrently
from stipend.sources.warehouse import Transaction

MUNICIPALITIES = "municipalities"


class PeriodBatches:
    """Staged rows partitioned by an integer `period`, one of the ascending `periods`.

    The rows are derived from the tables of `txn`, which must not change until all are committed.
    """

    def __init__(self, txn: Transaction, periods: Sequence[int]):
        self._draft, self._periods = txn, periods
        self._additions: dict[str, dict[int, str]] = {}
        self._counters: dict[int, str] = {}

    def add(self, **inserts: DataFrame) -> dict[str, DataFrame]:
        """Stage rows for the named tables, assigning new payment ids, and return them as written."""
        jobs = (partial(self._add, table, df) for table, df in inserts.items())
        return dict(zip(inserts, run_concurrently(self._draft.spark, *jobs)))

    def _add(self, table: str, df: DataFrame) -> DataFrame:
        txn = self._draft
        if table not in txn.tables:
            txn.create(table, df.drop("period").schema)
        if table == "payments":
            with steps.numbering(txn, df) as with_ids:
                self._additions[table] = txn.write_ahead(table, with_ids)
        else:
            self._additions[table] = txn.write_ahead(table, df)
        return self._written(table, self._additions[table])

    def _written(self, table: str, parts: dict[int, str]) -> DataFrame:
        df = self._draft.read_parts(table, list(parts.values()))
        period = F.substring_index("part", "_", -1).cast("int")
        return df.withColumn("period", period).drop("part")

    def count_first_payments(self, payments: DataFrame) -> DataFrame:
        """Stage and return the municipality table with counters as of each period's `payments`."""
        counted_pairs = prefilter_by_keys(
            self._draft.read(steps.COUNTED_PAIRS_TABLE), payments, *PAIR_KEY
        )
        first_periods = payments.groupBy(*PAIR_KEY).agg(F.min("period").alias("period"))
        new_pairs = self._add(
            steps.COUNTED_PAIRS_TABLE,
            first_periods.join(counted_pairs, list(PAIR_KEY), "left_anti"),
        )
        staged = self._written(MUNICIPALITIES, self._additions.get(MUNICIPALITIES, {}))
        municipalities = self._draft.read(MUNICIPALITIES).unionByName(
            staged, allowMissingColumns=True
        )
        all_periods = F.explode(
            F.from_json(F.lit(str(list(self._periods))), "array<int>")
        )
        running_total = F.sum("count").over(
            Window.partitionBy("municipality_id").orderBy("period")
        )
        join_keys = ["municipality_id", "period"]
        versions = (
            municipalities.withColumnRenamed("period", "since")
            .withColumn("period", all_periods)
            .filter("since IS NULL OR since <= period")
            .join(new_pairs.groupBy(join_keys).count(), join_keys, "left")
            .withColumn(
                COUNTER_COLUMN, F.col(COUNTER_COLUMN) + F.zeroifnull(running_total)
            )
        )
        self._counters = self._draft.write_ahead(
            MUNICIPALITIES, versions.hint("rebalance", "period")
        )
        return self._written(MUNICIPALITIES, self._counters)

    def hand_over(self, txn: Transaction, period: int) -> None:
        """Register one period's staged parts with the transaction that commits them."""
        for table, parts in self._additions.items():
            if period in parts:
                txn.adopt(table, parts[period])
        if period in self._counters:
            txn.adopt(MUNICIPALITIES, self._counters[period], alone=True)
