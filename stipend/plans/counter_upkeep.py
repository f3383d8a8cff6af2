"""Add the beneficiary counter to the municipality table and keep it up to date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stipend.operators import counters
from stipend.operators.counters import COUNTER_COLUMN
from stipend.operators.inserts import INSERTED
from stipend.plans import steps
from stipend.plans.changes import append_rows
from stipend.plans.instalments import PeriodBatches
from stipend.plans.loads import load_star
from stipend.reports.headcounts import counter_readings
from stipend.schema import NEW_PAYMENTS, PAYMENTS
from stipend.sources.extract_files import read_extract_files
from stipend.sources.scratch import materialize, scratch_table
from stipend.sources.tables import empty_table
from stipend.sources.warehouse import Snapshot, Warehouse

WEEKLY_LOG = "weekly_log"


def add_counter(
    warehouse: Warehouse, *, backfill: bool = True, keep_current: bool = False
) -> None:
    """Add a counter of distinct paid persons to each municipality, set to 0 without `backfill`.

    With `keep_current`, the counted person-municipality pairs are also stored. Every job that
    changes payments then updates the counter in the same transaction, like a database trigger.
    """
    history = (
        warehouse.read("payments")
        if backfill
        else empty_table(warehouse.spark, PAYMENTS)
    )
    pairs = counters.distinct_paid_pairs(history)
    with warehouse.change() as txn:
        txn.drop(steps.COUNTED_PAIRS_TABLE)
        txn.drop(steps.CREDITED_PERSONS_TABLE)
        if keep_current:
            pairs = txn.append(steps.COUNTED_PAIRS_TABLE, pairs)
        initialized = counters.add_counter(txn.read("municipalities"))
        txn.replace("municipalities", counters.increment_counters(initialized, pairs))


def count_first_payments(warehouse: Warehouse, new_payments: DataFrame) -> DataFrame:
    """Increment counters for a batch's new person-municipality pairs, without storing its payments.

    Returns each municipality's counter before and after. The operation is idempotent.
    """
    _require_counter_maintenance(warehouse)
    before = _read_counters(warehouse, "count_before")
    with warehouse.change() as txn:
        steps.count_first_payments(txn, new_payments)
    added = (F.col(COUNTER_COLUMN) - F.col("count_before")).alias("added")
    counts = before.join(_read_counters(warehouse, COUNTER_COLUMN), "municipality_id")
    return counts.select(*before.columns, added, COUNTER_COLUMN)


def count_new_persons(
    warehouse: Warehouse, new_persons: DataFrame, new_payments: DataFrame
) -> None:
    """Count each person not yet stored in the municipality of their first new payment.

    Must run before the batch's persons are inserted. Counted persons are recorded together with
    the counter, so resubmitting a person never counts them twice.
    """
    if steps.COUNTED_PAIRS_TABLE in warehouse.tables:
        raise ValueError(
            "this counter already follows first payments and would count them twice"
        )
    with warehouse.change() as txn:
        municipalities = txn.read("municipalities")
        existing_ids = txn.read("persons").select("person_id")
        known_ids = existing_ids.union(
            txn.read_or_empty(steps.CREDITED_PERSONS_TABLE, existing_ids.schema).select(
                "person_id"
            )
        )
        new_pairs = counters.new_person_credits(
            municipalities, known_ids, new_persons, new_payments
        )
        new_pairs = txn.append(steps.CREDITED_PERSONS_TABLE, new_pairs)
        txn.replace(
            "municipalities", counters.increment_counters(municipalities, new_pairs)
        )


def repair_counter(
    warehouse: Warehouse, payments: DataFrame | None = None
) -> DataFrame:
    """Recompute every counter from `payments`, which defaults to the stored payments.

    Returns the municipalities whose counter had drifted.
    """
    with warehouse.change() as txn:
        municipalities = txn.read("municipalities")
        payments = txn.read("payments") if payments is None else payments
        if steps.COUNTED_PAIRS_TABLE in txn.tables:
            payments = txn.replace(
                steps.COUNTED_PAIRS_TABLE, counters.distinct_paid_pairs(payments)
            )
        drift = materialize(counters.counter_drift(municipalities, payments))
        deltas = drift.withColumnRenamed("drift", "step")
        txn.replace(
            "municipalities", counters.apply_counter_deltas(municipalities, deltas)
        )
    return drift


def insert_weekly(
    warehouse: Warehouse, persons: DataFrame, payments: DataFrame
) -> DataFrame:
    """Insert persons, then payments in one batch per week of entry, oldest first.

    Each batch is committed with its updated counters and its `weekly_log` rows. Returns those log
    rows: one per week and municipality with accepted payments, holding the payment count and the
    stored counter before and after the batch.
    """
    _require_counter_maintenance(warehouse)
    week_start = F.unix_date(F.trunc(F.to_date("entered_at"), "week"))
    with warehouse.change() as txn:
        steps.insert_persons(txn, persons)
        validated = steps.validate_incoming_payments(
            txn, payments, required=NEW_PAYMENTS.names
        )
        with scratch_table(validated) as incoming:
            is_inserted = F.col("outcome") == INSERTED
            steps.quarantine(
                txn, steps.REJECTED_PAYMENTS_TABLE, incoming.filter(~is_inserted)
            )
            accepted = incoming.filter(is_inserted).withColumn("period", week_start)
            # Safe to collect: one value per calendar week, regardless of the number of payments.
            weeks = sorted(accepted.agg(F.collect_set("period")).first()[0])
            batches = PeriodBatches(txn, weeks)
            staged_payments = batches.add(payments=accepted)["payments"]
        log = _build_weekly_log(
            txn, staged_payments, batches.count_first_payments(staged_payments)
        )
        log = batches.add(**{WEEKLY_LOG: log.hint("rebalance", "period")})[WEEKLY_LOG]
    for week in weeks:
        with warehouse.change() as txn:
            batches.hand_over(txn, week)
    return log.drop("period")


def _build_weekly_log(
    initial: Snapshot, payments: DataFrame, weekly_counters: DataFrame
) -> DataFrame:
    join_keys = ["municipality_id", "period"]
    previous_count = F.lag(COUNTER_COLUMN).over(
        Window.partitionBy("municipality_id").orderBy("period")
    )
    return (
        weekly_counters.join(_read_counters(initial, "at_start"), "municipality_id")
        .withColumn("count_before", F.coalesce(previous_count, "at_start"))
        .join(
            payments.groupBy(join_keys).agg(F.count("*").alias("inserted_payments")),
            join_keys,
        )
        .select(
            F.date_from_unix_date("period").alias("week_start"),
            *join_keys,
            "inserted_payments",
            "count_before",
            F.col(COUNTER_COLUMN).alias("count_after"),
        )
    )


def run_counter_pipeline(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    persons: DataFrame,
    payments: DataFrame,
    *,
    date_format: str | None = None,
    **file_options,
) -> DataFrame:
    """Load extract files, add the counter, and insert `persons` and then `payments`.

    Returns each municipality's stored counter before and after the inserts, its state's median
    afterwards, and the number of lines `quarantined` by the load. `file_options` are passed to
    `read_extract_files`.
    """
    warehouse = Warehouse(spark, output_folder)
    extract = read_extract_files(spark, input_folder, **file_options)
    load_star(warehouse, extract, date_format=date_format)
    add_counter(warehouse, keep_current=True)
    before = warehouse.read("municipalities")
    append_rows(warehouse, persons, payments)
    counts = counter_readings(before, warehouse.read("municipalities"))
    quarantined = F.lit(warehouse.read(steps.REJECTED_ROWS_TABLE).count()).cast("long")
    return counts.withColumnRenamed(COUNTER_COLUMN, "count_after").withColumn(
        "quarantined", quarantined
    )


def _read_counters(snapshot: Snapshot, name: str) -> DataFrame:
    return snapshot.read("municipalities").select(
        "municipality_id", F.col(COUNTER_COLUMN).alias(name)
    )


def _require_counter_maintenance(warehouse: Warehouse) -> None:
    if steps.COUNTED_PAIRS_TABLE not in warehouse.tables:
        raise ValueError("add the counter with keep_current=True first")
