"""Load extracts into the municipality, person and payment tables.

Every load parses its extract once, into a scratch table that is dropped when the load ends. The
extract is any DataFrame with the nine staging columns, such as the output of `read_extract_files`.
Invalid rows are quarantined with a reason. With `strict`, they fail the load and nothing changes.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipend import schema
from stipend.functions.money import total
from stipend.functions.periods import month_index, month_start
from stipend.operators.integrity import IntegrityError
from stipend.operators.joins import lookup_join
from stipend.operators.staging import validate_staging
from stipend.plans import steps
from stipend.plans.instalments import PeriodBatches
from stipend.sources.extract_files import read_extract_files
from stipend.sources.scratch import materialize, scratch_table
from stipend.sources.warehouse import SORT_ORDER, Transaction, Snapshot, Warehouse

STAGING_TABLE = "staging_payments"
MALFORMED_LINES_TABLE = "malformed_lines"
LOADED_MONTHS_TABLE = "loaded_months"

# Sentinel month index for rows without a valid payroll month, chosen so that they sort last.
UNDATED_MONTH = 2**31 - 1

_RAW_COLUMNS = (*schema.STAGING.names, "bad_line")


def import_extract_files(
    warehouse: Warehouse, folder: str, **file_options
) -> DataFrame:
    """Overwrite the staging table with a folder's well-formed lines and quarantine the rest.

    `file_options` are passed to `read_extract_files`. Returns both the well-formed and the
    malformed lines as written, each with its file name.
    """
    lines = read_extract_files(warehouse.spark, folder, **file_options)
    with warehouse.change() as txn:
        # Write well-formed and malformed lines to separate parts in a single pass, so only the
        # few malformed lines need copying.
        txn.create(STAGING_TABLE, lines.schema)
        is_malformed = F.col("bad_line").isNotNull().cast("int")
        parts = txn.write_ahead(STAGING_TABLE, lines.withColumn("period", is_malformed))
        well_formed_part = parts.pop(0, None)
        malformed = txn.read_parts(STAGING_TABLE, list(parts.values())).select(
            "file_name", "bad_line"
        )
        txn.drop(MALFORMED_LINES_TABLE)
        quarantined = steps.quarantine(txn, MALFORMED_LINES_TABLE, malformed)
        txn.create(STAGING_TABLE, lines.drop("bad_line").schema)
        if well_formed_part:
            txn.adopt(STAGING_TABLE, well_formed_part)
    return warehouse.read(STAGING_TABLE).unionByName(
        quarantined, allowMissingColumns=True
    )


@contextmanager
def _validated_staging(
    staging: DataFrame, date_format: str | None, strict: bool
) -> Iterator[DataFrame]:
    with scratch_table(validate_staging(staging, date_format)) as validated:
        if strict:
            _require_all_valid(validated)
        yield validated


def _require_all_valid(validated: DataFrame) -> None:
    steps.require_none(validated.filter(~F.col("valid")), "invalid rows in the extract")


def load_into(
    draft: Transaction,
    staging: DataFrame,
    *,
    date_format: str | None = None,
    strict: bool = False,
) -> None:
    """Validate an extract and insert it within an open transaction."""
    with _validated_staging(staging, date_format, strict) as validated:
        steps.insert_extract(draft, validated)


def load_star(
    warehouse: Warehouse,
    staging: DataFrame,
    *,
    date_format: str | None = None,
    strict: bool = False,
) -> None:
    """Run a full refresh, replacing the three star schema tables, the counter and the quarantine."""
    with warehouse.change() as txn:
        counter_tables = (steps.COUNTED_PAIRS_TABLE, steps.CREDITED_PERSONS_TABLE)
        for table in (
            *schema.STAR_TABLES,
            *counter_tables,
            steps.REJECTED_ROWS_TABLE,
            STAGING_TABLE,
        ):
            txn.drop(table)
        txn.marks.pop(LOADED_MONTHS_TABLE, None)
        load_into(txn, staging, date_format=date_format, strict=strict)


def load_increment(
    warehouse: Warehouse,
    staging: DataFrame,
    *,
    date_format: str | None = None,
    strict: bool = False,
) -> Snapshot:
    """Append an extract to the tables and return the rows inserted into each.

    Payments have no natural key, so loading an extract twice duplicates them. Use
    `merge_republished_extract` for an extract that may overlap with existing data.
    """
    before = warehouse.pinned()
    with warehouse.change() as txn:
        load_into(txn, staging, date_format=date_format, strict=strict)
    return warehouse.since(before)


def merge_republished_extract(
    warehouse: Warehouse,
    staging: DataFrame,
    *,
    date_format: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert an extract, replacing payments with the same person, payroll and reference month.

    Rows without a person are not inserted. A maintained counter is decremented where a correction
    removes a person's last payment. Returns all payments after the merge, with `from_extract` true
    for the inserted ones.
    """
    merge_keys = ["person_id", "payroll_month", "reference_month"]
    with warehouse.change() as txn, _validated_staging(
        staging, date_format, strict
    ) as validated:
        steps.create_missing_tables(txn)
        # Record the high-water mark before deleting payments, so replaced ids are never reused.
        last_stored_id = txn.marks[steps.LAST_PAYMENT_ID] = steps.last_payment_id(txn)
        incoming_keys = steps.valid_payments(validated).select(merge_keys)
        deleted = steps.delete_matching(
            txn, "payments", incoming_keys, narrow_by="payroll_month"
        )
        steps.insert_extract(
            txn, validated.filter("person_id IS NOT NULL OR NOT valid")
        )
        steps.decrement_counters(txn, deleted)
    from_extract = (F.col("payment_id") > last_stored_id).alias("from_extract")
    return warehouse.read("payments").select(*schema.PAYMENTS.names, from_extract)


def load_months_strict(
    warehouse: Warehouse, staging: DataFrame, *, date_format: str | None = None
) -> DataFrame:
    """Load each payroll month of an extract as a batch, rejecting it if any row is invalid.

    Rows without a valid payroll month form a separate batch. Returns one row per batch with its
    outcome and loaded totals. Invalid rows are quarantined.
    """
    batch_key = F.zeroifnull(month_index("payroll_month"))
    with warehouse.change() as txn, _validated_staging(
        staging, date_format, strict=False
    ) as validated:
        rows = validated.withColumn("delivery", batch_key)
        batch_stats = materialize(
            rows.groupBy("delivery").agg(
                month_start(F.min("payroll_month")).alias("delivery_month"),
                F.count("*").alias("total_rows"),
                F.count_if(~F.col("valid")).alias("invalid_rows"),
                F.bool_and("valid").alias("accepted"),
            )
        )
        to_write = lookup_join(rows, batch_stats, "delivery").filter(
            "accepted OR NOT valid"
        )
        inserted = steps.insert_extract(txn, to_write)
    loaded_totals = inserted.groupBy(batch_key.alias("delivery")).agg(
        F.count("*").alias("payments"), total().alias("total_amount")
    )
    return (
        batch_stats.join(loaded_totals, "delivery", "left").fillna(0).drop("delivery")
    )


@dataclass(frozen=True)
class MonthProgress:
    """Progress of a month-by-month load: `month` is number `position` of `pending` months."""

    month: str
    position: int
    pending: int


def _month_label(index: int) -> str:
    year, month = divmod(index - 1, 12)
    return "undated" if index == UNDATED_MONTH else f"{year:04}-{month + 1:02}"


def _pending_months(
    validated: DataFrame, checkpoint: dict[str, list]
) -> dict[int, list]:
    """Return the row count and checksum of each month not in `checkpoint`, oldest first.

    The months are safe to collect: four-digit years allow at most 120,000 of them.
    """
    row_hash = F.xxhash64(
        *schema.STAGING.names, *(f"rejected.{name}" for name in _RAW_COLUMNS)
    )
    months = validated.groupBy("period").agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))
    )
    month_stats = {
        index: [row_count, str(checksum)]
        for index, row_count, checksum in sorted(months.collect())
    }
    for index, stats in month_stats.items():
        if checkpoint.get(_month_label(index), stats) != stats:
            raise IntegrityError(
                f"{_month_label(index)} was loaded with other rows under this name"
            )
    return {
        index: month_stats[index]
        for index in month_stats
        if _month_label(index) not in checkpoint
    }


def _batch_months(pending: dict[int, list], rows_per_wave: int) -> Iterator[list[int]]:
    offsets = accumulate((row_count for row_count, _ in pending.values()), initial=0)
    for _, batch in groupby(
        zip(pending, offsets), key=lambda item: item[1] // rows_per_wave
    ):
        yield [index for index, _ in batch]


def _stage_months(
    warehouse: Warehouse, validated: DataFrame, months: list[int]
) -> PeriodBatches:
    with warehouse.change() as txn:
        rows = validated.filter(F.col("period").between(months[0], months[-1]))
        batches = PeriodBatches(txn, months)
        staged = batches.add(**steps.build_extract_inserts(txn, rows, "period"))
        steps.validate_inserted_keys(txn, staged)
        if steps.COUNTED_PAIRS_TABLE in txn.tables:
            batches.count_first_payments(staged["payments"])
    return batches


def load_by_month(
    warehouse: Warehouse,
    staging: DataFrame,
    name: str,
    *,
    date_format: str | None = None,
    strict: bool = False,
    rows_per_wave: int = 100_000_000,
    before_publishing: Callable[[MonthProgress], None] | None = None,
) -> list[str]:
    """Load an extract's pending payroll months, oldest first, and return their labels.

    Each month is committed with a checkpoint of its row count and checksum, so an interrupted load
    resumes when rerun. The checkpoint is keyed by `name`. If the rows of a checkpointed month
    differ, `IntegrityError` is raised: a different extract needs a different name. Rows without a
    valid payroll month are loaded last, as the month `undated`.

    Consecutive months are written in one batch until they reach `rows_per_wave`, so sparse months
    need no separate Spark jobs and an interruption loses at most one batch. `before_publishing` is
    called once a month's files are written; if it raises, that month is not committed.
    """
    if not schema.STAR_TABLES.keys() <= set(warehouse.tables):
        with warehouse.change() as txn:
            steps.create_missing_tables(txn)
    period = F.coalesce(month_index("payroll_month"), F.lit(UNDATED_MONTH))
    loaded: list[str] = []
    with scratch_table(
        validate_staging(staging, date_format).withColumn("period", period)
    ) as validated:
        pending = _pending_months(
            validated, warehouse.marks.get(LOADED_MONTHS_TABLE, {}).get(name, {})
        )
        pending_rows = validated.filter(F.col("period").isin(*pending))
        if strict:
            _require_all_valid(pending_rows)
        for months in _batch_months(pending, rows_per_wave):
            batches = _stage_months(warehouse, pending_rows, months)
            for index in months:
                loaded.append(_month_label(index))
                with warehouse.change() as txn:
                    batches.hand_over(txn, index)
                    checkpoint = txn.marks.setdefault(
                        LOADED_MONTHS_TABLE, {}
                    ).setdefault(name, {})
                    checkpoint[loaded[-1]] = pending[index]
                    if before_publishing:
                        before_publishing(
                            MonthProgress(loaded[-1], len(loaded), len(pending))
                        )
    return loaded


def compact(warehouse: Warehouse, table: str) -> None:
    """Compact a table fragmented by many small appends into one part of well-sized files.

    A table with a sort order is range-partitioned into non-overlapping files for data skipping.
    """
    df = warehouse.read(table)
    if table in SORT_ORDER:
        partition_cols = [month_start("payroll_month")] if table == "payments" else []
        df = df.repartitionByRange(
            *partition_cols, *SORT_ORDER[table], schema.PRIMARY_KEY[table]
        )
    else:
        df = df.hint("rebalance")
    warehouse.replace(table, df)
