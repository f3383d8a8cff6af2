"""Apply a month's corrections, inserts, key changes and deletes in one run."""

from collections import Counter
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipend.operators.counters import COUNTER_COLUMN
from stipend.operators.inserts import INSERTED
from stipend.operators.integrity import require_key_integrity, count_key_violations
from stipend.operators.key_changes import APPLIED
from stipend.operators.selection import municipality_totals
from stipend.plans import changes, loads, steps
from stipend.plans.counter_upkeep import add_counter
from stipend.schema import PRIMARY_KEY, STAR_TABLES
from stipend.session import run_concurrently
from stipend.sources.warehouse import Snapshot, Warehouse

INPUT_TABLES = (
    "staging_payments",
    "new_persons",
    "new_payments",
    "person_id_changes",
    "municipality_id_changes",
    "person_deletes",
    "municipality_deletes",
)
LOG_TABLE = "maintenance_log"
REJECTIONS_TABLE = "maintenance_refusals"


def maintenance_cycle(
    warehouse: Warehouse, inputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply the tables named in `INPUT_TABLES` in six steps, each committed before the next.

    The steps merge the republished extract (1), insert persons and payments (2), update the ids of
    persons (3) and municipalities (4), and delete persons (5) and municipalities (6). Step 0 adds
    the counter unless it is already maintained, and every step keeps it up to date.

    Rejected rows do not stop the run; `maintenance_refusals` lists each with its `step`, `reason`
    and `row`. Returns `maintenance_log`: each municipality's payment count, total amount and
    counter after each step, with the number of stored persons. Both tables cover the latest run.
    """
    jobs: list[Callable[[], DataFrame]] = [
        partial(_merge, warehouse, inputs["staging_payments"]),
        partial(_insert, warehouse, inputs["new_persons"], inputs["new_payments"]),
        partial(_renumber, warehouse, "persons", inputs["person_id_changes"]),
        partial(
            _renumber, warehouse, "municipalities", inputs["municipality_id_changes"]
        ),
        partial(_apply_deletes, warehouse, "persons", inputs["person_deletes"]),
        partial(
            _apply_deletes, warehouse, "municipalities", inputs["municipality_deletes"]
        ),
    ]
    if steps.COUNTED_PAIRS_TABLE not in warehouse.tables:
        add_counter(warehouse, keep_current=True)
    with warehouse.change() as txn:
        txn.drop(REJECTIONS_TABLE)
        existing_violations, _ = run_concurrently(
            warehouse.spark,
            lambda: count_key_violations(*map(warehouse.read, STAR_TABLES)),
            lambda: txn.replace(LOG_TABLE, _summarize_step(warehouse, 0)),
        )
    for step, job in enumerate(jobs, start=1):
        before = warehouse.pinned()
        _validate_and_log_step(warehouse, before, step, job(), existing_violations)
    return warehouse.read(LOG_TABLE)


def _merge(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    before = warehouse.pinned()
    loads.merge_republished_extract(warehouse, staging)
    return (
        warehouse.since(before)
        .read(steps.REJECTED_ROWS_TABLE)
        .withColumnRenamed("reason", "outcome")
    )


def _insert(warehouse: Warehouse, persons: DataFrame, payments: DataFrame) -> DataFrame:
    return changes.append_rows(warehouse, persons, payments).filter(
        F.col("outcome") != INSERTED
    )


def _renumber(warehouse: Warehouse, table: str, requests: DataFrame) -> DataFrame:
    return changes.update_cascade(warehouse, table, requests).filter(
        F.col("outcome") != APPLIED
    )


def _apply_deletes(warehouse: Warehouse, table: str, requests: DataFrame) -> DataFrame:
    outcomes = changes.delete_restrict(warehouse, table, requests)
    return outcomes.filter(F.col("outcome").isin("blocked", "refused"))


def _keys_to_validate(before: Snapshot, after: Snapshot) -> list[str]:
    """Return the key columns of tables whose files changed. Other keys have no new violations."""
    changed = {
        table for table in STAR_TABLES if before.parts(table) != after.parts(table)
    }
    return [
        PRIMARY_KEY[table] for table in STAR_TABLES if changed & {table, "payments"}
    ]


def _validate_and_log_step(
    warehouse: Warehouse,
    before: Snapshot,
    step: int,
    rejected: DataFrame,
    inherited: Counter,
) -> None:
    """Check that the step added no key violations, and log table totals and `rejected` rows."""
    row_json = F.to_json(F.struct(*rejected.drop("outcome").columns)).alias("row")
    rejections = rejected.select(
        F.lit(step).alias("step"), F.col("outcome").alias("reason"), row_json
    )
    keys = _keys_to_validate(before, warehouse)
    with warehouse.change() as txn:
        run_concurrently(
            warehouse.spark,
            lambda: require_key_integrity(
                *map(warehouse.read, STAR_TABLES), inherited=inherited, keys=keys
            ),
            lambda: txn.append(LOG_TABLE, _summarize_step(warehouse, step)),
            lambda: steps.quarantine(txn, REJECTIONS_TABLE, rejections),
        )


def _summarize_step(tables: Snapshot, step: int) -> DataFrame:
    totals = municipality_totals(tables.read("payments"))
    municipalities = (
        tables.read("municipalities").join(totals, "municipality_id", "left").fillna(0)
    )
    person_count = (
        F.lit(tables.read("persons").count()).cast("long").alias("stored_persons")
    )
    return municipalities.select(
        F.lit(step).alias("step"), *totals.columns, COUNTER_COLUMN, person_count
    )
