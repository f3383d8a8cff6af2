"""Queries that validate and apply incoming inserts, deletes and key changes."""

from pyspark.sql import DataFrame, SparkSession

from stipend.operators import identities, inserts, integrity
from stipend.plans import changes, maintenance, steps
from stipend.queries import create_temp_warehouse
from stipend.reports import load_summaries
from stipend.schema import PAYMENT_VALUE_COLUMNS, STAR_TABLES
from stipend.sources.tables import read_table, read_tables
from stipend.sources.warehouse import open_tables


def _read_existing_and_incoming_persons(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    existing, incoming = read_tables(spark, data_dir, "persons", "new_persons")
    return existing.unionByName(incoming, allowMissingColumns=True)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate person ids across existing and incoming persons."""
    return integrity.key_violations(
        _read_existing_and_incoming_persons(spark, data_dir), "person_id"
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming payments with no existing municipality, or no existing or incoming person."""
    return integrity.orphan_rows(
        read_table(spark, data_dir, "new_payments").select(*PAYMENT_VALUE_COLUMNS),
        person_id=_read_existing_and_incoming_persons(spark, data_dir),
        municipality_id=read_table(spark, data_dir, "municipalities"),
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert incoming persons whose id does not exist yet, and return the persons table."""
    warehouse = create_temp_warehouse(spark, data_dir, "persons")
    return changes.insert_if_absent(
        warehouse, read_table(spark, data_dir, "new_persons")
    )


def assign_payment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to incoming payments, starting after the last assigned id."""
    start_id = steps.last_payment_id(open_tables(spark, data_dir)) + 1
    return inserts.assign_payment_ids(
        read_table(spark, data_dir, "new_payments"), start_id
    )


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert incoming persons and payments, and return each row's outcome."""
    incoming = read_tables(spark, data_dir, "new_persons", "new_payments")
    return changes.append_rows(
        create_temp_warehouse(spark, data_dir, *STAR_TABLES), *incoming
    )


def delete_restrict_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested persons unless a payment references them."""
    requests = read_table(spark, data_dir, "person_deletes")
    return changes.delete_restrict(
        create_temp_warehouse(spark, data_dir, *STAR_TABLES), "persons", requests
    )


def delete_restrict_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested municipalities unless a payment references them."""
    warehouse = create_temp_warehouse(spark, data_dir, *STAR_TABLES)
    requests = read_table(spark, data_dir, "municipality_deletes")
    return changes.delete_restrict(warehouse, "municipalities", requests)


def update_cascade_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update person ids, cascade to payments, and return each change's outcome and effect."""
    warehouse = create_temp_warehouse(spark, data_dir, *STAR_TABLES)
    id_changes = read_table(spark, data_dir, "person_id_changes")
    return changes.update_cascade(warehouse, "persons", id_changes)


def update_cascade_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update municipality ids, cascade to payments, and return the resulting municipalities."""
    warehouse = create_temp_warehouse(spark, data_dir, *STAR_TABLES)
    id_changes = read_table(spark, data_dir, "municipality_id_changes")
    outcomes = changes.update_cascade(warehouse, "municipalities", id_changes)
    return load_summaries.municipalities_after_changes(outcomes, warehouse)


def resolve_id_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each changed person id to the final id in its chain of changes."""
    return identities.resolve_id_chains(
        read_table(spark, data_dir, "person_id_changes")
    )


def cascade_id_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each person to the final id in their chain, or report the rejection reason."""
    warehouse = create_temp_warehouse(spark, data_dir, *STAR_TABLES)
    return changes.cascade_id_chains(
        warehouse, read_table(spark, data_dir, "person_id_changes")
    )


def link_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate persons and the months paid under more than one of their ids."""
    tables = read_tables(spark, data_dir, "persons", "person_id_changes", "payments")
    return identities.link_person_records(*tables)


def merge_linked_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each group of linked person ids into one, and return all resulting persons."""
    warehouse = create_temp_warehouse(spark, data_dir, *STAR_TABLES)
    links = read_table(spark, data_dir, "person_id_changes")
    return load_summaries.persons_after_merge(
        changes.merge_linked_persons(warehouse, links), warehouse
    )


def maintenance_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each type of incoming change in order, and report each municipality after each step."""
    inputs = dict(
        zip(
            maintenance.INPUT_TABLES,
            read_tables(spark, data_dir, *maintenance.INPUT_TABLES),
        )
    )
    return maintenance.maintenance_cycle(
        create_temp_warehouse(spark, data_dir, *STAR_TABLES), inputs
    )
