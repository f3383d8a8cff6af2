"""Compare every query that can be expressed in SQL with its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest
from pyspark.sql import functions as F

from stipend.queries import duckdb_sql
from stipend.queries.catalog import QUERIES
from tests.support import assert_matches_sql

SQL_DIR = files("stipend.queries") / "sql"
QUERIES_WITH_SQL = [name for name in QUERIES if (SQL_DIR / f"{name}.sql").is_file()]

ORDERED_QUERIES = {
    "payment_history",
    "state_concentration",
    "city_vs_state_trend",
    "payment_outliers",
    "high_spend_municipalities",
    "beneficiary_change",
    "median_beneficiaries",
    "top_municipalities",
    "state_amount_profile",
    "median_from_counter",
}

QUERIES_WITH_LOOKUPS = [
    "append_rows",
    "capital_vs_interior",
    "count_first_payments",
    "delete_restrict_persons",
    "load_months_strict",
    "merge_republished_extract",
    "orphan_rows",
    "payment_outliers",
    "repeated_payments",
    "resolve_id_chains",
    "update_cascade_persons",
]


def check(spark, name, folder):
    result = QUERIES[name](spark, folder)
    # Generated payment IDs are arbitrary; each job's tests check their uniqueness and lower bound.
    if name in ("load_star", "append_rows"):
        result = result.drop("payment_id")
    if name == "merge_republished_extract":
        result = result.withColumn(
            "payment_id", F.when(~result.from_extract, result.payment_id)
        )
    assert_matches_sql(
        result, folder, duckdb_sql(name), ordered=name in ORDERED_QUERIES
    )


@pytest.fixture(scope="module", params=["sample_tables", "awkward"])
def comparisons(spark, request):
    """Return a completed `check` future for each selected query.

    The checks spend most of their time waiting, so they run concurrently.
    """
    folder = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(check, spark, name, folder) for name in sorted(selected)
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_query_matches_reference_sql_without_broadcasts(
    spark, awkward, nothing_is_small, name
):
    check(spark, name, awkward)


@pytest.mark.parametrize(
    "name", ["report_suite", "assign_payment_ids", "load_resume", "counter_upkeep"]
)
def test_query_handles_empty_tables(spark, empty, name):
    check(spark, name, empty)
