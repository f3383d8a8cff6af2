"""Compare estimates with exact results, including on groups far beyond a sketch's capacity."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from stipend.queries import duckdb_sql, expand_sql, reporting
from stipend.reports import estimates
from stipend.sources.tables import read_tables
from tests import small_country
from tests.support import with_payment_ids, make_payment, rows, run_sql, write_tables


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    rng = Random(6)
    payments = [
        make_payment(
            person,
            rng.choice([10, 10, 11]),
            ref_month,
            Decimal(rng.randrange(10**6)) / 100,
        )
        for ref_month, persons in enumerate(
            [range(70_000), range(40_000, 110_000), range(50)], start=1
        )
        for person in persons
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        payments=with_payment_ids(payments),
        municipalities=small_country.MUNICIPALITIES,
    )


@pytest.fixture(params=["sample_tables", "awkward", "crowded"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_person_estimates_are_within_five_percent(spark, folder):
    exact = {
        row[:5]: row[6]
        for row in run_sql(folder, duckdb_sql("spend_rollup")).fetchall()
    }
    actual = {
        row[:5]: row[5]
        for row in rows(reporting.approx_beneficiary_rollup(spark, folder))
    }
    assert actual == pytest.approx(exact, rel=0.05, abs=2)
    assert min(actual.values()) >= 1


def test_retention_error_is_within_five_percent_of_union_size(spark, folder):
    sql = """SELECT state, date_trunc('month', reference_month)::DATE, list(person_id)
             FROM $year_payments GROUP BY ALL ORDER BY 1, 2"""
    months = [
        (*row[:2], set(row[2])) for row in run_sql(folder, expand_sql(sql)).fetchall()
    ]
    pairs = [
        (left, right) for left, right in combinations(months, 2) if left[0] == right[0]
    ]
    actual = rows(reporting.approx_retention(spark, folder))
    for row, (left, right) in zip(actual, pairs, strict=True):
        assert row[:3] == (*left[:2], right[1])
        assert abs(row[3] - len(left[2] & right[2])) <= max(
            2, 0.05 * len(left[2] | right[2])
        )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    sql = """SELECT municipality_id, list(amount ORDER BY amount) FROM payments
             WHERE year(reference_month) = 2024 GROUP BY 1"""
    exact = dict(run_sql(folder, sql).fetchall())
    actual = rows(reporting.approx_amount_quantiles(spark, folder))
    assert len(actual) == 6 * len(exact)
    for municipality, percentile, count, estimate in actual:
        min_rank = bisect_left(exact[municipality], estimate) + 1
        max_rank = bisect_right(exact[municipality], estimate)
        tolerance = 0.005 * count + 1
        assert count == len(exact[municipality]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
    for _, municipality_rows in groupby(actual, key=lambda row: row[0]):
        quantiles = [row[3] for row in municipality_rows]
        assert quantiles == sorted(quantiles)


@pytest.mark.parametrize(
    "sketches", [estimates.municipality_sketches, estimates.state_sketches]
)
def test_sketch_size_is_bounded(spark, crowded, sketches):
    sketch_df = sketches(*read_tables(spark, crowded, "payments", "municipalities"))
    assert (
        sketch_df.agg(F.max(F.length("persons"))).first()[0]
        < 9 * 2**estimates.SKETCH_BITS
    )
