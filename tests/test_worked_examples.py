"""Tests comparing query results on synthetic tables with hand-computed rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from stipend.queries.catalog import QUERIES
from tests.support import (
    assert_rows,
    month,
    with_payment_ids,
    offered,
    make_payment,
    rows,
    make_staging_row,
    write_tables,
)

NOVEMBER = month(11, 2023)
DECEMBER = month(12, 2023)
JANUARY = month(1)
FEBRUARY = month(2)

INVALID_DATE_ROW = make_staging_row(
    person_id="2", person_name="P2", reference_month="2024-02-30", state="MGX"
)
BLANK_PERSON_ROW = make_staging_row(
    person_id=" ", amount="99999999,995", payroll_month=None
)

TABLES = {
    "municipalities": [
        (10, "ALFA", "MG"),
        (11, "ALFA", "MG"),
        (12, "GAMA", "MG"),
        (20, "BETA", "BA"),
    ],
    "persons": [
        (1, "Ana  Lima ", "T"),
        (2, "ANA LIMA", "T"),
        (3, "BIA", ""),
        (4, "BIA", ""),
    ],
    "payments": with_payment_ids(
        [
            make_payment(1, 10, NOVEMBER, "50", payroll=1),
            make_payment(1, 10, DECEMBER, "70", payroll=1),
            make_payment(1, 10, 1, "100"),
            make_payment(1, 10, 1, "100"),
            make_payment(1, 11, date(2024, 1, 15), "400", payroll=2),
            make_payment(2, 10, 1, "200"),
            make_payment(2, 10, 2, "0"),
            make_payment(3, 20, 2, "900"),
        ]
    ),
    "staging_payments": [
        make_staging_row(amount="100"),
        make_staging_row(amount="600,005", person_id=" 001 ", payroll_month="2024-1-1"),
        make_staging_row(person_id="", municipality_name="alfa", amount=None),
        INVALID_DATE_ROW,
        BLANK_PERSON_ROW,
    ],
    "new_persons": [
        (person_id, "NEW", None, None) for person_id in (1, 7, 7, 7, 8, None)
    ],
    "new_payments": [
        offered(7, 10),
        offered(None, None),
        offered(7, 99),
        *[offered(9, 99)] * 2,
    ],
    "person_id_changes": [(99, 2), (3, 99), (4, None)],
}

EXPECTED = {
    "key_violations": [(1, 2), (7, 3), (None, 1)],
    "domain_violations": [
        (*INVALID_DATE_ROW, "reference_month", "format"),
        (*INVALID_DATE_ROW, "state", "length"),
        (*BLANK_PERSON_ROW, "amount", "range"),
        (*BLANK_PERSON_ROW, "payroll_month", "not_null"),
        (*BLANK_PERSON_ROW, "person_id", "format"),
    ],
    "orphan_rows": [
        (*make_payment(7, 99), False, True),
        *[(*make_payment(9, 99), True, True)] * 2,
    ],
    "extract_persons": [(1, "P1", None), (2, "P2", None)],
    "build_payments": [make_payment(1, 10, 1, "100"), make_payment(1, 10, 1, "600.01")],
    "extract_quality": [
        (JANUARY, "reference_month", "format", 1, "2024-02-30"),
        (JANUARY, "state", "length", 1, "MGX"),
        (None, "amount", "range", 1, "99999999,995"),
        (None, "payroll_month", "not_null", 1, None),
        (None, "person_id", "format", 1, " "),
    ],
    "attribute_conflicts": [
        ("municipality_name", 10, 2, 5, "ALFA", 4),
        ("state", 10, 2, 5, "MG", 4),
    ],
    "reconcile_extract": [
        (JANUARY, 10, 1, 1, 4, Decimal("180.01")),
        (FEBRUARY, 10, 0, 0, 1, 0),
        (FEBRUARY, 11, 0, 0, 1, -400),
        (FEBRUARY, 20, 0, 0, 1, -900),
    ],
    "link_person_records": [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2)],
    "merge_linked_persons": [
        (1, "Ana  Lima ", "T", 2, 8, 1820),
        (4, "BIA", "", 0, 0, 0),
    ],
    "beneficiary_statements": [
        (1, 10, "Ana  Lima ", 4, 320, 200, 120, "11-2023,12-2023"),
        (1, 11, "Ana  Lima ", 1, 400, 400, 0, None),
        (2, 10, "ANA LIMA", 2, 200, 200, 0, None),
        (3, 20, "BIA", 1, 900, 900, 0, None),
    ],
    "continuous_dependency_all": [
        (10, "MG", 2, 0, 0, 1),
        (11, "MG", 1, 0, 0, 1),
        (12, "MG", 0, 0, None, None),
        (20, "BA", 1, 0, 0, 1),
    ],
    "city_trends_all": [
        (10, "2024-01", 2, 2, 0, 0),
        (10, "2024-02", 1, 1, -50, Decimal("-33.33")),
        (11, "2024-01", 1, 2, 0, 0),
        (20, "2024-02", 1, 1, 0, 0),
    ],
    "cohort_retention": [
        ("BA", FEBRUARY, FEBRUARY, 1, 1, 100),
        ("MG", NOVEMBER, NOVEMBER, 1, 1, 100),
        ("MG", NOVEMBER, DECEMBER, 1, 1, 100),
        ("MG", NOVEMBER, JANUARY, 1, 1, 100),
        ("MG", NOVEMBER, FEBRUARY, 1, 0, 0),
        ("MG", JANUARY, JANUARY, 1, 1, 100),
        ("MG", JANUARY, FEBRUARY, 1, 1, 100),
    ],
    "spend_change_breakdown": [
        ("BA", FEBRUARY, 900, 0, 0, 0, 900),
        ("MG", DECEMBER, 0, 0, 20, 0, 20),
        ("MG", JANUARY, 200, 0, 530, 0, 730),
        ("MG", FEBRUARY, 0, -600, 0, -200, -800),
    ],
    "municipality_concentration": [
        (10, "MG", 400, 100, 1, 2, 50, 100),
        (11, "MG", 400, 400, 1, 1, 50, 100),
        (20, "BA", 900, 900, 1, 1, 100, 100),
    ],
    "spend_rollup": [
        ("municipality", "BA", 20, "2024", 1, 900, 1),
        ("municipality", "BA", 20, "2024-02", 1, 900, 1),
        ("municipality", "MG", 10, "2024", 4, 400, 2),
        ("municipality", "MG", 10, "2024-01", 3, 400, 2),
        ("municipality", "MG", 10, "2024-02", 1, 0, 1),
        ("municipality", "MG", 11, "2024", 1, 400, 1),
        ("municipality", "MG", 11, "2024-01", 1, 400, 1),
        ("nation", None, None, "2024", 6, 1700, 3),
        ("nation", None, None, "2024-01", 4, 800, 2),
        ("nation", None, None, "2024-02", 2, 900, 2),
        ("state", "BA", None, "2024", 1, 900, 1),
        ("state", "BA", None, "2024-02", 1, 900, 1),
        ("state", "MG", None, "2024", 5, 800, 2),
        ("state", "MG", None, "2024-01", 4, 800, 2),
        ("state", "MG", None, "2024-02", 1, 0, 1),
    ],
    "state_amount_percentiles": [
        ("BA", 1, 900, 900, 900, 900),
        ("MG", 5, 100, 100, 200, 392),
        (None, 6, 100, 150, 350, 875),
    ],
    "repeated_payments": [(1, JANUARY, 3, 600, 2, 2, 1)],
    "arrears_aging": [
        ("BA", FEBRUARY, 0, 1, 1, 900, 100),
        ("MG", JANUARY, 0, 3, 2, 400, 60),
        ("MG", JANUARY, 1, 1, 1, 70, 20),
        ("MG", JANUARY, 2, 1, 1, 50, 20),
        ("MG", FEBRUARY, 0, 1, 1, 0, 50),
        ("MG", FEBRUARY, 1, 1, 1, 400, 50),
    ],
    "median_counter_gap": [("BA", 1, 1, 0, 0, 0), ("MG", 1, 2, -1, 1, 1)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future for each query's rows. Queries mostly block, so run them concurrently."""
    folder = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(lambda n: rows(QUERIES[n](spark, folder)), name)
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(results, name):
    assert_rows(results[name].result(), EXPECTED[name])
