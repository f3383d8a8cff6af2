"""Tests for loading extracts. Invalid rows are synthetic."""

from decimal import Decimal
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from stipend.operators.integrity import IntegrityError, require_key_integrity
from stipend.operators.staging import (
    convert_payments,
    extract_municipalities,
    unconvertible_payments,
)
from stipend.plans import counter_upkeep, loads, steps
from stipend.schema import PAYMENT_VALUE_COLUMNS, STAGING, STAR_TABLES
from stipend.sources.warehouse import Warehouse
from tests.support import (
    get_input_files,
    make_df,
    count_spark_jobs,
    month,
    make_payment,
    rows,
    make_staging_row,
    make_warehouse,
)


@pytest.fixture
def extract(spark):
    return lambda *staging_rows: make_df(spark, "staging_payments", staging_rows)


def collect_payment_ids(warehouse):
    return [row[0] for row in rows(warehouse.read("payments"), "payment_id")]


def test_refresh_normalizes_and_quarantines(new_warehouse, extract):
    invalid = make_staging_row(
        municipality_id="66", person_id=" ", amount="100000000,00", state=None
    )
    staging = extract(
        *[make_staging_row(person_name="B")] * 2,
        make_staging_row(
            person_name="A",
            municipality_id=" 0010 ",
            payroll_month="2024-2-1",
            amount="6,005",
        ),
        make_staging_row(person_id="", municipality_id="11", amount="unread"),
        make_staging_row(person_id=None, municipality_id="12", person_name=None),
        invalid,
    )
    loads.load_star(new_warehouse, staging)
    assert rows(new_warehouse.read("municipalities"), "municipality_id") == [
        (10,),
        (11,),
        (12,),
    ]
    assert rows(new_warehouse.read("persons")) == [(1, "A", None)]
    assert rows(new_warehouse.read("payments"), *PAYMENT_VALUE_COLUMNS) == [
        make_payment(1, 10),
        make_payment(1, 10),
        make_payment(1, 10, amount="6.01", payroll=2),
    ]
    assert (
        len(set(collect_payment_ids(new_warehouse))) == 3
        and collect_payment_ids(new_warehouse)[0] > 0
    )
    assert rows(
        new_warehouse.read(steps.REJECTED_ROWS_TABLE), *STAGING.names, "reason"
    ) == [(*invalid, "state: not_null; person_id: format; amount: range")]


def test_refresh_replaces_tables_without_modifying_source_files(country, extract):
    source = Path(urlparse(country.parts("payments")[0]).path)
    content = source.read_bytes()
    for _ in range(2):
        loads.load_star(
            country, extract(make_staging_row(), make_staging_row(amount="x"))
        )
    assert [country.read(table).count() for table in country.tables] == [1, 1, 1, 1]
    assert source.read_bytes() == content


@pytest.mark.parametrize(
    "load",
    [
        loads.load_star,
        loads.load_increment,
        loads.merge_republished_extract,
        partial(loads.load_by_month, name="first"),
    ],
)
def test_strict_load_fails_on_single_invalid_row(country, extract, load):
    with pytest.raises(IntegrityError, match="invalid rows"):
        load(
            country,
            extract(make_staging_row(), make_staging_row(amount="1.234,56")),
            strict=True,
        )
    assert collect_payment_ids(country) == list(range(1, 16))


def test_load_is_not_published_on_duplicate_primary_key(spark, tmp_path, extract):
    warehouse = make_warehouse(
        spark, tmp_path, persons=[(1, "P1", None), (1, "TWIN", None)]
    )
    with pytest.raises(IntegrityError, match="person_id has 1 repeats"):
        loads.load_increment(warehouse, extract(make_staging_row()))
    assert collect_payment_ids(Warehouse(spark, warehouse.root)) == []


def test_load_ignores_duplicate_key_not_referenced_by_extract(
    spark, tmp_path, extract, at_any_size
):
    warehouse = make_warehouse(
        spark, tmp_path, persons=[(9, "P9", None), (9, "TWIN", None)]
    )
    loads.load_increment(warehouse, extract(make_staging_row()))
    assert len(collect_payment_ids(warehouse)) == 1


def test_incremental_load_preserves_existing_rows_and_appends_all_payments(
    country, extract
):
    months = {"payroll_month": "202401", "reference_month": "202401"}
    staging = extract(
        make_staging_row(person_name="A", municipality_name="A", **months),
        make_staging_row(person_id="7", municipality_id="40", **months),
    )
    first = loads.load_increment(country, staging, date_format="yyyyMM")
    second = loads.load_increment(country, staging, date_format="yyyyMM")
    assert [first.read(table).count() for table in STAR_TABLES] == [1, 1, 2]
    assert [second.read(table).count() for table in STAR_TABLES] == [0, 0, 2]
    assert rows(country.read("persons"))[0] == (1, "P1", None)
    assert (
        15
        < collect_payment_ids(first)[0]
        < collect_payment_ids(first)[1]
        < collect_payment_ids(second)[0]
    )
    require_key_integrity(*map(country.read, STAR_TABLES))


def test_merge_replaces_matching_payments_and_is_rerunnable(country, extract):
    staging = extract(
        *[make_staging_row(amount="610", municipality_id="11")] * 2,
        make_staging_row(person_id="7"),
    )
    merged = rows(loads.merge_republished_extract(country, staging))
    assert [row[0] for row in merged if not row[-1]] == list(range(2, 16))
    assert sorted(row[5] for row in merged if row[-1]) == [600, 610, 610]
    remerged = rows(loads.merge_republished_extract(country, staging))
    assert sorted(row[1:] for row in remerged) == sorted(row[1:] for row in merged)
    require_key_integrity(*map(country.read, STAR_TABLES))


def test_merging_new_payroll_month_does_not_rewrite_existing_payments(country, extract):
    (existing_part,) = country.parts("payments")
    merged = loads.merge_republished_extract(
        country, extract(make_staging_row(payroll_month="2024-07-01"))
    )
    assert merged.count() == 16
    assert existing_part in country.parts("payments")


def test_merge_rewrites_only_republished_month_partition(
    new_warehouse, extract, at_any_size
):
    months = [
        make_staging_row(payroll_month=f"2024-0{number}-01") for number in (1, 2, 3)
    ]
    loads.load_star(new_warehouse, extract(*months).coalesce(1))
    files_before = get_input_files(new_warehouse, "payments")
    assert (
        loads.merge_republished_extract(new_warehouse, extract(months[1])).count() == 3
    )
    (rewritten,) = files_before - get_input_files(new_warehouse, "payments")
    assert len(files_before) == 3 and "2024-02" in rewritten


def test_rejected_month_loads_nothing_and_quarantines_invalid_rows(
    new_warehouse, extract
):
    february = {
        "payroll_month": "2024-02-10",
        "person_id": "2",
        "municipality_id": "20",
    }
    staging = extract(
        make_staging_row(),
        make_staging_row(**february),
        make_staging_row(**february, reference_month="2024-02-30"),
        make_staging_row(payroll_month=None, person_id="", municipality_id="30"),
    )
    assert rows(loads.load_months_strict(new_warehouse, staging)) == [
        (month(1), 1, 0, True, 1, Decimal(600)),
        (month(2), 2, 1, False, 0, 0),
        (None, 1, 0, True, 0, 0),
    ]
    assert rows(new_warehouse.read("municipalities"), "municipality_id") == [
        (10,),
        (30,),
    ]
    assert rows(new_warehouse.read("persons"), "person_id") == [(1,)]
    assert rows(new_warehouse.read(steps.REJECTED_ROWS_TABLE), "reference_month") == [
        ("2024-02-30",)
    ]


def test_interrupted_monthly_load_resumes_without_loss_or_duplicates(
    spark, new_warehouse, extract
):
    staging = extract(
        make_staging_row(),
        make_staging_row(payroll_month="2024-02-01", person_id="2"),
        make_staging_row(payroll_month="2024-02-01", amount="x"),
        make_staging_row(payroll_month="never"),
    )

    def interrupt_in_february(progress):
        if progress == loads.MonthProgress("2024-02", position=2, pending=3):
            raise InterruptedError

    with pytest.raises(InterruptedError):
        loads.load_by_month(
            new_warehouse, staging, "first", before_publishing=interrupt_in_february
        )
    restarted = Warehouse(spark, new_warehouse.root)
    assert restarted.unused_parts()
    assert [restarted.read(table).count() for table in STAR_TABLES] == [1, 1, 1]

    assert loads.load_by_month(restarted, staging, "first") == ["2024-02", "undated"]
    final_version = restarted.version
    assert loads.load_by_month(restarted, staging, "first") == []
    assert restarted.version == final_version
    assert rows(restarted.read("payments"), "person_id") == [(1,), (2,)]
    assert rows(restarted.read(steps.REJECTED_ROWS_TABLE), "reason") == [
        ("amount: format",),
        ("payroll_month: format",),
    ]
    assert loads.load_by_month(
        restarted, extract(make_staging_row()), name="late rows"
    ) == ["2024-01"]


def test_reloading_completed_month_with_different_rows_raises(new_warehouse, extract):
    loads.load_by_month(new_warehouse, extract(make_staging_row()), "first")
    for january_rows in ([make_staging_row(amount="601")], [make_staging_row()] * 3):
        changed_staging = extract(
            *january_rows, make_staging_row(payroll_month="2024-02-01")
        )
        with pytest.raises(IntegrityError, match="2024-01 was loaded with other rows"):
            loads.load_by_month(new_warehouse, changed_staging, "first")
    assert len(collect_payment_ids(new_warehouse)) == 1


@pytest.mark.parametrize("rows_per_wave", [2, 100])
def test_each_month_is_published_with_its_dimensions_and_counter(
    country, extract, rows_per_wave
):
    counter_upkeep.add_counter(country, keep_current=True)
    payments = [("1", "7", "12"), ("2", "7", "40"), ("3", "7", "12"), ("3", "8", "40")]
    staging = extract(
        *(
            make_staging_row(
                payroll_month=f"2024-{m}-1", person_id=p, municipality_id=municipality
            )
            for m, p, municipality in payments
        )
    )
    snapshots = []
    options = {
        "rows_per_wave": rows_per_wave,
        "before_publishing": lambda _: snapshots.append(country.pinned()),
    }
    loads.load_by_month(country, staging, "first", **options)

    def get_counts(snapshot):
        counters = dict(
            rows(
                snapshot.read("municipalities"), "municipality_id", "beneficiary_count"
            )
        )
        return snapshot.read("persons").count(), counters[12], counters.get(40)

    assert [*map(get_counts, snapshots), get_counts(country)] == [
        (6, 0, None),
        (7, 1, None),
        (7, 1, 1),
        (8, 1, 2),
    ]
    require_key_integrity(*map(country.read, STAR_TABLES))


def test_sparse_months_do_not_each_trigger_spark_jobs(spark, new_warehouse, extract):
    staging = extract(
        *(make_staging_row(payroll_month=f"{year}-1-1") for year in range(1900, 2100))
    )
    assert (
        count_spark_jobs(
            spark, lambda: loads.load_by_month(new_warehouse, staging, "first")
        )
        < 40
    )
    assert len(set(collect_payment_ids(new_warehouse))) == 200


def test_import_quarantines_malformed_lines_and_refresh_drops_staging(
    new_warehouse, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "2024-01-01;2024-01-01;MG;10;ALFA;;1;P1;600,00\nEND"
    )
    for _ in range(2):
        loads.import_extract_files(new_warehouse, str(tmp_path / "in"))
    assert rows(new_warehouse.read(loads.STAGING_TABLE)) == [
        ("a.csv", *make_staging_row())
    ]
    assert rows(new_warehouse.read(loads.MALFORMED_LINES_TABLE)) == [("a.csv", "END")]
    loads.load_star(new_warehouse, new_warehouse.read(loads.STAGING_TABLE))
    assert loads.STAGING_TABLE not in new_warehouse.tables
    assert rows(new_warehouse.read("payments"), *PAYMENT_VALUE_COLUMNS) == [
        make_payment(1, 10)
    ]


def test_rare_misspelling_does_not_override_municipality_name(extract):
    staging = extract(
        make_staging_row(),
        make_staging_row(),
        make_staging_row(municipality_name=" ALFA"),
    )
    assert rows(extract_municipalities(staging)) == [(10, "ALFA", "MG")]


def test_only_rows_with_person_id_count_as_unconvertible(extract):
    staging = extract(
        make_staging_row(state=None),
        make_staging_row(amount="x"),
        make_staging_row(amount="x", person_id=""),
    )
    unconvertible = unconvertible_payments(convert_payments(staging))
    assert rows(unconvertible) == [(*make_staging_row(amount="x"), "amount")]
