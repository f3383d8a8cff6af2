"""Tests for the stored beneficiary counter under the new-person and first-payment rules."""

from datetime import date, datetime
from itertools import starmap

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from stipend.plans import changes, loads, steps
from stipend.plans import counter_upkeep as upkeep
from stipend.reports import headcounts
from tests import small_country
from tests.support import (
    make_df,
    count_spark_jobs,
    offered,
    rows,
    make_staging_row,
    make_warehouse,
)

BACKFILLED_COUNTS = {10: 2, 11: 2, 12: 0, 20: 2, 30: 1}


def counts(warehouse):
    return dict(
        rows(warehouse.read("municipalities"), "municipality_id", "beneficiary_count")
    )


@pytest.fixture
def july(spark):
    return (
        make_df(spark, "new_persons", small_country.JULY_PERSONS),
        make_df(spark, "new_payments", small_country.JULY_PAYMENTS),
    )


def test_add_counter_initializes_to_zero_or_backfills(country):
    upkeep.add_counter(country, backfill=False)
    assert counts(country) == dict.fromkeys(BACKFILLED_COUNTS, 0)
    upkeep.add_counter(country)
    assert counts(country) == BACKFILLED_COUNTS


def test_counter_reports_do_not_scan_payments(country):
    upkeep.add_counter(country)
    lookup = headcounts.counter_lookup(country.read("municipalities"), 10)
    medians = headcounts.median_from_counter(country.read("municipalities"))
    assert rows(lookup) == [("ALFA", 2)]
    assert rows(medians) == [("BA", 2), ("MG", 2)]
    assert all(
        "/municipalities/" in file
        for file in lookup.inputFiles() + medians.inputFiles()
    )


def test_new_person_rule_misses_municipality_change_until_repair(country, july):
    upkeep.add_counter(country)
    upkeep.count_new_persons(country, *july)
    changes.append_rows(country, *july)
    assert counts(country) == BACKFILLED_COUNTS | {10: 3}
    assert rows(upkeep.repair_counter(country)) == [(20, 2, 3, 1)]
    assert counts(country) == BACKFILLED_COUNTS | {10: 3, 20: 3}


def test_count_new_persons_is_idempotent(spark, country, july):
    upkeep.add_counter(country)
    for _ in range(2):
        upkeep.count_new_persons(country, *july)
        assert counts(country) == BACKFILLED_COUNTS | {10: 3}


def test_new_person_without_payments_is_not_counted(spark, country, july):
    upkeep.add_counter(country)
    upkeep.count_new_persons(country, july[0], make_df(spark, "new_payments", []))
    assert counts(country) == BACKFILLED_COUNTS


def test_keep_current_tracks_inserts_loads_and_key_changes(spark, country, july):
    upkeep.add_counter(country, keep_current=True)
    changes.append_rows(country, *july)
    assert counts(country) == BACKFILLED_COUNTS | {10: 3, 20: 3}
    changes.update_cascade(
        country, "persons", make_df(spark, "person_id_changes", [(1, 50)])
    )
    extract = [
        make_staging_row(person_id="50"),
        make_staging_row(person_id="50", municipality_id="40"),
    ]
    loads.load_increment(country, make_df(spark, "staging_payments", extract))
    assert counts(country) == BACKFILLED_COUNTS | {10: 3, 20: 3, 40: 1}
    assert rows(upkeep.repair_counter(country)) == []


PAYMENT = st.tuples(
    st.integers(1, 7), st.sampled_from([10, 11, 12, 40]), st.sampled_from([1, 6])
)
ID_CHANGE = st.tuples(st.sampled_from([1, 3, 4, 10, 11]), st.sampled_from([7, 40]))


@settings(max_examples=2)
@given(
    st.permutations(range(5)),
    st.lists(PAYMENT, min_size=9, unique=True),
    st.sets(ID_CHANGE, min_size=2),
)
@example([2, 4], [(3, 12, 1)] * 3 + [(1, 11, 1)] * 3, {(10, 40)})
def test_counter_is_correct_for_any_job_order(
    spark, tmp_path_factory, order, payments, id_changes
):
    warehouse = make_warehouse(
        spark, tmp_path_factory.mktemp("mixed"), **small_country.TABLES
    )
    upkeep.add_counter(warehouse, keep_current=True)

    def make_extract(batch):
        fields = [
            (str(person), str(municipality), f"2024-{month}-1")
            for person, municipality, month in batch
        ]
        staging_rows = [
            make_staging_row(
                person_id=p, municipality_id=m, payroll_month=d, reference_month=d
            )
            for p, m, d in fields
        ]
        return make_df(spark, "staging_payments", staging_rows)

    inserts = make_df(spark, "new_persons", []), make_df(
        spark, "new_payments", starmap(offered, payments[::3])
    )
    jobs = [
        lambda: changes.append_rows(warehouse, *inserts),
        lambda: loads.load_increment(warehouse, make_extract(payments[1::3])),
        lambda: loads.merge_republished_extract(
            warehouse, make_extract(payments[2::3])
        ),
        lambda: changes.update_cascade(
            warehouse, "persons", make_df(spark, "person_id_changes", id_changes)
        ),
        lambda: changes.update_cascade(
            warehouse,
            "municipalities",
            make_df(spark, "municipality_id_changes", id_changes),
        ),
    ]
    for job_index in order:
        jobs[job_index]()
    assert rows(upkeep.repair_counter(warehouse)) == []


def test_counter_pipeline_tracks_insert_after_initial_load(spark, tmp_path, july):
    header = "paid owed uf code town tax number name value".split()
    id_pairs = [("1", "10"), ("2", "10"), ("", "11")]
    lines = [
        header,
        *(
            make_staging_row(person_id=p, municipality_id=m, tax_id="")
            for p, m in id_pairs
        ),
        ["END"],
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join(map(";".join, lines)))
    result = upkeep.run_counter_pipeline(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", *july, header=header
    )
    assert rows(result) == [(10, "MG", 2, 3, 1.5, 1), (11, "MG", 0, 0, 1.5, 1)]


def test_mixing_counter_rules_raises(country, july):
    with pytest.raises(ValueError, match="keep_current"):
        upkeep.count_first_payments(country, july[1])
    upkeep.add_counter(country, keep_current=True)
    with pytest.raises(ValueError, match="twice"):
        upkeep.count_new_persons(country, *july)


PAIRS = st.tuples(
    st.none() | st.integers(1, 9), st.sampled_from([*BACKFILLED_COUNTS, 99, None])
)


@settings(max_examples=3)
@given(st.lists(st.lists(PAIRS, min_size=5), min_size=2, max_size=3))
def test_incremental_counts_match_full_recount(spark, tmp_path_factory, batches):
    warehouse = make_warehouse(
        spark, tmp_path_factory.mktemp("split"), **small_country.TABLES
    )
    upkeep.add_counter(warehouse, keep_current=True)
    for batch in [*batches, batches[0]]:
        payments = make_df(spark, "new_payments", [offered(*pair) for pair in batch])
        upkeep.count_first_payments(warehouse, payments)
    pairs = {(row[3], row[2]) for row in small_country.PAYMENTS}.union(*batches)
    municipality_ids = [
        municipality for person, municipality in pairs if person is not None
    ]
    assert counts(warehouse) == {
        m: municipality_ids.count(m) for m in BACKFILLED_COUNTS
    }


def test_weeks_run_from_monday_to_sunday(spark, country, july):
    sunday = datetime(2024, 7, 7, 23, 59, 59)
    monday = datetime(2024, 7, 8)
    payments = [
        offered(7, 10, at=sunday),
        offered(7, 10, at=monday),
        offered(3, 10, at=monday),
    ]
    upkeep.add_counter(country, keep_current=True)
    log = upkeep.insert_weekly(
        country, july[0], make_df(spark, "new_payments", [*payments, offered(4, 10)])
    )
    assert rows(log) == [
        (date(2024, 7, 1), 10, 1, 2, 3),
        (date(2024, 7, 8), 10, 2, 3, 4),
    ]
    assert rows(country.read(steps.REJECTED_PAYMENTS_TABLE), "outcome") == [
        ("missing_value",)
    ]
    assert len(set(rows(country.read("payments"), "payment_id"))) == 18


def test_sparse_weeks_do_not_each_trigger_spark_jobs(spark, country, july):
    payment_rows = [
        offered(7, 10, at=datetime(year, 1, 9)) for year in range(1950, 2150)
    ]
    payments = make_df(spark, "new_payments", payment_rows)
    upkeep.add_counter(country, keep_current=True)
    assert (
        count_spark_jobs(
            spark, lambda: upkeep.insert_weekly(country, july[0], payments)
        )
        < 60
    )
    log = rows(country.read(upkeep.WEEKLY_LOG))
    assert [row[1:] for row in log] == [(10, 1, 2, 3)] + [(10, 1, 3, 3)] * 199
