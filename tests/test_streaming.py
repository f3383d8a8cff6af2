"""Tests for streaming jobs across restarts, with crashes before and after a batch commits."""

from contextlib import contextmanager
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from stipend.operators.integrity import require_key_integrity
from stipend.plans import changes, steps
from stipend.plans.loads import load_increment
from stipend.reports.headcounts import counter_lookup
from stipend.reports.load_summaries import municipality_summary
from stipend.schema import STAR_TABLES
from stipend.sources.tables import read_table_stream
from stipend.sources.warehouse import Warehouse
from stipend.streaming import counters, loads, monitors
from tests.support import (
    make_df,
    month,
    offered,
    make_payment,
    rows,
    make_staging_row,
    write_file,
)


class CrashBeforeCommitWarehouse(Warehouse):
    @contextmanager
    def change(self):
        with super().change() as txn:
            yield txn
            raise InterruptedError("made-up crash")


class CrashAfterCommitWarehouse(Warehouse):
    @contextmanager
    def change(self):
        with super().change() as txn:
            yield txn
        raise InterruptedError("made-up crash")


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job once per input batch and yields the warehouse after each.

    Each batch maps table names to rows. The second batch takes three attempts, so Spark replays
    it once after a pre-commit crash and once after a post-commit crash.
    """

    def run_batches(job, root, *batches):
        for index, batch in enumerate(batches):
            for table, records in batch.items():
                write_file(tmp_path / table / f"{index}.parquet", table, records)
            streams = [
                read_table_stream(spark, str(tmp_path / table), table)
                for table in batch
            ]
            for crashing_cls in (
                (CrashBeforeCommitWarehouse, CrashAfterCommitWarehouse)
                if index == 1
                else ()
            ):
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    job(crashing_cls(spark, root), *streams).awaitTermination()
            job(Warehouse(spark, root), *streams).awaitTermination()
            yield Warehouse(spark, root)

    return run_batches


def payments(*new_payments):
    return {"new_payments": new_payments}


def apply_id_change(warehouse, entity, change):
    table = {"person": "persons", "municipality": "municipalities"}[entity]
    changes.update_cascade(
        warehouse, table, make_df(warehouse.spark, f"{entity}_id_changes", [change])
    )


def collect_nonzero_counts(warehouse, table):
    counts = rows(warehouse.read(table), "municipality_id", "beneficiary_count")
    assert len(counts) == 5
    return {municipality_id: count for municipality_id, count in counts if count}


def test_beneficiaries_are_counted_once_per_municipality(run, country):
    snapshots = run(
        counters.stream_beneficiary_counts,
        country.root,
        payments(offered(1, 10), offered(1, 10), offered(None, 10), offered(1, 99)),
        payments(offered(1, 10), offered(1, 11), offered(2, 10, amount=None)),
        payments(offered(2, 10, month(1, 1990)), offered(3, 10, month(1, 1990))),
    )
    assert [
        collect_nonzero_counts(snapshot, counters.BENEFICIARY_COUNTS_TABLE)
        for snapshot in snapshots
    ] == [
        {10: 1},
        {10: 2, 11: 1},
        {10: 3, 11: 1},
    ]


def test_late_arriving_earlier_payment_reassigns_new_person_municipality(run, country):
    def make_batch(person_ids, *new_payments):
        return {
            "new_persons": [(person_id, None, None, None) for person_id in person_ids],
            **payments(*new_payments),
        }

    snapshots = run(
        counters.stream_new_person_counts,
        country.root,
        make_batch([1, 7, None], offered(1, 10), offered(7, 20, 5), offered(8, 11, 5)),
        make_batch([7, 8], offered(7, 30, 4), offered(7, 99, 1), offered(None, 10)),
        make_batch([], offered(7, 10, 6), offered(8, 10, 5), offered(9, 10)),
    )
    assert [
        collect_nonzero_counts(snapshot, counters.NEW_PERSON_COUNTS_TABLE)
        for snapshot in snapshots
    ] == [
        {20: 1},
        {30: 1, 11: 1},
        {30: 1, 10: 1},
    ]


def test_continuous_dependency_requires_exactly_six_months(run, country):
    snapshots = run(
        counters.stream_continuous_dependency,
        country.root,
        payments(
            *(offered(1, 10, m) for m in range(1, 6)), offered(1, 11, month(6, 2023))
        ),
        payments(
            offered(1, 10, 12), offered(1, 10, date(2024, 12, 31)), offered(1, 10, 1)
        ),
        payments(offered(1, 10, 7), *(offered(2, 10, m) for m in range(1, 9))),
    )
    assert [
        rows(snapshot.read(counters.DEPENDENCY_COUNTS_TABLE)) for snapshot in snapshots
    ] == [
        [(10, 1, 0, 0)],
        [(10, 1, 1, 0)],
        [(10, 2, 0, 2)],
    ]


def test_arrears_update_earlier_monthly_totals(run, country):
    *_, final = run(
        monitors.stream_monthly_totals,
        country.root,
        payments(offered(1, 10, 1, "700"), offered(4, 20), offered(4, 99)),
        payments(offered(2, 11, 1, "701", payroll=6)),
        payments(offered(3, 11, 1, "-1")),
    )
    assert rows(final.read(monitors.MONTHLY_TOTALS_TABLE)) == [
        ("BA", month(1), 1, 600, 0, 0),
        ("MG", month(1), 3, 1400, 1, 701),
    ]


def test_each_outlier_raises_exactly_one_alert(run, country):
    *_, final = run(
        monitors.stream_outlier_alerts,
        country.root,
        payments(offered(1, 20, 1, "1600"), offered(1, 12, 1, "9999")),
        payments(
            *[offered(None, 20, 1, "1600.01")] * 2,
            offered(1, 20, month(1, 2023), "9999"),
        ),
    )
    assert (
        rows(final.read(monitors.OUTLIER_ALERTS_TABLE))
        == [(*make_payment(None, 20, 1, "1600.01"), 800)] * 2
    )


def test_checked_payments_are_appended_or_rejected_exactly_once(run, country):
    noon = datetime(2024, 7, 1, 12)
    *_, final = run(
        loads.stream_checked_append,
        country.root,
        payments(offered(1, 10, at=noon), offered(1, 10, amount=None)),
        payments(offered(1, 10, at=noon), offered(7, 10, at=noon), offered(2, 10)),
    )
    assert rows(loads.summarize_daily_outcomes(final.since(country))) == [
        (noon.date(), "inserted", 2, 1200),
        (noon.date(), "unknown_person", 1, 600),
        (None, "inserted", 1, 600),
        (None, "missing_value", 1, 0),
    ]
    assert len(set(rows(final.read("payments"), "payment_id"))) == 18


def test_streamed_extract_rows_are_loaded_exactly_once(run, new_warehouse):
    *_, final = run(
        loads.stream_load_star,
        new_warehouse.root,
        {
            "staging_payments": [
                make_staging_row(),
                make_staging_row(person_id="", municipality_id="11"),
            ]
        },
        {
            "staging_payments": [
                make_staging_row(person_name="A"),
                make_staging_row(person_id="2"),
                make_staging_row(amount=""),
            ]
        },
    )
    assert rows(municipality_summary(final)) == [(10, 3, 2, 1800), (11, 0, 0, 0)]
    assert rows(final.read("persons"), "person_name") == [("P1",), ("P1",)]
    assert final.read(steps.REJECTED_ROWS_TABLE).count() == 1
    require_key_integrity(*map(final.read, STAR_TABLES))


def test_stream_with_missing_checkpoint_fails_to_start(spark, country, tmp_path):
    with country.change() as txn:
        txn.marks["last_batch_of_checked_append"] = 4
    with pytest.raises(ValueError, match="is lost"):
        loads.stream_checked_append(
            country, read_table_stream(spark, str(tmp_path), "new_payments")
        )


def test_running_stream_sees_external_commits_between_batches(spark, country, tmp_path):
    write_file(tmp_path / "inbox" / "0.parquet", "new_payments", [offered(3, 10)])
    payment_stream = read_table_stream(spark, str(tmp_path / "inbox"), "new_payments")
    query = counters.stream_live_counter(
        country, payment_stream, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert rows(counter_lookup(country.read("municipalities"), 10)) == [("ALFA", 3)]
        apply_id_change(Warehouse(spark, country.root), "municipality", (10, 99))
        write_file(
            tmp_path / "1.parquet", "new_payments", [offered(3, 99), offered(4, 99)]
        )
        (tmp_path / "1.parquet").rename(tmp_path / "inbox" / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(counter_lookup(country.read("municipalities"), 99)) == [("ALFA", 4)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (counters.stream_beneficiary_counts, counters.BENEFICIARY_COUNTS_TABLE),
        (counters.stream_continuous_dependency, counters.DEPENDENCY_COUNTS_TABLE),
        (counters.stream_new_person_counts, counters.NEW_PERSON_COUNTS_TABLE),
    ],
)
def test_counts_match_full_recount_after_keys_change_between_batches(
    spark, country, tmp_path, job, table
):
    def run_batch(file_name, *new_payments):
        new_persons = [(payment[3], "NEW", None, None) for payment in new_payments]
        inputs = (
            {"new_persons": new_persons}
            if table == counters.NEW_PERSON_COUNTS_TABLE
            else {}
        )
        streams = []
        for source_table, records in (inputs | payments(*new_payments)).items():
            write_file(tmp_path / source_table / file_name, source_table, records)
            streams.append(
                read_table_stream(spark, str(tmp_path / source_table), source_table)
            )
        job(country, *streams).awaitTermination()

    # Between batches, merge person 7 into person 50 and delete municipality 12.
    run_batch("first", offered(7, 10), offered(50, 10), offered(8, 12))
    staging_df = make_df(
        spark,
        "staging_payments",
        [make_staging_row(person_id="7", municipality_id="40")],
    )
    load_increment(country, staging_df)
    apply_id_change(country, "person", (7, 50))
    apply_id_change(country, "municipality", (10, 99))
    changes.delete_restrict(
        country, "municipalities", make_df(spark, "municipality_deletes", [(1, 12)])
    )
    run_batch("second", offered(50, 99), offered(8, 40), offered(9, 40))
    counts = country.read(table).drop("municipality_name", "state")
    assert {
        municipality_id: count for municipality_id, count, *_ in rows(counts) if count
    } == {40: 2, 99: 1}
