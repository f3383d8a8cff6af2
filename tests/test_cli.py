"""End-to-end CLI tests, from raw input files to published reports."""

from pathlib import Path

import pytest

from stipend.cli import main
from stipend.plans import maintenance, steps
from stipend.plans.publishing import CONTROL_COLUMNS
from stipend.reports.concentration import state_concentration
from stipend.sources.warehouse import Warehouse
from tests import small_country
from tests.support import offered, rows, make_staging_row, write_file, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def stipend(*arguments) -> int:
    return main([str(argument) for argument in arguments])


@pytest.fixture
def delivered(tmp_path) -> Path:
    """Write small_country as a raw CSV with a synthetic trailer line and return its directory."""
    municipalities = {
        key: f"{state};{key};{name}"
        for key, name, state in small_country.MUNICIPALITIES
    }
    lines = [
        f'{payroll_month};{reference_month};{municipalities[municipality_id]};;{person_id};"P{person_id}";{str(amount).replace(".", ",")}'
        for payroll_month, reference_month, municipality_id, person_id, amount in small_country.PAYMENTS
    ]
    (tmp_path / "delivered").mkdir()
    (tmp_path / "delivered" / "half_year.csv").write_text(
        "\n".join([*lines, "TOTAL;15"])
    )
    return tmp_path / "delivered"


def test_raw_files_and_typed_tables_produce_same_reports(
    spark, country, delivered, tmp_path
):
    output_dir = tmp_path / "out"
    assert stipend("files-to-reports", delivered, output_dir, "--city", "ALFA") == 0
    tables, reports = (
        Warehouse(spark, str(output_dir / name)) for name in ("tables", "reports")
    )
    expected = rows(
        state_concentration(country.read("payments"), country.read("municipalities"))
    )
    assert reports.tables == sorted(CONTROL_COLUMNS)
    assert rows(reports.read("state_concentration")) == expected
    assert rows(reports.read("continuous_dependency")) == [(2, 1, 50)]
    assert rows(
        tables.read(steps.REJECTED_ROWS_TABLE), "file_name", "bad_line", "reason"
    ) == [("half_year.csv", "TOTAL;15", "malformed line")]

    assert (
        stipend("reports", tables.root, reports.root, "--focus-states", "DF", "--n", 1)
        == 0
    )
    rerun_reports = Warehouse(spark, reports.root)
    assert rows(rerun_reports.read("state_concentration")) == expected
    assert rows(rerun_reports.read("top_municipalities"), "state") == [("DF",), ("DF",)]


def test_maintenance_commands_on_attached_tables(tmp_path, capsys):
    root = tmp_path / "warehouse"
    payments_path = write_file(
        tmp_path / "july.parquet", "new_payments", [offered(3, 20, 7)]
    )
    deletes_path = write_file(
        tmp_path / "deletes.parquet", "municipality_deletes", [(1, 20)]
    )
    id_changes_path = write_file(
        tmp_path / "recodes.parquet", "municipality_id_changes", [(20, 21)]
    )
    assert (
        stipend(
            "attach", root, write_tables(tmp_path / "plain", **small_country.TABLES)
        )
        == 0
    )
    assert stipend("add-counter", root) == 0
    assert stipend("insert", root, "--payments", payments_path) == 0
    assert stipend("delete", root, "municipalities", deletes_path, "--strict") == 1
    assert stipend("renumber", root, "municipalities", id_changes_path) == 0
    assert stipend("compact", root, "payments") == 0
    assert stipend("check-keys", root) == 0
    assert "refused: blocked deletes: 1" in capsys.readouterr().err
    statement = """SELECT concat(persons, ' of ', beneficiary_count)
                   FROM municipality_profile(21, 2024) JOIN municipalities USING (state)"""
    assert stipend("sql", root, statement) == 0
    assert "|3 of 3" in capsys.readouterr().out


def test_batch_and_streaming_loads_write_to_same_tables(spark, delivered, tmp_path):
    root = tmp_path / "warehouse"
    correction_path = write_file(
        tmp_path / "fix.parquet", "staging_payments", [make_staging_row(amount="1")]
    )
    write_file(tmp_path / "inbox" / "1.parquet", "new_payments", [offered(1, 10, 7)])
    assert stipend("stream-files", root, delivered, "--batch-size", 10**6) == 0
    assert stipend("stage", root, delivered) == 0
    assert stipend("load", root, "--mode", "increment") == 0
    assert (
        stipend("load", root, correction_path, "--format", "parquet", "--mode", "merge")
        == 0
    )
    assert stipend("stream-payments", root, tmp_path / "inbox", "append") == 0
    assert Warehouse(spark, str(root)).read("payments").count() == 15 + 15 - 2 + 1 + 1


@pytest.mark.parametrize(
    ("arguments", "column"),
    [
        (["forecast"], "error_ratio"),
        (["forecast", "--month", "2024-07-01"], "forecast_persons"),
        (["clusters"], "late_share"),
        (["anomalies"], "main_reason"),
    ],
)
def test_learn_command_prints_summary_or_results(country, capsys, arguments, column):
    assert stipend("learn", country.root, *arguments) == 0
    assert column in capsys.readouterr().out


def test_runs_single_report_or_query(spark, tmp_path, capsys):
    input_dir = write_tables(tmp_path / "plain", **small_country.TABLES)
    output_dir = str(tmp_path / "out")
    assert (
        stipend("report", input_dir, "high_spend_municipalities", "--threshold", "2400")
        == 0
    )
    assert "7900.00" in capsys.readouterr().out
    assert (
        stipend("query", input_dir, "municipality_moves", "--output", output_dir) == 0
    )
    assert rows(spark.read.parquet(output_dir)) == [(10, 11, 1, 1)]


def test_output_option_writes_untruncated_result(spark, country, tmp_path):
    statement = "SELECT * FROM range(500)"
    assert stipend("sql", country.root, statement, "--output", tmp_path / "all") == 0
    assert spark.read.parquet(str(tmp_path / "all")).count() == 500
    assert (
        stipend(
            "report", country.root, "payment_outliers", "--output", tmp_path / "all"
        )
        == 1
    )


def test_load_by_month_requires_name(delivered, tmp_path, capsys):
    assert stipend("load", tmp_path / "warehouse", delivered, "--mode", "by-month") == 1
    assert "needs a --name" in capsys.readouterr().err


def test_maintenance_run_logs_each_step_and_rejection(spark, country, tmp_path):
    input_dir = write_tables(
        tmp_path / "changes",
        staging_payments=[
            make_staging_row(person_id="3", municipality_id="12"),
            make_staging_row(amount="x"),
        ],
        new_persons=small_country.JULY_PERSONS,
        new_payments=[offered(6, 12), offered(8, 12)],
        person_id_changes=[(7, 70), (1, 2)],
        municipality_id_changes=[(12, 13)],
        person_deletes=[(1, 70), (2, 3)],
        municipality_deletes=[(1, 13)],
    )
    assert stipend("maintain", country.root, input_dir) == 0
    country.refresh()
    log_df = country.read(maintenance.LOG_TABLE)
    assert [row[4] for row in rows(log_df.filter("municipality_id = 11"))] == [
        2,
        1,
        1,
        1,
        1,
        1,
        1,
    ]
    assert rows(log_df.filter("municipality_id IN (12, 13)")) == [
        (0, 12, 0, 0, 0, 6),
        (1, 12, 1, 600, 1, 6),
        (2, 12, 2, 1200, 2, 7),
        (3, 12, 2, 1200, 2, 7),
        (4, 13, 2, 1200, 2, 7),
        (5, 13, 2, 1200, 2, 6),
        (6, 13, 2, 1200, 2, 6),
    ]
    assert rows(country.read(maintenance.REJECTIONS_TABLE), "step", "reason") == [
        (1, "amount: format"),
        (2, "unknown_person"),
        (3, "collision"),
        (5, "blocked"),
        (6, "blocked"),
    ]


def test_missing_directory_fails_with_one_line_error(tmp_path, capsys):
    assert stipend("reports", tmp_path / "nowhere", tmp_path / "out") == 1
    assert "refused: [PATH_NOT_FOUND]" in capsys.readouterr().err
