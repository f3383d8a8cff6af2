"""Tests for publishing the twelve reports from shared aggregates."""

from datetime import date
from decimal import Decimal

import pytest

from stipend.plans.publishing import ReportParameters, publish_reports, standard_reports
from stipend.session import run_concurrently
from stipend.sources.warehouse import Snapshot, open_tables
from tests import small_country
from tests.support import assert_rows, rows

EDGE_CASE_PARAMETERS = ReportParameters(
    year=2023,
    start=date(2024, 3, 15),
    end=date(2023, 12, 1),
    months=1,
    cutoff=Decimal(600),
    threshold=Decimal(20_000),
)


@pytest.mark.parametrize("parameters", [ReportParameters(), EDGE_CASE_PARAMETERS])
def test_published_reports_match_standalone_reports(
    spark, sample_tables, tmp_path, parameters
):
    published = publish_reports(spark, sample_tables, str(tmp_path), parameters)
    reports = standard_reports(open_tables(spark, sample_tables), parameters)
    standalone_results = run_concurrently(
        spark, *(lambda report=report: rows(report()) for report in reports.values())
    )
    for name, expected in zip(reports, standalone_results):
        assert_rows(rows(published.read(name)), expected)


def test_publishing_scans_payments_at_most_five_times(
    spark, country, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    original_read = Snapshot.read

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def instrumented_read(snapshot, name):
        df = original_read(snapshot, name)
        return df.mapInArrow(count_rows, df.schema) if name == "payments" else df

    monkeypatch.setattr(Snapshot, "read", instrumented_read)
    parameters = ReportParameters(municipality_id=10, city="ALFA", threshold=Decimal(0))
    publish_reports(spark, country.root, str(tmp_path / "reports"), parameters)
    assert 0 < rows_read.value <= 5 * len(small_country.PAYMENTS)
