"""Run the twelve standard reports together and publish them atomically."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stipend import defaults
from stipend.operators.joins import union_all
from stipend.plans.loads import load_star
from stipend.reports import (
    amounts,
    audits,
    concentration,
    digest,
    headcounts,
    histories,
)
from stipend.schema import STAR_TABLES
from stipend.session import run_concurrently
from stipend.sources.extract_files import read_extract_files
from stipend.sources.scratch import materialize, scratch_table
from stipend.sources.warehouse import Snapshot, Warehouse, open_tables

# The column summed for each report's control total, used to compare runs quickly.
CONTROL_COLUMNS = {
    "payment_history": "amount",
    "state_concentration": "total_amount",
    "city_vs_state_trend": "city_persons",
    "continuous_dependency": "continuous_persons",
    "payment_outliers": "amount",
    "high_spend_municipalities": "total_amount",
    "capital_vs_interior": "total_amount",
    "beneficiary_change": "person_change",
    "median_beneficiaries": "median_persons",
    "top_municipalities": "ranking",
    "value_band_split": "high_payments",
    "state_amount_profile": "max_amount",
}


@dataclass(frozen=True)
class ReportParameters:
    """All parameters accepted by the standard reports."""

    year: int = defaults.YEAR
    start: date = defaults.FIRST_MONTH
    end: date = defaults.LAST_MONTH
    months: int = defaults.CONTINUOUS_MONTHS
    person_id: int | None = None
    municipality_id: int = defaults.CITY_ID
    city: str = defaults.CITY
    state: str = defaults.STATE
    capital: str = defaults.CAPITAL
    focus_states: tuple[str, ...] = defaults.FOCUS_STATES
    exclude_states: tuple[str, ...] = defaults.STATES_WITHOUT_MEDIAN
    cutoff: Decimal = defaults.HIGH_PAYMENT_THRESHOLD
    threshold: Decimal = defaults.HIGH_SPEND_THRESHOLD
    factor: Decimal = defaults.OUTLIER_FACTOR
    n: int = defaults.RANKING_SIZE


def standard_reports(
    snapshot: Snapshot, parameters: ReportParameters
) -> dict[str, Callable[..., DataFrame]]:
    """Return the twelve report functions by name, each bound to `snapshot` and its parameters."""
    arguments = {name: snapshot.read(name) for name in STAR_TABLES} | vars(parameters)

    def bind_args(report: Callable[..., DataFrame], *arg_names: str) -> partial:
        return partial(
            report,
            **{
                name: arguments[name]
                for name in ("payments", "municipalities", *arg_names)
            },
        )

    reports = [
        bind_args(
            histories.payment_history, "persons", "person_id", "municipality_id", "year"
        ),
        bind_args(concentration.state_concentration, "year"),
        bind_args(headcounts.city_vs_state_trend, "city", "state", "year"),
        bind_args(histories.continuous_dependency, "city", "state", "year", "months"),
        bind_args(audits.payment_outliers, "persons", "year", "factor"),
        bind_args(concentration.high_spend_municipalities, "threshold"),
        bind_args(concentration.capital_vs_interior, "capital", "state", "year"),
        bind_args(headcounts.beneficiary_change, "start", "end"),
        bind_args(headcounts.median_beneficiaries, "exclude_states"),
        bind_args(amounts.top_municipalities, "focus_states", "year", "n"),
        bind_args(amounts.value_band_split, "focus_states", "year", "cutoff"),
        bind_args(amounts.state_amount_profile, "year"),
    ]
    return {report.func.__name__: report for report in reports}


def _precomputed_report_args(
    aggregates: digest.Digest,
) -> dict[str, dict[str, DataFrame]]:
    """Return each report's pre-aggregated arguments, which avoid rescanning the payments."""
    yearly_args = {"summaries": aggregates.summaries_of_year()}
    return {
        "payment_history": {},
        "state_concentration": {"payments": aggregates.paid_in_year(), **yearly_args},
        "city_vs_state_trend": {"payments": aggregates.paid_by_month()},
        "continuous_dependency": {"payments": aggregates.paid_by_month()},
        "payment_outliers": yearly_args,
        "high_spend_municipalities": {
            "payments": aggregates.persons,
            "summaries": aggregates.totals_of_all_years(),
        },
        "capital_vs_interior": {"payments": aggregates.paid_in_year()},
        "beneficiary_change": {"payments": aggregates.paid_on_days()},
        "median_beneficiaries": {"payments": aggregates.persons},
        "top_municipalities": yearly_args,
        "value_band_split": yearly_args,
        "state_amount_profile": yearly_args,
    }


def publish_reports(
    spark: SparkSession,
    tables_path: str,
    output: str,
    parameters: ReportParameters | None = None,
) -> Warehouse:
    """Run the twelve reports on the warehouse or plain tables at `tables_path`.

    Each is written to its own folder under `output`, and together they atomically replace the
    previous run's reports. The payments are scanned for the two `digest` aggregates and for the
    outliers, plus two scans filtered to the payment history's municipality.
    """
    snapshot, parameters = (
        open_tables(spark, tables_path),
        parameters or ReportParameters(),
    )
    reports = standard_reports(snapshot, parameters)
    published = Warehouse(spark, output)
    payments = snapshot.read("payments")
    year = parameters.year
    dates = (parameters.start, parameters.end)
    persons = digest.persons_by_municipality(
        payments, year, dates
    ).sortWithinPartitions("municipality_id")
    with published.change() as txn, ExitStack() as stack:
        aggregates = run_concurrently(
            spark,
            lambda: materialize(
                digest.amounts_by_municipality(payments, year, parameters.cutoff)
            ),
            lambda: stack.enter_context(scratch_table(persons)),
        )
        precomputed_args = _precomputed_report_args(
            digest.Digest(*aggregates, year, dates)
        )

        def write_report(name: str) -> None:
            txn.replace(name, reports[name](**precomputed_args[name]))

        run_concurrently(spark, *(partial(write_report, name) for name in reports))
    return published


def control_totals(published: Snapshot) -> DataFrame:
    """Return each published report's row count and the sum of its control column."""
    return union_all(
        published.read(name).select(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(column), F.lit(0))
            .cast("decimal(30,2)")
            .alias("control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    )


def files_to_reports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    parameters: ReportParameters | None = None,
    *,
    date_format: str | None = None,
    **file_options,
) -> Warehouse:
    """Load extract files into `<output>/tables` and publish the reports in `<output>/reports`.

    `file_options` are passed to `read_extract_files`.
    """
    extract = read_extract_files(spark, input_folder, **file_options)
    warehouse = Warehouse(spark, f"{output_folder}/tables")
    load_star(warehouse, extract, date_format=date_format)
    return publish_reports(
        spark, warehouse.root, f"{output_folder}/reports", parameters
    )
