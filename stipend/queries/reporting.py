"""Reporting queries over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from stipend import defaults
from stipend.plans.publishing import control_totals, publish_reports
from stipend.queries import create_temp_warehouse
from stipend.reports import (
    amounts,
    audits,
    concentration,
    estimates,
    flows,
    headcounts,
    histories,
    profiles,
)
from stipend.sources.scratch import make_temp_path
from stipend.sources.tables import read_table, read_tables


def _read_payments_and_municipalities(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "payments", "municipalities")


def _read_star_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "payments", "persons", "municipalities")


def payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments of the default city's first beneficiary with prior-year arrears."""
    return histories.payment_history(*_read_star_tables(spark, data_dir))


def state_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of annual spend across states."""
    return concentration.state_concentration(
        *_read_payments_and_municipalities(spark, data_dir)
    )


def city_vs_state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly changes in beneficiaries for the default city and its state average."""
    return headcounts.city_vs_state_trend(
        *_read_payments_and_municipalities(spark, data_dir)
    )


def continuous_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the default city's beneficiaries paid for six months of the year."""
    return histories.continuous_dependency(
        *_read_payments_and_municipalities(spark, data_dir)
    )


def payment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments of more than twice their municipality's mean."""
    return audits.payment_outliers(*_read_star_tables(spark, data_dir))


def high_spend_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipalities with total spend above 50 million."""
    return concentration.high_spend_municipalities(
        *_read_payments_and_municipalities(spark, data_dir)
    )


def capital_vs_interior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend and beneficiary counts between the capital and the rest of its state."""
    return concentration.capital_vs_interior(
        *_read_payments_and_municipalities(spark, data_dir)
    )


def beneficiary_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's change in beneficiary count over the half year."""
    return headcounts.beneficiary_change(
        *_read_payments_and_municipalities(spark, data_dir)
    )


def median_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's median beneficiary count per municipality."""
    return headcounts.median_beneficiaries(
        *_read_payments_and_municipalities(spark, data_dir)
    )


def top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten municipalities by mean payment, in the focus states and nationally."""
    return amounts.top_municipalities(
        *_read_payments_and_municipalities(spark, data_dir)
    )


def value_band_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count low and high payments for the focus states and for all other states."""
    return amounts.value_band_split(*_read_payments_and_municipalities(spark, data_dir))


def state_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and standard deviation of payment amounts per state."""
    return amounts.state_amount_profile(
        *_read_payments_and_municipalities(spark, data_dir)
    )


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the twelve reports above and return their row counts and control totals."""
    return control_totals(
        publish_reports(spark, data_dir, make_temp_path(spark, "reports"))
    )


def municipality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the profile SQL table function and query it for the default city and year."""
    profiles.register_profile_function(
        *_read_payments_and_municipalities(spark, data_dir)
    )
    return spark.sql(
        "SELECT * FROM municipality_profile(?, ?)", [defaults.CITY_ID, defaults.YEAR]
    )


def municipality_profiles_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a summary for every municipality and year."""
    summaries = profiles.municipality_profiles_all(
        *_read_payments_and_municipalities(spark, data_dir)
    )
    return create_temp_warehouse(spark).replace("municipality_profiles", summaries)


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish spend and exact beneficiary counts for every area and period."""
    rollup = profiles.spend_rollup(*_read_payments_and_municipalities(spark, data_dir))
    return create_temp_warehouse(spark).replace("spend_rollup", rollup)


def beneficiary_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-line payment history for every beneficiary and municipality."""
    return histories.beneficiary_statements(*_read_star_tables(spark, data_dir))


def continuous_dependency_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six-month dependency for every municipality, ranked within its state."""
    return histories.continuous_dependency_all(
        *_read_payments_and_municipalities(spark, data_dir)
    )


def receipt_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each person's runs of consecutive paid months."""
    return histories.receipt_spells(read_table(spark, data_dir, "payments"))


def city_trends_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly changes in beneficiaries for every municipality and its state average."""
    return headcounts.city_trends_all(
        *_read_payments_and_municipalities(spark, data_dir)
    )


def beneficiary_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each state's monthly beneficiary entries, exits and moves over the half year."""
    return flows.beneficiary_flows(*_read_payments_and_municipalities(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention per state and monthly entry cohort over the full history."""
    return flows.cohort_retention(*_read_payments_and_municipalities(spark, data_dir))


def spend_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each state's monthly spend change into entries, exits, increases and decreases."""
    return flows.spend_change_breakdown(
        *_read_payments_and_municipalities(spark, data_dir)
    )


def municipality_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report beneficiary moves between municipalities."""
    return flows.municipality_moves(read_table(spark, data_dir, "payments"))


def municipality_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each state's spend across its municipalities."""
    return concentration.municipality_concentration(
        *_read_payments_and_municipalities(spark, data_dir)
    )


def person_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of annual spend across beneficiaries."""
    return concentration.person_concentration(
        *_read_payments_and_municipalities(spark, data_dir)
    )


def state_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and the 99th percentile of amounts, per state and nationally."""
    return amounts.state_amount_percentiles(
        *_read_payments_and_municipalities(spark, data_dir)
    )


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persons paid more than once for the same month."""
    return audits.repeated_payments(read_table(spark, data_dir, "payments"))


def arrears_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each state's payroll spend by payment delay."""
    return audits.arrears_aging(*_read_payments_and_municipalities(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of payment amounts per municipality."""
    return estimates.approx_amount_quantiles(read_table(spark, data_dir, "payments"))


def approx_beneficiary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per municipality and month, and estimate beneficiaries per area and period."""
    sketches = estimates.municipality_sketches(
        *_read_payments_and_municipalities(spark, data_dir)
    )
    stored_sketches = create_temp_warehouse(spark).replace(
        "municipality_sketches", sketches
    )
    return estimates.approx_beneficiary_rollup(stored_sketches)


def approx_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per state and month, and estimate month-to-month retention from them."""
    sketches = estimates.state_sketches(
        *_read_payments_and_municipalities(spark, data_dir)
    )
    stored_sketches = create_temp_warehouse(spark).replace("state_sketches", sketches)
    return estimates.approx_retention(stored_sketches)
