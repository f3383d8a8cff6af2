"""Management reports: yearly municipality profiles and rollups by area and period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stipend import defaults
from stipend.functions.bits import bitset_agg, has_bit
from stipend.functions.money import ratio, total
from stipend.functions.periods import MONTHS_OF_YEAR
from stipend.operators.selection import (
    join_municipalities,
    filter_reference_year,
    reference_year,
)
from stipend.operators.skew import repartition_unless_skewed

# Grouping columns for each geographic level: municipality, state and nation.
AREA_LEVELS = (("state", "municipality_id"), ("state",), ())

_PROFILE_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(wanted_id BIGINT, wanted_year INT)
RETURNS TABLE (
    municipality_name STRING, state STRING, total_amount DECIMAL(20, 2), persons BIGINT,
    avg_amount DOUBLE, first_month DATE, last_month DATE
)
RETURN
    SELECT municipality_name, state, sum(amount), count(DISTINCT person_id),
           double(sum(amount) * 100) / (count(*) * 100), min(reference_month), max(reference_month)
    FROM {located_payments}
    WHERE municipality_id = wanted_id AND reference_year = wanted_year
      AND reference_month >= make_date(wanted_year, 1, 1)
      AND reference_month <= make_date(wanted_year, 12, 31)
    GROUP BY municipality_name, state
"""


def municipality_profiles_all(
    payments: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Return total and mean amount, distinct persons and date range per municipality and year."""
    summaries = payments.groupBy(
        "municipality_id", reference_year(payments).alias("year")
    ).agg(
        total().alias("total_amount"),
        F.count_distinct("person_id").alias("persons"),
        ratio(total(), F.count("*")).alias("avg_amount"),
        F.min("reference_month").alias("first_month"),
        F.max("reference_month").alias("last_month"),
    )
    return summaries.join(municipalities, "municipality_id").select(
        "municipality_id", "year", "municipality_name", "state", *summaries.columns[2:]
    )


def municipality_profile(
    payments: DataFrame, municipalities: DataFrame, municipality_id: int, year: int
) -> DataFrame:
    """Return one profile row for a municipality and year, or no rows if it has no payments."""
    return (
        municipality_profiles_all(filter_reference_year(payments, year), municipalities)
        .filter(F.col("municipality_id") == municipality_id)
        .drop("municipality_id", "year")
    )


def register_profile_function(
    payments: DataFrame, municipalities: DataFrame, name: str = "municipality_profile"
) -> None:
    """Register a temporary SQL table function: `SELECT * FROM municipality_profile(id, year)`."""
    if not name.isidentifier():
        raise ValueError(f"not a function name: {name!r}")
    view = f"{name}_payments"
    payments_with_year = payments.withColumn("reference_year", reference_year(payments))
    join_municipalities(payments_with_year, municipalities).createOrReplaceTempView(
        view
    )
    payments.sparkSession.sql(
        _PROFILE_FUNCTION_SQL.format(name=name, located_payments=view)
    )


def roll_up(monthly: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate municipality-month rows to every area level, monthly and yearly (null `month`)."""
    grouping_sets = [
        [*area, *period] for area in AREA_LEVELS for period in (["month"], [])
    ]
    return monthly.groupingSets(grouping_sets, *AREA_LEVELS[0], "month").agg(*measures)


def rollup_label_columns(year: int) -> list[Column]:
    """Return the columns identifying a `roll_up` row: level, state, municipality_id and period."""
    level = (
        F.when(F.col("municipality_id").isNotNull(), "municipality")
        .when(F.col("state").isNotNull(), "state")
        .otherwise("nation")
    )
    period = F.concat_ws(
        "-", F.lit(f"{year:04}"), F.lpad(F.col("month").cast("string"), 2, "0")
    )
    return [
        level.alias("level"),
        F.col("state"),
        F.col("municipality_id"),
        period.alias("period"),
    ]


def _rollup_distinct_persons(payments: DataFrame) -> DataFrame:
    """Return partial counts that sum to the distinct person count of each `roll_up` row.

    Grouping sets would replicate each payment six times before the shuffle. Instead, each person
    gets one row per municipality with a month bitset, and that person's bitsets are merged at the
    state and national levels.
    """

    def merge_area_months(area: tuple[str, ...]) -> Column:
        """Merge a person's month bitsets within the area, emitting the result on only one row."""
        window = Window.partitionBy("person_id", *area)
        is_first_row = F.col("municipality_id") == F.min("municipality_id").over(window)
        area_columns = [
            (F.col(name) if name in area else F.lit(None)).alias(name)
            for name in AREA_LEVELS[0]
        ]
        return F.when(
            is_first_row,
            F.struct(*area_columns, F.bit_or("months").over(window).alias("months")),
        )

    levels = F.array(
        F.struct(*AREA_LEVELS[0], "months"), *map(merge_area_months, AREA_LEVELS[1:])
    )
    return (
        repartition_unless_skewed(payments, "person_id")
        .groupBy(*AREA_LEVELS[0], "person_id")
        .agg(bitset_agg(F.col("month")).alias("months"))
        .select(levels.alias("levels"))
        .select(F.inline("levels"))
        .dropna(subset="months")
        .groupBy(*AREA_LEVELS[0], "months")
        .agg(F.count("*").alias("persons"))
        .withColumn("month", F.explode(F.lit([*MONTHS_OF_YEAR, None])))
        .filter(F.col("month").isNull() | has_bit("months", F.col("month")))
    )


def spend_rollup(
    payments: DataFrame, municipalities: DataFrame, *, year: int = defaults.YEAR
) -> DataFrame:
    """Return payment count, total amount and exact distinct persons per area, by month and year."""
    year_payments = join_municipalities(
        filter_reference_year(payments, year), municipalities
    )
    year_payments = year_payments.withColumn("month", F.month("reference_month"))
    monthly = year_payments.groupBy(*AREA_LEVELS[0], "month").agg(
        F.count("*").alias("payments"), total().alias("total_amount")
    )
    sums = [
        F.sum("payments").alias("payments"),
        total("total_amount").alias("total_amount"),
    ]
    return (
        roll_up(monthly, *sums)
        .unionByName(_rollup_distinct_persons(year_payments), allowMissingColumns=True)
        .groupBy(*rollup_label_columns(year))
        .agg(*sums, F.sum("persons").alias("persons"))
    )
