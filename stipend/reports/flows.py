"""Month-over-month reports on beneficiary entries, retention, moves, exits and spend changes."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stipend import defaults
from stipend.functions.bits import bitset_agg, has_bit
from stipend.functions.money import percent, total
from stipend.functions.periods import month_index, month_start
from stipend.operators.selection import join_municipalities, filter_reference_months
from stipend.operators.skew import repartition_unless_skewed

# Each bitset holds this many months, plus the preceding month.
MONTHS_PER_BITSET = 63


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar months from `start` to `end`, indexed by zero-based step."""

    start: date = defaults.FIRST_MONTH
    end: date = defaults.LAST_MONTH

    def __post_init__(self) -> None:
        if self.last_step < 1:
            raise ValueError("end must lie in a later month than start")

    @property
    def last_step(self) -> int:
        return (
            (self.end.year - self.start.year) * 12 + self.end.month - self.start.month
        )

    def select(self, payments: DataFrame) -> DataFrame:
        """Filter payments to the period's reference months and add the month offset as `step`."""
        step = month_index("reference_month") - month_index(F.lit(self.start))
        return filter_reference_months(payments, self.start, self.end).withColumn(
            "step", step
        )

    def month(self, step: Column) -> Column:
        """Return the first day of the month at offset `step`."""
        return F.add_months(F.lit(self.start.replace(day=1)), step)


def beneficiary_flows(
    payments: DataFrame, municipalities: DataFrame, period: Period = Period()
) -> DataFrame:
    """Break down each state's monthly headcount change into entries, exits and interstate moves."""
    step = F.col("step")
    # Bitsets overlap by one month: the last month of one is bit 0 of the next.
    bitset_indices = F.array_distinct(
        F.array(*(F.floor(offset / MONTHS_PER_BITSET) for offset in (step - 1, step)))
    )
    # Persons with the same paid months, both in the state and nationally, have identical flows,
    # so group them before exploding the bitsets into months.
    patterns = (
        join_municipalities(
            repartition_unless_skewed(period.select(payments), "person_id"),
            municipalities,
        )
        .withColumn("set", F.explode(bitset_indices))
        .groupBy("person_id", "state", "set")
        .agg(bitset_agg(step - F.col("set") * MONTHS_PER_BITSET).alias("here"))
        .withColumn(
            "anywhere", F.bit_or("here").over(Window.partitionBy("person_id", "set"))
        )
        .groupBy("state", "set", "here", "anywhere")
        .agg(F.count("*").alias("persons"))
    )
    bit = F.col("bit")
    in_state_curr = has_bit("here", bit)
    in_state_prev = has_bit("here", bit - 1)
    paid_curr = has_bit("anywhere", bit)
    paid_prev = has_bit("anywhere", bit - 1)
    return (
        patterns.withColumn(
            "bit", F.explode(F.sequence(F.lit(1), F.lit(MONTHS_PER_BITSET)))
        )
        .withColumn("step", (F.col("set") * MONTHS_PER_BITSET + bit).cast("int"))
        .filter(step.between(1, period.last_step) & (in_state_curr | in_state_prev))
        .groupBy("state", period.month(step).alias("month"))
        .agg(
            _sum_persons_if(in_state_curr & in_state_prev).alias("stayed"),
            _sum_persons_if(in_state_curr & ~paid_prev).alias("entered"),
            _sum_persons_if(in_state_curr & ~in_state_prev & paid_prev).alias(
                "moved_in"
            ),
            _sum_persons_if(in_state_prev & ~paid_curr).alias("exited"),
            _sum_persons_if(in_state_prev & ~in_state_curr & paid_curr).alias(
                "moved_out"
            ),
            (_sum_persons_if(in_state_curr) - _sum_persons_if(in_state_prev)).alias(
                "net_change"
            ),
        )
    )


def _sum_persons_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("persons")).otherwise(0))


def cohort_retention(payments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by a person's first paid month in a state.

    Covers the full history. Starting from its cohort month, each cohort has a row for every month
    for which the state has any payment.
    """
    histories = (
        join_municipalities(payments, municipalities)
        .groupBy("state", "person_id")
        .agg(F.collect_set(month_start("reference_month")).alias("months"))
    )
    paid_counts = (
        histories.withColumn("month", F.explode("months"))
        .groupBy("state", F.array_min("months").alias("cohort_month"), "month")
        .agg(F.count("*").alias("paid_persons"))
    )
    cohorts = (
        paid_counts.filter("month = cohort_month")
        .drop("month")
        .toDF("state", "cohort_month", "cohort_persons")
    )
    state_months = paid_counts.groupBy("state").agg(
        F.collect_set("month").alias("months")
    )
    return (
        cohorts.join(state_months, "state")
        .select(*cohorts.columns, F.explode("months").alias("month"))
        .filter("month >= cohort_month")
        .join(paid_counts, ["state", "cohort_month", "month"], "left")
        .fillna(0)
        .withColumn("paid_pct", percent("paid_persons", "cohort_persons"))
    )


def spend_change_breakdown(payments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Break down each state's monthly spend change into newcomers, leavers, raises and cuts.

    Covers every month after the earliest reference month in the data, through the latest. Leavers
    and cuts are negative, so the four components sum to `net_change`.
    """
    reference_month = month_start("reference_month")
    month = F.col("month")
    curr_amount = F.col("now")
    prev_amount = F.col("before")
    global_window = Window.partitionBy()
    return (
        join_municipalities(payments, municipalities)
        .withColumn(
            "month",
            F.explode(F.array(reference_month, F.add_months(reference_month, 1))),
        )
        .groupBy("state", "person_id", "month")
        .agg(
            F.sum(F.when(month == reference_month, F.col("amount"))).alias("now"),
            F.sum(F.when(month > reference_month, F.col("amount"))).alias("before"),
        )
        .groupBy("state", "month")
        .agg(
            total(F.when(prev_amount.isNull(), curr_amount)).alias("newcomers"),
            total(F.when(curr_amount.isNull(), -prev_amount)).alias("leavers"),
            total(F.when(curr_amount > prev_amount, curr_amount - prev_amount)).alias(
                "raises"
            ),
            total(F.when(curr_amount < prev_amount, curr_amount - prev_amount)).alias(
                "cuts"
            ),
            total(F.zeroifnull(curr_amount) - F.zeroifnull(prev_amount)).alias(
                "net_change"
            ),
        )
        .withColumns(
            {
                "first": F.min(month).over(global_window),
                "beyond": F.max(month).over(global_window),
            }
        )
        .filter("first < month AND month < beyond")
        .drop("first", "beyond")
    )


def _monthly_amounts_by_municipality(payments: DataFrame) -> DataFrame:
    month = month_start("reference_month").alias("month")
    return payments.groupBy("person_id", month, "municipality_id").agg(
        total().alias("amount")
    )


def municipality_moves(payments: DataFrame) -> DataFrame:
    """Count moves and distinct persons for each origin-destination pair of municipalities.

    A person's home municipality for a month is the one that paid them the most, with ties broken
    by lowest id. A move is a change of home municipality from one paid month to the next.
    """
    # Pre-aggregating bounds each person's window partition to months times municipalities.
    amounts = repartition_unless_skewed(
        payments, "person_id", _monthly_amounts_by_municipality
    )
    person_window = Window.partitionBy("person_id")
    home_window = person_window.orderBy("month", F.desc("amount"), "municipality_id")
    return (
        amounts.withColumn(
            "is_home", ~F.lag("month").over(home_window).eqNullSafe(F.col("month"))
        )
        .filter("is_home")
        .select(
            "person_id",
            F.lag("municipality_id")
            .over(person_window.orderBy("month"))
            .alias("from_municipality_id"),
            F.col("municipality_id").alias("to_municipality_id"),
        )
        .filter(F.col("from_municipality_id") != F.col("to_municipality_id"))
        .groupBy("from_municipality_id", "to_municipality_id")
        .agg(
            F.count("*").alias("moves"), F.count_distinct("person_id").alias("persons")
        )
    )
