"""Two payment pre-aggregations that can serve ten of the twelve standard reports."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipend.functions.bits import bitset_agg, has_bit
from stipend.functions.money import total
from stipend.functions.periods import MONTHS_OF_YEAR, in_year
from stipend.operators.counters import PAIR_KEY
from stipend.operators.selection import amount_summaries


def amounts_by_municipality(
    payments: DataFrame, year: int, cutoff: Decimal
) -> DataFrame:
    """Compute `amount_summaries` split by an `in_year` flag that marks payments for `year`."""
    return amount_summaries(
        payments, in_year("reference_month", year).alias("in_year"), cutoff=cutoff
    )


def persons_by_municipality(
    payments: DataFrame, year: int, days: tuple[date, ...]
) -> DataFrame:
    """Aggregate payments by municipality and person.

    The `months` bitset and `amount` total cover `year`. The `days` bitset records which of the
    given reference dates have a payment.
    """
    reference_date = F.col("reference_month")
    is_in_year = in_year("reference_month", year)
    day_index = F.coalesce(
        *(F.when(reference_date == day, i) for i, day in enumerate(days))
    )
    return payments.groupBy(*PAIR_KEY).agg(
        bitset_agg(F.when(is_in_year, F.month(reference_date))).alias("months"),
        F.sum(F.when(is_in_year, F.col("amount"))).alias("amount"),
        bitset_agg(day_index).alias("days"),
    )


@dataclass(frozen=True)
class Digest:
    """Report inputs built from the stored `amounts_by_municipality` and `persons_by_municipality`.

    The `paid_` methods return far fewer rows than the payments table, but are equivalent to it for
    reports that need only the named granularity (year, month or specific days).
    """

    money: DataFrame
    persons: DataFrame
    year: int
    days: tuple[date, ...]

    def summaries_of_year(self) -> DataFrame:
        return self.money.filter("in_year").drop("in_year")

    def totals_of_all_years(self) -> DataFrame:
        return self.money.groupBy("municipality_id").agg(
            total("total_amount").alias("total_amount")
        )

    def paid_in_year(self) -> DataFrame:
        year_start = F.lit(date(self.year, 1, 1)).alias("reference_month")
        return self.persons.filter(F.col("months").isNotNull()).select(
            *PAIR_KEY, year_start, "amount"
        )

    def paid_by_month(self) -> DataFrame:
        return self._spelled_out(
            "months", {month: date(self.year, month, 1) for month in MONTHS_OF_YEAR}
        )

    def paid_on_days(self) -> DataFrame:
        return self._spelled_out("days", dict(enumerate(self.days)))

    def _spelled_out(
        self, bitset_column: str, dates_by_bit: dict[int, date]
    ) -> DataFrame:
        paid_dates = [
            F.when(has_bit(bitset_column, bit), F.lit(day))
            for bit, day in dates_by_bit.items()
        ]
        exploded = self.persons.select(
            *PAIR_KEY, F.explode(F.array(*paid_dates)).alias("reference_month")
        )
        return exploded.dropna(subset="reference_month")
