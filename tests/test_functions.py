"""Compare column expressions with plain Python equivalents. Malformed values are synthetic."""

import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stipend.functions.money import ratio, rounded_percent
from stipend.functions.parsing import parse_amount, parse_date, parse_id
from tests.support import collect_in_order


def apply_parser(spark, parser, texts, *options):
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return dict(collect_in_order(df.select("text", parser(F.col("text"), *options))))


def round_to_hundredths(value: Fraction) -> Fraction:
    hundredths = int(abs(value) * 100 + Fraction(1, 2))
    return Fraction(-hundredths if value < 0 else hundredths, 100)


def test_parse_date_requires_valid_complete_dates(spark):
    valid = {"2024-1-1": date(2024, 1, 1), " 2024-02-29 ": date(2024, 2, 29)}
    invalid = [
        None,
        "",
        "2023-02-29",
        "202401",
        "2024",
        "2024-01",
        "2024-01-01 x",
        "0000-01-01",
    ]
    assert apply_parser(spark, parse_date, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parse_date_accepts_custom_format(spark):
    expected = {
        " 202401": date(2024, 1, 1),
        "202413": None,
        "2024-01-01": None,
        "20240115": None,
    }
    assert apply_parser(spark, parse_date, expected, "yyyyMM") == expected


def test_parse_id_requires_ascii_digits_within_64_bits(spark):
    valid = {" 0042 ": 42, "+7": 7, "0" * 40 + "1": 1, str(-(2**63)): -(2**63)}
    invalid = [None, "", "  ", "42.0", "1e3", "4 2", "7\n", "\t7", "\u0663", str(2**63)]
    assert apply_parser(spark, parse_id, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


AMOUNT_LIKE_STRINGS = st.from_regex(
    r" ?[+-]?[0-9]{0,10}[.,e]?[0459]{0,45}[ \n]?", fullmatch=True
)


@given(st.lists(AMOUNT_LIKE_STRINGS, min_size=60))
@example(
    ["600,005", "-600,005", "1.234,56", "99999999,994", "99999999,995", "600,", "NaN"]
)
def test_parse_amount_rounds_half_away_from_zero_within_ten_digits(spark, texts):
    def reference_parse(text):
        if re.fullmatch(r" *[+-]?[0-9]+([.,][0-9]+)? *", text):
            amount = round_to_hundredths(Fraction(text.replace(",", ".")))
            return amount if abs(amount) < 10**8 else None
        return None

    assert apply_parser(spark, parse_amount, texts) == {
        text: reference_parse(text) for text in texts
    }


@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(1, 10**18)), min_size=40
    )
)
@example(
    [(1, 800), (-1, 800), (2, 3), (10**14 - 1, 2 * 10**18), (9 * 10**18, 9 * 10**18)]
)
def test_percentages_are_exact_to_two_decimal_places(spark, pairs):
    numerators, denominators = zip(*pairs)
    df = spark.createDataFrame(pa.table({"part": numerators, "whole": denominators}))
    actual = collect_in_order(df.select(rounded_percent("part", "whole")))
    assert actual == [
        (round_to_hundredths(Fraction(100 * part, whole)),) for part, whole in pairs
    ]


def test_division_by_zero_returns_null(spark):
    one, zero = F.lit(Decimal(1)), F.lit(0)
    quotients = spark.range(1).select(ratio(one, zero), rounded_percent(one, zero))
    assert collect_in_order(quotients) == [(None, None)]
