"""Validation of an extract's all-string staging rows and their normalization into three tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stipend.functions.evaluation import with_pushdown_barrier
from stipend.functions.parsing import (
    looks_like_amount,
    looks_like_id,
    parse_amount,
    parse_date,
    parse_id,
)
from stipend.operators.integrity import text_rule
from stipend.operators.ordering import first_per_key
from stipend.schema import (
    MAX_LENGTH,
    MUNICIPALITIES,
    PAYMENT_VALUE_COLUMNS,
    PERSONS,
    STAGING,
)

# A value that passes its format check but fails to convert is out of range, not malformed.
_NUMBER_FORMAT_CHECKS = {
    "municipality_id": looks_like_id,
    "person_id": looks_like_id,
    "amount": looks_like_amount,
}


def _has_person() -> Column:
    """Check for a non-null, non-empty person id. Other rows hold a municipality but no payment."""
    return F.coalesce(F.col("person_id") != "", F.lit(False))


def _conversions(date_format: str | None) -> dict[str, Column]:
    return {
        "payroll_month": parse_date(F.col("payroll_month"), date_format),
        "reference_month": parse_date(F.col("reference_month"), date_format),
        "municipality_id": parse_id(F.col("municipality_id")),
        "person_id": parse_id(F.col("person_id")),
        "amount": parse_amount(F.col("amount")),
    }


def _conversion_rule(name: str, converted: Column) -> Column:
    rule = F.when(F.isnull(name), "not_null")
    if name in _NUMBER_FORMAT_CHECKS:
        rule = rule.when(_NUMBER_FORMAT_CHECKS[name](F.col(name)), "range")
    return F.when(converted.isNull(), rule.otherwise("format"))


def _validation_rules(converted: dict[str, Column]) -> dict[str, Column]:
    rules = {}
    for name in STAGING.names:
        rule = (
            text_rule(name)
            if name in MAX_LENGTH
            else _conversion_rule(name, converted[name])
        )
        rules[name] = (
            rule if name in MUNICIPALITIES.names else F.when(_has_person(), rule)
        )
    return rules


def staging_rules(date_format: str | None = None) -> dict[str, Column]:
    """Map each staging column to an expression for the first rule it violates, or null if valid.

    The rules are `not_null`, `length`, `format` and `range`. For rows without a person, only the
    municipality columns are validated.
    """
    return _validation_rules(_conversions(date_format))


def validate_staging(staging: DataFrame, date_format: str | None = None) -> DataFrame:
    """Convert and validate every staging row in a single pass.

    Returns the nine columns with months, ids and amount converted, plus `valid`. Invalid rows also
    have `rejected`, a struct for the quarantine table with the raw values, the file name and
    malformed line if the row came from `read_extract_files`, and the `reason`.
    """
    null_str = F.lit(None).cast("string")
    defaults = {
        name: null_str
        for name in ("file_name", "bad_line")
        if name not in staging.columns
    }
    converted = {f"_{name}": value for name, value in _conversions(date_format).items()}
    typed = {name: F.col(f"_{name}") for name in PAYMENT_VALUE_COLUMNS}
    errors = [
        F.concat(F.lit(f"{name}: "), rule)
        for name, rule in _validation_rules(typed).items()
    ]
    reason = F.when(F.isnull("bad_line"), F.concat_ws("; ", *errors)).otherwise(
        "malformed line"
    )
    rejected = F.struct(*STAGING.names, "file_name", "bad_line", "reason")
    return (
        staging.withColumns({**defaults, **converted})
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason") == "")
        .withColumn("rejected", F.when(~F.col("valid"), rejected))
        .withColumns(typed)
        .select(*STAGING.names, "valid", "rejected")
    )


def distinct_municipalities(df: DataFrame, *order_by: str) -> DataFrame:
    """Deduplicate converted rows by municipality id.

    Keeps the lowest state and the most frequent name within it, with ties going to the lowest
    name. Reports look up cities by name, so a rare misspelling must not be selected. Only an id's
    rows with the lowest `order_by` values are considered, and those columns stay in the output.
    """
    variants = df.groupBy(*MUNICIPALITIES.names, *order_by).agg(
        (-F.count("*")).alias("rarity")
    )
    return first_per_key(
        variants, "municipality_id", [*order_by, "state", "rarity"]
    ).drop("rarity")


def distinct_persons(df: DataFrame, *order_by: str) -> DataFrame:
    """Deduplicate converted rows by person id, keeping the first by `order_by`, name and tax id."""
    return first_per_key(df.select(*PERSONS.names, *order_by), "person_id", order_by)


def _filter_valid_rows(staging: DataFrame, key: str, *text_cols: str) -> DataFrame:
    """Return the rows with a parseable `key` and valid `text_cols`, with the key converted."""
    valid = staging.filter(F.coalesce(*map(text_rule, text_cols)).isNull())
    return valid.select(
        with_pushdown_barrier(**{key: parse_id(F.col(key))}), *text_cols
    ).dropna(subset=key)


def extract_municipalities(staging: DataFrame) -> DataFrame:
    """Build the municipality table from all staging rows with valid municipality columns."""
    return distinct_municipalities(_filter_valid_rows(staging, *MUNICIPALITIES.names))


def extract_persons(staging: DataFrame) -> DataFrame:
    """Build the person table from all staging rows with valid person columns."""
    return distinct_persons(_filter_valid_rows(staging, *PERSONS.names))


def build_payments(staging: DataFrame, date_format: str | None = None) -> DataFrame:
    """Build typed payments from rows whose months, ids and amount convert, keeping duplicates."""
    return staging.select(with_pushdown_barrier(**_conversions(date_format))).dropna()


def convert_payments(staging: DataFrame, date_format: str | None = None) -> DataFrame:
    """Convert every row with a person in one pass, keeping the failures `build_payments` drops.

    When a conversion fails, `unconvertible` holds the row's raw values and the first `column_name`
    that failed.
    """
    converted = with_pushdown_barrier(**_conversions(date_format))
    failed = F.coalesce(
        *(F.when(F.isnull(name), name) for name in PAYMENT_VALUE_COLUMNS)
    )
    unconvertible = F.when(
        failed.isNotNull(), F.col("text").withField("column_name", failed)
    )
    return (
        staging.filter(_has_person())
        .select(F.struct(*STAGING.names).alias("text"), *PAYMENT_VALUE_COLUMNS)
        .select("text", converted)
        .select(*PAYMENT_VALUE_COLUMNS, unconvertible.alias("unconvertible"))
    )


def unconvertible_payments(converted: DataFrame) -> DataFrame:
    """Return the raw values of the rows that `convert_payments` failed to convert."""
    return converted.filter(F.col("unconvertible").isNotNull()).select(
        "unconvertible.*"
    )
