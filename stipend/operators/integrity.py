"""Table-level checks for the constraints that a database would enforce on every write."""

from collections import Counter
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stipend.functions.bits import bit_mask
from stipend.operators.joins import count_by_key, lookup_join, keys_with_flag, union_all
from stipend.schema import MAX_LENGTH, OPTIONAL_COLUMNS
from stipend.sources.scratch import materialize

STAR_KEYS = ("municipality_id", "person_id", "payment_id")


class IntegrityError(ValueError):
    """Raised when an entire change is rejected because it would violate a table constraint."""


def text_rule(name: str) -> Column:
    """Return the rule a text column violates (`not_null` or `length`), or null if it is valid."""
    rule = F.when(F.length(name) > MAX_LENGTH[name], "length")
    return rule if name in OPTIONAL_COLUMNS else rule.when(F.isnull(name), "not_null")


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of the primary key `key`, with their `row_count`."""
    counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
    return counts.filter(F.isnull(key) | (F.col("row_count") > 1))


def domain_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each row once per invalid column, with `column_name` and `rule` added.

    `rules` maps each column to an expression that yields the violated rule's name, or null.
    """
    checks = [
        F.struct(F.lit(name).alias("column_name"), rule.alias("rule"))
        for name, rule in rules.items()
    ]
    return (
        df.filter(F.coalesce(*rules.values()).isNotNull())
        .select("*", F.inline(F.array(*checks)))
        .filter(F.col("rule").isNotNull())
    )


def orphan_rows(child: DataFrame, **parents: DataFrame) -> DataFrame:
    """Return the rows of `child` with a non-null foreign key that is missing from its parent.

    Each parent is passed under its key's name and adds a flag: `person_id` gives `missing_person`.
    Only keys are shuffled to find the missing ones, which are then joined back to the child.
    """
    flagged, flags = child, []
    for key, parent in parents.items():
        flag = f"missing_{key.removesuffix('_id')}"
        missing = count_by_key(key, used=child, held=parent).filter(F.col("held") == 0)
        flagged = lookup_join(
            flagged, materialize(keys_with_flag(missing, key, flag)), key, "left"
        )
        flags.append(flag)
    return (
        flagged.filter(F.coalesce(*flags))
        .fillna(False, flags)
        .select(*child.columns, *flags)
    )


def key_faults(
    primary: Mapping[str, DataFrame], foreign: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the `nulls`, `repeats` and `orphans` of several integer keys in one job.

    The arguments map each key column to the table where it is the primary or the foreign key.
    Keys are packed into bitmaps, 64 consecutive values per word, so sequential keys such as
    payment ids shrink 64-fold before the shuffle. The counts are exact.
    """
    sides = {True: primary, False: foreign}

    def union_key_values(key: str) -> DataFrame:
        return union_all(
            tables[key].select(key, F.lit(is_primary).alias("is_primary"))
            for is_primary, tables in sides.items()
            if key in tables
        )

    return union_all(
        _single_key_violations(union_key_values(key), key)
        for key in {**primary, **foreign}
    )


def _single_key_violations(key_values: DataFrame, key: str) -> DataFrame:
    """Compute `key_faults` for one key, which allows a fast group-by on one numeric column."""
    word = F.col("word")
    is_primary = F.col("is_primary")
    bit = bit_mask(F.col(key).bitwiseAND(63))
    indexed = key_values.withColumn("word", F.shiftright(key, 6))
    bitmaps = indexed.groupBy(word).agg(
        F.count_if(is_primary | F.isnull(key)).alias("rows"),
        F.bit_or(F.when(is_primary, bit).otherwise(0)).alias("held"),
        F.bit_or(F.when(~is_primary, bit).otherwise(0)).alias("used"),
    )
    orphan_bits = F.col("used").bitwiseAND(F.bitwise_not("held"))
    violations = bitmaps.groupBy(F.lit(key).alias("key")).agg(
        F.sum(F.when(word.isNull(), F.col("rows"))).alias("nulls"),
        F.sum(F.when(word.isNotNull(), F.col("rows") - F.bit_count("held"))).alias(
            "repeats"
        ),
        F.sum(F.bit_count(orphan_bits)).alias("orphans"),
    )
    return violations.fillna(0)


def count_key_violations(
    municipalities: DataFrame,
    persons: DataFrame,
    payments: DataFrame,
    keys: Collection[str] = STAR_KEYS,
) -> Counter:
    """Count violations of the three primary keys and both foreign keys, by key and kind.

    Only the key columns named in `keys` are read. See `key_faults` for the kinds of violation.
    """
    tables = dict(zip(STAR_KEYS, (municipalities, persons, payments)))
    primary = {key: tables[key] for key in keys}
    foreign = {key: payments for key in keys if key != "payment_id"}
    counts = key_faults(primary, foreign).collect() if keys else []
    kinds = ("nulls", "repeats", "orphans")
    return Counter({(row.key, kind): row[kind] for row in counts for kind in kinds})


def require_key_integrity(
    *star_tables: DataFrame,
    inherited: Counter | None = None,
    keys: Collection[str] = STAR_KEYS,
) -> None:
    """Raise `IntegrityError` if the tables' key violations exceed the `inherited` baseline."""
    if violations := count_key_violations(*star_tables, keys) - (
        inherited or Counter()
    ):
        messages = (
            f"{key} has {count} {kind}" for (key, kind), count in violations.items()
        )
        raise IntegrityError("; ".join(sorted(messages)))
