"""SimHash fingerprints of documents and the search for near ones, in built-in functions only.

The search follows Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stipend.llm.corpus import deduplicate_by_id
from stipend.llm.text import WHITESPACE_PATTERN
from stipend.operators.joins import lookup_join
from stipend.sources.scratch import materialize_with_metrics

FINGERPRINT_BITS = 64
MAX_TERM_WEIGHT = 16

# The votes on bit b and on bit b + 32 are added up in the two halves of one 64-bit sum.
HALF_BITS = FINGERPRINT_BITS // 2
LANE_LSB_MASK = 1 << HALF_BITS | 1

# Longer keys would take so many tables that comparing within larger buckets is cheaper.
MAX_KEY_BLOCKS = 4


def simhash(documents: DataFrame) -> DataFrame:
    """The 64-bit `fingerprint` of each `doc_id`.

    The terms are a text's distinct lower-cased words. Each votes for the set bits of its hash and
    against the others, and a bit is set if it wins; a tie leaves it clear. A term weighs its
    length, up to `MAX_TERM_WEIGHT`: long words are the rare ones, and unlike corpus counts this
    keeps fingerprints of different runs comparable.

    A null, empty or blank text gives 0. Null and repeated ids are treated as in `one_per_id`,
    other columns are ignored, and no rows give none.
    """
    return simhash_distinct(deduplicate_by_id(documents.select("doc_id", "text")))


def simhash_distinct(texts: DataFrame) -> DataFrame:
    """`simhash` for rows whose `doc_id` is already known to be unique."""
    terms = F.array_distinct(
        F.split(F.lower(F.coalesce("text", F.lit(""))), WHITESPACE_PATTERN)
    )
    voters = texts.select("doc_id", F.explode_outer(terms).alias("term")).select(
        "doc_id",
        F.xxhash64("term").alias("hash"),
        F.least(F.length("term"), F.lit(MAX_TERM_WEIGHT)).cast("long").alias("weight"),
    )
    # Terms are summed up in the task that reads their text, so one row per document is shuffled.
    ayes = [
        F.expr(
            f"sum((shiftright(hash, {bit}) & {LANE_LSB_MASK}) * weight) AS ayes_{bit}"
        )
        for bit in range(HALF_BITS)
    ]
    tallies = voters.groupBy("doc_id").agg(F.sum("weight").alias("votes"), *ayes)

    def outcome(bit: int) -> Column:
        in_favour = f"(shiftright(ayes_{bit % HALF_BITS}, {bit - bit % HALF_BITS}) & {2**HALF_BITS - 1})"
        return F.expr(f"shiftleft(bigint(2 * {in_favour} > votes), {bit})")

    fingerprint = reduce(
        lambda bits, bit: bits.bitwiseOR(bit), map(outcome, range(FINGERPRINT_BITS))
    )
    return tallies.select("doc_id", fingerprint.alias("fingerprint"))


def hamming_distance(one: Column, other: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(one.bitwiseXOR(other))


def hamming_similarity(one: Column, other: Column) -> Column:
    """The share of equal bits: 1 for equal texts, about a half for unrelated ones."""
    return 1 - hamming_distance(one, other) / FINGERPRINT_BITS


def table_masks(radius: int, fingerprints: int) -> list[int]:
    """The key bits of each table, as signed 64-bit masks.

    With the bits cut into `radius + k` blocks, two fingerprints within `radius` agree on at least
    k whole blocks, so they meet in the table for that choice of blocks. k is raised until there
    are as many keys as `fingerprints`, which changes the cost of a search and not its result.
    """
    if not 0 <= radius <= FINGERPRINT_BITS // 4:
        raise ValueError(f"radius must be between 0 and {FINGERPRINT_BITS // 4}")
    chosen = 1
    while (
        chosen < MAX_KEY_BLOCKS
        and 2 ** (FINGERPRINT_BITS * chosen / (radius + chosen)) < fingerprints
    ):
        chosen += 1
    count = radius + chosen
    blocks = [
        sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if bit * count // FINGERPRINT_BITS == at
        )
        for at in range(count)
    ]
    masks = [sum(choice) for choice in combinations(blocks, chosen)]
    return [
        mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS) for mask in masks
    ]


def _distinct_fingerprints(fingerprints: DataFrame) -> tuple[DataFrame, int]:
    """Each fingerprint once, with its number of `copies` and their `first_id`; and how many."""
    values = fingerprints.filter(F.col("fingerprint").isNotNull()).groupBy(
        "fingerprint"
    )
    values, found = materialize_with_metrics(
        values.agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id")),
        n=F.count("*"),
    )
    return values, found["n"]


def _search_tables(
    values: DataFrame, count: int, radius: int, tile_size: int
) -> DataFrame:
    """Rows of a `fingerprint` and some of the other values `near` it, each in exactly one row.

    A bucket is cut into tiles of about `tile_size` values, which are searched in different tasks.
    """
    masks = F.array(*(F.lit(mask).cast("long") for mask in table_masks(radius, count)))
    own = F.col("fingerprint")
    entries = values.select("*", F.posexplode(masks).alias("table", "mask")).select(
        *values.columns, "table", own.bitwiseAND(F.col("mask")).alias("key")
    )
    buckets = entries.groupBy("table", "key").count().filter("count > 1")
    buckets, found = materialize_with_metrics(
        buckets.select(
            "table", "key", F.ceil(F.col("count") / tile_size).alias("tiles")
        ),
        n=F.count("*"),
    )
    entries = lookup_join(entries, buckets, ["table", "key"], size=found["n"])
    own_tile = F.pmod(F.xxhash64(own), F.col("tiles")).alias("tile")
    tiles = entries.groupBy("table", "key", own_tile).agg(
        F.collect_list(F.struct(*values.columns)).alias("others")
    )
    every_tile = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
    probes = entries.select("fingerprint", "table", "key", every_tile)

    def first_met_here(other: Column) -> Column:
        differing = own.bitwiseXOR(other["fingerprint"])
        meets = F.transform(masks, lambda mask: differing.bitwiseAND(mask) == 0)
        close = F.bit_count(differing).between(1, radius)
        return close & (F.array_position(meets, True) == F.col("table") + 1)

    searched = probes.join(tiles.hint("merge"), ["table", "key", "tile"])
    return searched.select(
        "fingerprint", F.filter("others", first_met_here).alias("near")
    )


def find_near_fingerprint_pairs(
    fingerprints: DataFrame, radius: int = 3, tile_size: int = 1024
) -> DataFrame:
    """Every two different fingerprints within `radius` bits: `fingerprint` < `other`, `distance`.

    `fingerprints` is a result of `simhash`, and tells which documents each value stands for.
    """
    found = _search_tables(*_distinct_fingerprints(fingerprints), radius, tile_size)
    pairs = found.select("fingerprint", F.explode("near.fingerprint").alias("other"))
    apart = hamming_distance(F.col("fingerprint"), F.col("other"))
    return pairs.filter("fingerprint < other").withColumn("distance", apart)


def summarize_neighbours(
    fingerprints: DataFrame, radius: int = 3, tile_size: int = 1024
) -> DataFrame:
    """Sum up the documents within `radius` bits of each row of a `simhash` result.

    Gives `doc_id`, `fingerprint`, `n_near` (how many others) and `first_near_id` (the lowest id,
    its own included), without ever listing pairs. Both are null for a null fingerprint. The input
    is read twice, so a costly one should be materialized.
    """
    values, count = _distinct_fingerprints(fingerprints)
    others = _search_tables(values, count, radius, tile_size).select(
        "fingerprint",
        F.aggregate("near.copies", F.lit(0).cast("long"), lambda a, b: a + b).alias(
            "copies"
        ),
        F.array_min("near.first_id").alias("first_id"),
    )
    totals = (
        values.unionByName(others)
        .groupBy("fingerprint")
        .agg(
            (F.sum("copies") - 1).alias("n_near"),
            F.min("first_id").alias("first_near_id"),
        )
    )
    rows = fingerprints.select("doc_id", "fingerprint")
    summed = lookup_join(rows, totals, "fingerprint", "left", size=count)
    return summed.select("doc_id", "fingerprint", "n_near", "first_near_id")
