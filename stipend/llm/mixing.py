"""Mix sources to target weights using hash-threshold sampling, without sorting documents.

A source whose target is 2.4 times its size is included twice in full, and the remainder is
sampled with a threshold on the hash of `doc_id`. The threshold comes from a histogram of word
counts by the hash's leading bits. Only the bucket containing the target is then refined, using
the next bits, until it holds one document. Window functions run over sources and buckets, never
over documents.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stipend.llm.corpus import deduplicate_by_id
from stipend.llm.text import WORD_PATTERN
from stipend.operators.joins import lookup_join
from stipend.sources.scratch import materialize, materialize_with_metrics

HASH_BITS = 60
BUCKET_BITS = 10

# An expression for the weight of a source, evaluated on a table with one row per source.
Weights = Callable[[Column], Column]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using `default` for unlisted sources."""

    def get_weight(source: Column) -> Column:
        cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return F.coalesce(*cases, F.lit(default))

    return get_weight


def cyclic_weights(*weights: float) -> Weights:
    """Assign `weights` round-robin to the sources in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(weight) for weight in weights])[source_index % len(weights)]

    return get_weight


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many whole `copies` of each document to include in a mix.

    A budget is a fraction of the corpus word count, allocated to sources by weight. Each `target`
    is capped at `max_epochs` times its `source_size`, and the excess is redistributed by weight.
    Each source ends up within half a document of its target. Mixes are nested: a larger budget
    includes every copy in a smaller one. Sampling depends on ids and `seed`, not on row order.

    Returns one row per document and `budget`, with `doc_id`, `source`, `size` (in words),
    `source_size`, `target` and `copies`. Null text has size 0, and a null source is treated as a
    regular source. Sources with no words or no positive weight get no copies. Null and duplicate
    ids are handled as in `deduplicate_by_id`. Other columns are ignored, and empty input produces
    empty output.
    """
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise ValueError(
            "budgets must not be missing or negative, nor max_epochs below 1"
        )
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = materialize(
        deduplicate_by_id(documents.select("doc_id", "text", "source")).select(
            "doc_id",
            F.struct("source").alias("origin"),
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
            .cast("long")
            .alias("size"),
            F.shiftrightunsigned(
                F.xxhash64("doc_id", F.lit(seed)), 64 - HASH_BITS
            ).alias("hash"),
        )
    )
    cutoffs = _compute_thresholds(
        doc_sizes, _compute_word_targets(doc_sizes, weights, budgets, max_epochs)
    )
    joined = _join_cutoffs(doc_sizes, cutoffs)
    copies = F.col("epochs") + (F.col("hash") < F.col("threshold")).cast("long")
    return joined.select(
        "doc_id",
        "budget",
        "origin.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, according to a single-budget `plan`."""
    records = deduplicate_by_id(documents).select("doc_id", F.struct("*").alias("row"))
    sampled = lookup_join(
        records, plan.filter("copies > 0").select("doc_id", "copies"), "doc_id"
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _compute_word_targets(
    doc_sizes: DataFrame, weights: Weights, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute the target word count per source and budget by water-filling.

    Sources saturate in order of cap divided by weight. Capping the first k sources and
    redistributing the remaining budget raises the level (words per unit weight) while those
    sources are actually saturated and lowers it afterwards, so the maximum level is the solution.
    """
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.greatest(weights(F.col("origin.source")), F.lit(0.0)))
        .withColumn(
            "budget", F.explode(F.lit(sorted({float(budget) for budget in budgets})))
        )
    )
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    budget_window = Window.partitionBy("budget")
    asc_window = budget_window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "origin"
    )
    desc_window = budget_window.orderBy(
        F.try_divide(cap, weight).desc_nulls_first(), F.desc("origin")
    )
    budget_words = F.col("budget") * F.sum("source_size").over(budget_window)
    remaining = budget_words - (F.sum(cap).over(asc_window) - cap)
    levels = sources.withColumn(
        "level", F.try_divide(remaining, F.sum(weight).over(desc_window))
    )
    allocation = weight * F.coalesce(F.max("level").over(budget_window), F.lit(0.0))
    return levels.select(
        "origin", "budget", "source_size", F.least(cap, allocation).alias("target")
    )


def _join_cutoffs(doc_sizes: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Join documents to their source's `cutoffs`, producing one row per document and budget."""
    cutoff = F.struct(*(name for name in cutoffs.columns if name != "origin"))
    cutoffs_by_source = cutoffs.groupBy("origin").agg(
        F.collect_list(cutoff).alias("cuts")
    )
    joined = lookup_join(doc_sizes, cutoffs_by_source, "origin", size=cutoffs.count())
    return joined.select(*doc_sizes.columns, F.inline("cuts"))


def _compute_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each target's number of full `epochs` and the hash `threshold` for one extra copy.

    While a cutoff is unresolved (`open`), its threshold is the start of the boundary bucket, and
    `missing` is the number of words to sample from that bucket.
    """
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remaining = F.col("target") - epochs * F.col("source_size")
    output_columns = [*targets.columns, "epochs"]
    cutoffs = targets.withColumns(
        {
            "epochs": epochs,
            "threshold": F.lit(0).cast("long"),
            "missing": remaining,
            "open": remaining > 0,
        }
    )
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        cutoffs, metrics = materialize_with_metrics(cutoffs, open=F.count_if("open"))
        if not metrics["open"]:
            break
        cutoffs = cutoffs.filter("NOT open").unionByName(
            _refine_cutoffs(doc_sizes, cutoffs.filter("open"), shift)
        )
    return cutoffs.select(*output_columns, "threshold")


def _refine_cutoffs(doc_sizes: DataFrame, cutoffs: DataFrame, shift: int) -> DataFrame:
    """Narrow each boundary bucket to the sub-bucket of 2 ** `shift` hashes containing its target."""
    bucket = F.col("bucket")
    remaining = F.col("missing")
    words = F.col("words")
    histogram = (
        _join_cutoffs(doc_sizes.filter("size > 0"), cutoffs)
        .withColumn("bucket", F.shiftright(F.col("hash") - F.col("threshold"), shift))
        .filter(bucket.between(0, 2**BUCKET_BITS - 1))
        .groupBy(*cutoffs.columns, "bucket")
        .agg(F.sum("size").alias("words"), F.count("*").alias("documents"))
    )
    preceding_words = (
        F.sum(words).over(Window.partitionBy("origin", "budget").orderBy(bucket))
        - words
    )
    boundary = histogram.withColumn("missing", remaining - preceding_words).filter(
        (remaining > 0) & (remaining <= words)
    )
    can_split = (F.col("documents") > 1) & F.lit(shift > 0)
    round_up = (~can_split & (2 * remaining >= words)).cast("long")
    threshold = F.col("threshold") + F.shiftleft(bucket + round_up, shift)
    return boundary.withColumns({"threshold": threshold, "open": can_split}).select(
        *cutoffs.columns
    )
