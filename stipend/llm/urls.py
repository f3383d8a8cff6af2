"""URL filtering by explicit rules, with a fallback to per-host path templates.

Pages are first aggregated by host and path to limit skew: the cost of a hot host depends only on
its number of distinct paths, which are distributed across all tasks. Each host's path tree is
then generalised one level at a time, for all hosts at once:

- ID-like segments, and rare segments with many rare siblings, are replaced with `*`.
- Siblings whose bad-page rate does not differ significantly from their pooled rate are merged
  into `~`. Their subtrees are merged too, which pools their label counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stipend.operators.joins import lookup_join
from stipend.sources.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
VARIABLE, MERGED = "*", "~"

# Matches a number, date, hash or UUID, with an optional file extension.
ID_SEGMENT_PATTERN = (
    r"(?<=/)(?=[a-fA-F_-]*+[0-9])[0-9a-fA-F_-]++(\.[A-Za-z]{1,5})?(?=/|\z)"
)

COUNT_COLUMNS = ("pages", "labelled", "bad")


class Rule(NamedTuple):
    """Allow or block the paths that start with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for building path templates and for blocking them."""

    # Segments below `min_pages` are rare; `min_variants` or more rare siblings become a wildcard.
    min_pages: int = 3
    min_variants: int = 8
    # Merge siblings whose bad-page rate is within this many standard errors of the pooled rate.
    merge_errors: float = 2.0
    # Maximum tree depth. The last level treats the rest of the path as a single segment.
    levels: int = 6
    # Purity is the bad-page rate, smoothed with `prior_pages` pseudo-counts at rate `prior_share`.
    prior_pages: float = 2.0
    prior_share: float = 0.5
    max_purity: float = 0.8


def split_urls(pages: DataFrame) -> DataFrame:
    """Parse `url` into `host` (ASCII-lowercased) and `path`. Both are empty if it has no `://`."""
    url, pattern = F.coalesce("url", F.lit("")), r"://([^/?#]*)([^?#]*)"
    host = F.translate(
        F.regexp_extract(url, pattern, 1), ascii_uppercase, ascii_lowercase
    )
    return pages.withColumns({"host": host, "path": F.regexp_extract(url, pattern, 2)})


def longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest rule matching `host` and `path` as a (`rule`, `verdict`) struct.

    Ties are broken by the order of `rules`.
    """
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    bad_label: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Assign each page the verdict of its longest matching rule, falling back to its template.

    Pages are labelled by the boolean `bad_label`, or by their rule where it is null. A template is
    blocked if its `purity` (smoothed bad-page rate) exceeds `settings.max_purity`. Returns
    `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity`.

    A null or schemeless URL has an empty host and path. Each input row counts as one page and
    produces one output row, regardless of its id. Other columns are ignored, and empty input
    produces empty output.
    """
    label = (
        (F.lit(None) if bad_label is None else bad_label).cast("boolean").alias("label")
    )
    parsed = split_urls(pages.select("page_id", "url", label)).select(
        "*",
        longest_matching_rule(rules).alias("ruling"),
        F.btrim(
            F.regexp_replace("path", ID_SEGMENT_PATTERN, VARIABLE), F.lit("/")
        ).alias("shape"),
    )
    is_bad = F.coalesce("label", F.col("ruling.verdict") == BLOCK)
    shapes, metrics = materialize_with_metrics(
        parsed.groupBy("host", "shape")
        .agg(
            F.count("*").alias("pages"),
            F.count(is_bad).alias("labelled"),
            F.count_if(is_bad).alias("bad"),
        )
        .withColumn("segments", F.split("shape", "/", settings.levels))
        .withColumn("template", F.lit("")),
        levels=F.max(F.size("segments")),
        # Path length is unbounded, so long paths count as several rows towards the broadcast limit.
        size=F.sum(F.ceil((F.octet_length("host") + F.octet_length("shape") + 1) / 64)),
    )
    size = metrics["size"] or 0
    for level in range(metrics["levels"] or 0):
        shapes = materialize(_extend_templates(shapes, level, settings, size))
    prior = settings.prior_pages
    purity = (F.sum("bad") + prior * settings.prior_share) / (F.sum("labelled") + prior)
    templates = shapes.groupBy("host", "template").agg(purity.alias("purity"))
    scored_shapes = lookup_join(
        shapes.select("host", "shape", "template"),
        templates,
        ["host", "template"],
        size=size,
    )
    template_verdict = F.when(F.col("purity") > settings.max_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("ruling.verdict", template_verdict).alias("verdict")
    scored = lookup_join(parsed, scored_shapes, ["host", "shape"], size=size)
    return scored.select(
        "page_id", "host", "path", "ruling.rule", verdict, "template", "purity"
    )


def _extend_templates(
    shapes: DataFrame, level: int, settings: TreeSettings, size: int
) -> DataFrame:
    """Append each shape's segment at `level`, or the wildcard replacing it, to its template."""
    parent_keys = ["host", "template"]
    child_keys = ["host", "template", "segment"]
    with_segment = shapes.withColumn("segment", F.get("segments", level))
    children = with_segment.filter(F.col("segment").isNotNull()).groupBy(child_keys)
    children = children.agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    is_rare = F.col("pages") < settings.min_pages
    labelled = F.col("labelled")
    has_many_variants = F.count_if(is_rare) >= settings.min_variants

    def sum_non_variable(value: Column) -> Column:
        """Sum `value` over the children that are not replaced with `VARIABLE`."""
        return F.when(has_many_variants, F.sum(F.when(~is_rare, value))).otherwise(
            F.sum(value)
        )

    parents = children.groupBy(parent_keys).agg(
        has_many_variants.alias("varies"),
        sum_non_variable((labelled > 0).cast("long")).alias("comparable"),
        F.try_divide(sum_non_variable(F.col("bad")), sum_non_variable(labelled)).alias(
            "share"
        ),
    )
    share = F.col("share")
    tolerance = settings.merge_errors * F.sqrt(labelled * share * (1 - share))
    within_tolerance = (labelled > 0) & (
        F.abs(F.col("bad") - labelled * share) <= tolerance
    )
    name = (
        F.when(F.col("varies") & is_rare, VARIABLE)
        .when((F.col("comparable") > 1) & within_tolerance, MERGED)
        .otherwise(F.col("segment"))
    )
    names = lookup_join(children, parents, parent_keys, size=size).select(
        *child_keys, name.alias("name")
    )
    extended_template = F.concat_ws("/", "template", "name")
    with_names = lookup_join(with_segment, names, child_keys, "left", size=size)
    return with_names.withColumn("template", extended_template).select(shapes.columns)
