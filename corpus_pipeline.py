"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the table directory, and processes the
full output of the previous stage. All but the last return the columns of `documents`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stipend.llm import jaccard, lines, mixing, queries
from stipend.llm.text import WORD_PATTERN
from stipend.llm.workspace import Workspace
from stipend.sources.scratch import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or that a model fit on `labels` flags as junk or toxic."""
    labels = queries.read(spark, sf_dir, "labels")
    return (
        queries.grade_with_labels(docs.select(COLUMNS), labels)
        .filter("keep")
        .select(COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate matching lines and drop documents that lose all their words as a result.

    This stage and the next two also deduplicate rows by id and drop rows with a null id. Null and
    empty texts pass through unchanged.
    """
    cleaned = lines.remove_repeated_lines(docs.select(COLUMNS))
    is_modified = F.col("n_removed") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    filtered = cleaned.filter(~is_modified | F.col("text").rlike(WORD_PATTERN))
    return filtered.withColumn("n_chars", n_chars).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Texts with no words never match."""
    return jaccard.drop_near_duplicates(docs.select(COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its weight, using a document at most three times."""
    return mixing.apply_mix(docs.select(COLUMNS), queries.mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including repeats, into sequences. Null text is one EOS id."""
    return queries.packing_manifest(docs)


PIPELINE_STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = queries.read(spark, sf_dir)
    with Workspace(spark) as workspace:
        for _, stage in PIPELINE_STAGES:
            docs = workspace.save(stage(spark, docs, sf_dir))
        return materialize(docs)
