"""Predefined queries for every corpus operator, each called as `(spark, data_dir) -> DataFrame`.

`data_dir` holds the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `labels`
(doc_id, quality, toxic), `embeddings` (vec_id, embedding) and `pages` (page_id, url).

`sql/` contains DuckDB reference versions of some queries, written for clarity rather than scale.
"""

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stipend.llm import (
    fingerprints,
    jaccard,
    language,
    lines,
    mixing,
    packing,
    passages,
    quality,
    search,
    urls,
)
from stipend.sources.scratch import materialize
from stipend.sources.tables import table_path

# Toxic is the lowest grade because feature weights are additive. As the middle grade, it would need
# insult weights small enough that a text full of insults is not scored as junk.
TOXIC, JUNK, CLEAN = range(3)

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table))


def duckdb_sql(name: str) -> str:
    """Load the query in `sql/<name>.sql`, which expects views named after the tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def grade_with_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade documents with a model trained on `labels`, setting `keep` only for clean ones."""
    grade = (
        F.when(F.col("toxic") == 1, TOXIC)
        .when(F.col("quality") == 0, JUNK)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), CLEAN)
    )
    model = quality.train_quality_model(
        documents, labels.select("doc_id", grade.alias("grade"))
    )
    return quality.grade_documents(documents, model, min_grade=CLEAN)


def mix_plan(documents: DataFrame) -> DataFrame:
    """Plan a corpus-sized data mix, assigning `SOURCE_WEIGHTS` to the sources round-robin."""
    return mixing.plan_mix(documents, mixing.cyclic_weights(*SOURCE_WEIGHTS))


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's packed position, with a checksum in place of its token ids."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = packing.tokenize_and_split(documents, os.path.join(directory, TOKENIZER))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a text checksum."""
    cleaned = passages.remove_repeated_passages(read(spark, data_dir))
    irregular_whitespace = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    normalized = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), irregular_whitespace, " ")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus."""
    cleaned = lines.remove_repeated_lines(
        read(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% `held_out` split."""
    documents = read(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train_language_model(documents.filter(~held_out))
    predictions = language.identify_languages(documents, model).withColumn(
        "spans", F.to_json("spans")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def fingerprint_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its neighbour count within a Hamming distance of 3."""
    return fingerprints.summarize_neighbours(
        materialize(fingerprints.simhash(read(spark, data_dir)))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard.jaccard_components(read(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate class and its number of matches with similarity >= 0.8."""
    return jaccard.jaccard_join(read(spark, data_dir)).members


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of duplicate classes with Jaccard similarity >= 0.8, and their scores."""
    return jaccard.jaccard_join(read(spark, data_dir)).links


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (toxic 0, junk 1, clean 2) and `keep` flag."""
    graded = grade_with_labels(read(spark, data_dir), read(spark, data_dir, "labels"))
    return graded.select("doc_id", "expected_grade", "tail_probability", "keep")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner products for every 50th embedding, quantizing components to 1/256."""
    components = F.col("embedding").cast("array<double>")
    quantized = F.transform(
        components, lambda x: F.when(F.abs(x) < 2.0**54, F.floor(256 * x))
    )
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return search.top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for packing the whole corpus into sequences of at most 1024 tokens."""
    return packing_manifest(read(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using `URL_RULES`, or templates learned from the rules' verdicts."""
    return urls.filter_urls(read(spark, data_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words `mix_plan` samples from each document, including repeats."""
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    plan = mix_plan(read(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
