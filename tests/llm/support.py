"""Small test corpora and brute-force reference helpers. All texts are synthetic."""

import re
from collections.abc import Hashable, Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession

from stipend.llm.queries import duckdb_sql
from stipend.llm.text import WORD_PATTERN
from tests.support import rows

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su ta vö wi xo zu".split()

# Null, empty and blank texts, special characters, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "one"),
    (904, "no\u00a0break \x00 zero \U0001f600 İß\u2028end"),
    (905, "said twice"),
    (905, "said twice"),
    (906, None),
    (906, "later text"),
    (906, "earlier text"),
    (None, "nameless"),
]
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """start length size hash row group count first score lines repeats copies keep spans
    fingerprint n_removed bucket node rank label shape template host path class""".split()


def make_random_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = make_random_words(rng, rng.randint(0, 1))
    return words


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def with_conflicting_columns(table: DataFrame) -> DataFrame:
    return table.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def make_corpus(
    spark: SparkSession, documents: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of documents with `CONFLICTING_COLUMNS` appended."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return with_conflicting_columns(
        spark.createDataFrame(list(documents), schema).coalesce(3)
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_equals_sql(result_df: DataFrame, data_dir: str, name: str) -> None:
    conn = duckdb.connect()
    for table in ("documents", "embeddings"):
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = conn.sql(duckdb_sql(name))
    assert result_df.columns == expected.columns
    assert rows(result_df) == sorted(expected.fetchall())
