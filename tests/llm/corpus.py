"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tastemate.sources.tables import create_literal_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "id",
    "salt",
    "owner",
    "node",
    "place",
    "rank",
    "key",
    "lines",
    "Piece",
    "a.b",
    "_" * 12,
)


def words(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)]


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(words(seed, n_words, alphabet))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    tokens = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(tokens)), n_edits),
        words(10**6 + seed, n_edits),
    ):
        tokens[index] = word
    return " ".join(tokens)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows with optional ``lang`` and ``source``."""
    padded_rows = [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    return create_literal_table(spark, padded_rows, SCHEMA).coalesce(3)


def create_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add passthrough columns, including an unhashable map, and ``output_columns`` the operator must overwrite."""
    extra_columns = dict.fromkeys((*CONFLICTING_COLUMNS, *output_columns), lit("mine"))
    return docs.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def collect_and_check_passthrough(result: DataFrame) -> list[dict]:
    """Collect rows in ``doc_id`` order, checking the passthrough columns from :func:`with_conflicting_columns`."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    rows = [row.asDict(recursive=True) for row in result.collect()]
    assert all(
        row[name] == "mine" and row["tags"] == {"a": 1}
        for row in rows
        for name in CONFLICTING_COLUMNS
    )
    return sorted(
        rows, key=lambda row: (row.get("doc_id") is None, row.get("doc_id") or 0)
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
