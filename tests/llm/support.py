"""Helpers for building small test corpora. All texts, names, addresses and numbers are synthetic."""

import random
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.plans.frames import literal_frame

# Names of the operators' intermediate columns, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "rank",
    "digest",
    "line",
    "lines",
    "kept_lines",
    "bucket",
    "root",
    "count",
    "copies",
    "order",
    "block",
    "start",
    "terms",
    "word",
    "host",
    "path",
    "pattern",
    "place",
    "a.b",
)


def generate_text(seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def make_corpus_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return literal_frame(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(f"own {name}")
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
        }
    )


def assert_conflicting_columns_unchanged(rows: list, *extra_columns: str) -> None:
    assert rows and all(
        row[name] == f"own {name}"
        for row in rows
        for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
    )


def load_sample_texts(data_dir: str, table_name: str = "documents") -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
