"""Incrementally maintain token totals by source, language and tokenizer version.

A counts table has one row per document, with the ``DIMENSIONS`` columns and ``n_tokens``. A change record has the
same dimensions and signed deltas, so inserts, updates and deletes can be unioned and summed.
"""

import uuid
from pathlib import PurePath
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.bpe import count_tokens
from tradeloom.plans.frames import literal_frame
from tradeloom.sources.filesystem import Location

DIMENSIONS = ("source", "lang", "tokenizer_version")
TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_documents long, n_tokens long"


def count_document_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return a counts table that includes ``doc_id``, using the tokenizer file's stem as the version."""
    counts_df = count_tokens(docs, tokenizer_path, keep=["doc_id", "source", "lang"])
    return counts_df.withColumn(
        "tokenizer_version", F.lit(PurePath(tokenizer_path).stem)
    )


def build_insert_changes(counts_df: DataFrame) -> DataFrame:
    """Build change records for inserted documents. Duplicate rows each count, and null counts are treated as 0."""
    return _build_changes(counts_df, 1, F.zeroifnull("n_tokens"))


def build_delete_changes(counts_df: DataFrame) -> DataFrame:
    """Build change records for deleted documents. To change a document's source, delete and reinsert it."""
    return _build_changes(counts_df, -1, -F.zeroifnull("n_tokens"))


def build_update_changes(counts_df: DataFrame) -> DataFrame:
    """Build change records that update token counts from ``previous_tokens`` to ``n_tokens``."""
    return _build_changes(
        counts_df, 0, F.zeroifnull("n_tokens") - F.zeroifnull("previous_tokens")
    )


def _build_changes(
    counts_df: DataFrame, document_delta: int, token_delta: Column
) -> DataFrame:
    delta_cols = F.lit(document_delta).cast("long").alias(
        "n_documents"
    ), token_delta.cast("long").alias("n_tokens")
    return counts_df.select(
        *(F.col(name).cast("string") for name in DIMENSIONS), *delta_cols
    )


def apply_changes(totals_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Merge changes into the totals and drop groups whose counts are both zero. Null is a valid dimension value.

    Batches can be applied out of order: an early delete leaves a negative total until its insert arrives.
    """
    by_dimensions = totals_df.unionByName(changes_df.select(totals_df.columns)).groupBy(
        *DIMENSIONS
    )
    merged_df = by_dimensions.agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    return merged_df.filter((F.col("n_documents") != 0) | (F.col("n_tokens") != 0))


def with_subtotals(totals_df: DataFrame) -> DataFrame:
    """Add source, language and corpus subtotals within each tokenizer version, labelled by ``level``."""
    version_cols = ["tokenizer_version"]
    grouping_sets = [
        [*version_cols, "source", "lang"],
        [*version_cols, "source"],
        [*version_cols, "lang"],
        version_cols,
    ]
    level = F.get(
        F.lit(["source_and_lang", "source", "lang", "corpus"]),
        F.grouping_id().cast("int"),
    )
    return totals_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        level.alias("level"),
        F.sum("n_documents").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )


class TokenRollup:
    """Token totals stored in a directory, with exactly-once batch commits. Supports only one writer at a time.

    Each commit writes a new snapshot of the totals, then publishes a commit log entry naming the snapshot and batch.
    A failure before publishing leaves the totals unchanged. ``commit`` can be used as a ``foreachBatch`` function.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Location(spark, path)
        self._log = self._folder / "commits"

    def totals(self) -> DataFrame:
        """Return the totals as of the latest commit, or an empty DataFrame if there are no commits."""
        if not (commits := self._commits()):
            return literal_frame(self._spark, [], TOTALS_SCHEMA)
        return self._spark.read.schema(TOTALS_SCHEMA).parquet(
            (self._folder / (self._log / commits[-1]).read_text()).path
        )

    def commit(self, changes_df: DataFrame, batch_id: int | str) -> bool:
        """Apply a batch and return True, or return False without reading it if ``batch_id`` is already committed."""
        commits = self._commits()
        encoded_batch_id = quote(str(batch_id), safe="")
        if any(name.partition("-")[2] == encoded_batch_id for name in commits):
            return False
        snapshot_name = f"totals-{uuid.uuid4().hex}"
        apply_changes(self.totals(), changes_df).write.parquet(
            (self._folder / snapshot_name).path
        )
        self._log.publish(f"{len(commits):012d}-{encoded_batch_id}", snapshot_name)
        return True

    def _commits(self) -> list[str]:
        return [name for name in self._log.names() if not name.startswith(".")]
