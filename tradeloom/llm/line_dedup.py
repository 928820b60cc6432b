"""Remove exact and near-duplicate lines across a corpus, entirely in Spark SQL."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.arrays import let
from tradeloom.llm.documents import (
    broadcast_if_small,
    document_key,
    pack_rows,
    unpack_rows,
)
from tradeloom.llm.minhash import MinHashConfig, cluster_similar_lines, with_lsh_buckets
from tradeloom.llm.repeats import find_duplicate_hashes
from tradeloom.plans.workspace import Materializer, materialize, scratch_tables

WHITESPACE_CHARS = " \t\v\f\r"


def dedup_lines(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one line per cluster of similar lines, and add the non-blank line counts ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and trimmed before comparison. A cluster is a connected component of similar lines,
    and its first line by ``doc_id`` and then position is kept. Blank lines and null texts are preserved, and no rows
    are dropped. Duplicate rows are treated as one document and all get the same text.
    """
    return unpack_rows(
        _rebuild_deduplicated_docs(docs, similarity),
        **{name: F.col(name) for name in ("text", "n_lines", "n_removed")}
    )


def drop_repeated_lines(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate like ``dedup_lines``, but return only the input columns and drop documents that lose all their lines.

    If an ``n_chars`` column exists, it is updated for each text that changed.
    """
    is_changed = F.col("n_removed") > 0
    columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_changed, length).otherwise(F.col("row.n_chars"))
    return unpack_rows(
        _rebuild_deduplicated_docs(docs, similarity).filter(
            (F.array_size("kept") > 0) | ~is_changed
        ),
        **columns
    )


def _rebuild_deduplicated_docs(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return each packed row with its ``kept`` line numbers, deduplicated ``text``, ``n_lines`` and ``n_removed``."""
    rows = pack_rows(docs, document_key()).join(
        broadcast_if_small(_select_lines_to_keep(docs, similarity)), "key", "left"
    )
    rows = rows.select(
        "row",
        F.coalesce("kept", F.array()).alias("kept"),
        F.split("row.text", "\n").alias("lines"),
    )
    line_numbers = F.sequence(F.lit(0), F.array_size("lines") - 1)
    rows = rows.withColumn(
        "blank",
        F.filter(line_numbers, lambda line_no: _is_blank(F.get("lines", line_no))),
    )
    remaining_lines = F.transform(
        F.sort_array(F.concat("kept", "blank")), lambda line_no: F.get("lines", line_no)
    )
    n_lines = F.coalesce(F.array_size("lines") - F.array_size("blank"), F.lit(0)).cast(
        "long"
    )
    n_removed = n_lines - F.array_size("kept")
    text = F.when(n_removed > 0, F.array_join(remaining_lines, "\n")).otherwise(
        F.col("row.text")
    )
    return rows.withColumns({"text": text, "n_lines": n_lines, "n_removed": n_removed})


def _select_lines_to_keep(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return the line numbers to retain (``kept``) for each document ``key``."""
    texts = docs.select(document_key().alias("key"), "text")
    with scratch_tables(docs.sparkSession) as store:
        lines = store(_bucket_distinct_lines(texts, similarity))
        members = _find_bucket_members(lines, similarity, store)
        candidates = members.select("line_id", "key", "line_no").distinct()

        forest = cluster_similar_lines(
            members, _lookup_line_texts(candidates, texts, store), similarity, store
        )
        clusters = forest.find(candidates, "line_id", "root").groupBy("root")
        first_occurrences = clusters.agg(
            F.min_by("line_id", F.struct("key", "line_no")).alias("line_id")
        )
        duplicates = store(
            candidates.select("line_id").join(first_occurrences, "line_id", "anti")
        )
        deduplicated = lines.join(broadcast_if_small(duplicates), "line_id", "anti")
        return materialize(_group_by_document(deduplicated, F.col("line_no"), "kept"))


def _find_bucket_members(
    lines: DataFrame, similarity: MinHashConfig, store: Materializer
) -> DataFrame:
    """Return one row per line and shared LSH ``bucket``, with the bucket's ``size`` and ``pivot`` line."""
    shared_buckets = store(
        find_duplicate_hashes(lines, "buckets", similarity.bands).toDF("bucket")
    )
    line_buckets = lines.select(
        "line_id", "key", "line_no", F.explode("buckets").alias("bucket")
    )
    members = store(line_buckets.join(broadcast_if_small(shared_buckets), "bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("line_id").alias("pivot")
    )
    return store(members.join(broadcast_if_small(store(bucket_stats)), "bucket"))


def _group_by_document(lines: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Collect each line's ``value`` into a list per document ``key``.

    A document's lines are spread across all partitions, so partial aggregation before the shuffle would merge nothing.
    Grouping by the key's fields lets Spark sort on a numeric column, which is much faster than sorting on a struct.
    """
    repartitioned = lines.select("key.*", value.alias(output_col)).repartition(
        "rank", "digest"
    )
    grouped = repartitioned.groupBy("rank", "digest").agg(
        F.collect_list(output_col).alias(output_col)
    )
    return grouped.select(F.struct("rank", "digest").alias("key"), output_col)


def _bucket_distinct_lines(texts: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return each distinct line's ``line_id``, first occurrence (``key``, ``line_no``) and LSH ``buckets``.

    Exact duplicates, identified by a 128-bit hash, are merged before the shuffle. More frequent lines get smaller ids,
    so a bucket's pivot tends to be the original that its near duplicates derive from.
    """
    lines = texts.select(
        "key.*", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn("line", _trim_line(F.col("line"))).filter(
        F.col("line") != ""
    )
    distinct_lines = lines.groupBy(
        F.xxhash64("line").alias("high"), F.xxhash64(F.lit(1), "line").alias("low")
    ).agg(
        F.min(F.struct("rank", "digest", "line_no")).alias("place"),
        F.count("*").alias("copies"),
        F.any_value("line").alias("line"),
    )
    bucketed = with_lsh_buckets(
        distinct_lines.select("high", "low", "place.*", "copies", "line"), similarity
    )
    line_id = F.monotonically_increasing_id() - F.shiftleft(
        F.floor(F.log2("copies")), 57
    )
    return bucketed.select(
        line_id.alias("line_id"),
        F.struct("rank", "digest").alias("key"),
        "line_no",
        "buckets",
    )


def _lookup_line_texts(
    lines: DataFrame, texts: DataFrame, store: Materializer
) -> DataFrame:
    """Look up the ``line`` for each ``line_id`` by rereading the documents, which is cheaper than materializing all lines."""
    line_refs = store(
        _group_by_document(lines, F.struct("line_id", "line_no"), "wanted")
    )

    def extract_lines(doc_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda ref: ref.withField(
                "line", _trim_line(F.get(doc_lines, ref["line_no"]))
            ),
        )

    line_texts = texts.join(broadcast_if_small(line_refs), "key").select(
        F.inline(let(F.split("text", "\n"), extract_lines))
    )
    return store(line_texts.select("line_id", "line").distinct())


def _is_blank(line: Column) -> Column:
    """Check whether a line is blank. Whitespace sorts before ``!``, so a single comparison rules out most lines."""
    return (line < "!") & (F.btrim(line, F.lit(WHITESPACE_CHARS)) == "")


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace. ``btrim`` scans the whole line, so it is applied only to lines that need it."""
    whitespace_checks = [
        predicate(char)
        for char in WHITESPACE_CHARS
        for predicate in (line.startswith, line.endswith)
    ]
    return F.when(
        reduce(or_, whitespace_checks), F.btrim(line, F.lit(WHITESPACE_CHARS))
    ).otherwise(line)
