"""Detect and remove documents that contain exact or approximate matches of benchmark text."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.batches import map_slices
from tradeloom.llm.documents import (
    broadcast_if_small,
    document_key,
    pack_rows,
    unpack_rows,
)
from tradeloom.llm.qgrams import MatchRules, PassageIndex
from tradeloom.plans.workspace import materialize

LEAKS_SCHEMA = "array<struct<item_id: long, edits: long, start: long, end: long>>"

# Characters of benchmark text per broadcast index. An index of this size takes about 85 MB.
BLOCK_CHARS = 2_000_000


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, the best match in the text per benchmark item (``item_id``, ``text``).

    Each match has an edit count (``edits``) and ``start`` and ``end`` offsets in code points of the original text.
    The best match has the fewest edits, with ties broken by longest and then earliest match. Null and empty texts on
    either side never match, and duplicate items count once.
    """
    joined = pack_rows(docs, document_key()).join(
        _find_leaks(docs, benchmark, rules, block_chars), "key", "left"
    )
    return unpack_rows(
        joined,
        contaminated=F.col("leaks").isNotNull(),
        leaks=F.coalesce("leaks", F.array().cast(LEAKS_SCHEMA)),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` would not flag, with only the input columns."""
    return unpack_rows(
        pack_rows(docs, document_key()).join(
            _find_leaks(docs, benchmark, rules, block_chars), "key", "left_anti"
        )
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules, block_chars: int
) -> DataFrame:
    """Return the ``key`` and ``leaks`` of each contaminated document, without shuffling the document text."""
    texts = docs.select(document_key().alias("key"), "text")

    def search_corpus(index: PassageIndex) -> DataFrame:
        return map_slices(
            texts,
            "text",
            lambda batch: [index.search(batch)],
            f"leaks {LEAKS_SCHEMA}",
            ["key"],
        )

    search_results = reduce(
        DataFrame.union,
        map(search_corpus, _build_block_indexes(benchmark, rules, block_chars)),
    )
    matches = search_results.select("key", F.explode("leaks").alias("leak"))
    leaks = matches.groupBy("key").agg(
        F.sort_array(F.collect_set("leak")).alias("leaks")
    )
    return broadcast_if_small(materialize(leaks))


def _build_block_indexes(
    benchmark: DataFrame, rules: MatchRules, block_chars: int
) -> Iterator[PassageIndex]:
    """Yield one index per benchmark block of about ``block_chars`` characters. Each block costs one corpus scan."""
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    num_blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    for block_id in range(num_blocks):
        table = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        yield PassageIndex(
            table["item_id"].combine_chunks(), table["text"].combine_chunks(), rules
        )
