"""Cluster similar lines using MinHash over character shingles, LSH banding, exact Jaccard verification and union-find.

The loops over shingles and sketch pairs avoid integer addition. Spark checks every integer sum for overflow, and
loops with many such checks are slow to compile and run.
"""

import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.arrays import BYTES_PER_CHAR, encode_utf32, let
from tradeloom.llm.documents import broadcast_if_small
from tradeloom.llm.union_find import Forest
from tradeloom.plans.workspace import Materializer

# Shingles hashed per row. Batching avoids most of the aggregation's lookups. Must be a power of two.
SHINGLES_PER_ROW = 32

# Per-round growth factor for the number of probe lines in an unresolved bucket.
PROBE_GROWTH = 64

# Approximate number of lines per slice when a bucket is split across tasks.
SLICE_LINES = 2048

SKETCH_COLUMNS = [f"sketch_{index}" for index in range(16)]

# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. Lines are similar if the Jaccard index of their shingle sets is at least ``threshold``.

    A shingle has ``shingle_chars`` characters; a shorter line is a single shingle. Two lines with similarity s become
    candidates with a probability of about ``1 - (1 - s ** rows) ** bands``: by default 98.5% at 0.8 and 99.98% at 0.9.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 8
    rows: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.shingle_chars, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Shingles, bands and rows must be positive, and the threshold above 0 and at most 1"
            )


def with_lsh_buckets(lines: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Replace ``line`` with ``buckets``, one hash per signature band. The other columns must form a unique key.

    Using a generator and an aggregation lets this compile to a single loop, with no extra shuffle if the input is
    partitioned by a subset of that key. Each MinHash permutation shifts and XOR-masks the same shingle hash.
    """
    keys = [name for name in lines.columns if name != "line"]
    encoded = lines.select(*keys, encode_utf32(F.col("line")).alias("wide"))
    last_start = _last_shingle_start(F.col("wide"), similarity)
    batch_starts = F.sequence(
        F.lit(1), last_start, F.lit(SHINGLES_PER_ROW * BYTES_PER_CHAR)
    )
    starts = [
        F.least(F.col("first").bitwiseOR(index * BYTES_PER_CHAR), "last")
        for index in range(SHINGLES_PER_ROW)
    ]
    shingles = [_extract_shingle(F.col("wide"), start, similarity) for start in starts]
    # CRC32 is fast on short inputs. Its rare collisions affect only candidate selection.
    hashes = {
        f"hash_{index}": F.xxhash64(F.crc32(shingle))
        for index, shingle in enumerate(shingles)
    }
    hashed = encoded.select(
        "*", last_start.alias("last"), F.explode(batch_starts).alias("first")
    ).withColumns(hashes)

    def compute_minhash(band: int, row: int) -> Column:
        shift, mask = _permutation_params(band, row, similarity)
        return F.expr(
            f"min(least({', '.join(f'shiftleft({name}, {shift}) ^ {mask}L' for name in hashes)}))"
        )

    band_hashes = [
        F.xxhash64(
            F.lit(band), *(compute_minhash(band, row) for row in range(similarity.rows))
        )
        for band in range(similarity.bands)
    ]
    return hashed.groupBy(*keys).agg(F.array(*band_hashes).alias("buckets"))


def _permutation_params(
    band: int, row: int, similarity: MinHashConfig
) -> tuple[int, int]:
    """Return a permutation's shift and XOR mask. Each permutation orders by different leading bits of the hash."""
    index = band * similarity.rows + row
    return (
        48 * index // (similarity.bands * similarity.rows),
        random.Random(f"{band}/{row}").getrandbits(64) - 2**63,
    )


def cluster_similar_lines(
    members: DataFrame, texts: DataFrame, similarity: MinHashConfig, store: Materializer
) -> Forest:
    """Find the connected components formed by similar pairs within buckets, without enumerating all pairs.

    For each ``line_id``, ``members`` gives the ``bucket`` with its ``size`` and ``pivot``, and ``texts`` the ``line``.
    A two-line bucket is a single pair. Most larger buckets are resolved by comparing each line with the pivots it
    shares multiple bands with. In the rest, growing batches of probe lines are compared with lines in other components
    until every line has been a probe. No connection is missed, and a large cluster of near duplicates merges into one
    component long before all its pairs would be compared.
    """
    by_pair = members.filter("line_id != pivot").groupBy(
        F.col("line_id").alias("a"), F.col("pivot").alias("b")
    )
    pair_stats = by_pair.agg(F.count("*").alias("bands"), F.min("size").alias("size"))
    pivot_pairs = pair_stats.filter("size = 2 OR bands > 1").select("a", "b")
    forest = Forest().union(
        _verify_candidate_pairs(pivot_pairs, texts, similarity), store
    )

    unresolved = _find_unresolved_members(members.filter("size > 2"), forest, store)
    max_bucket_size = unresolved.agg(F.max("size")).first()[0] or 0
    num_probed = 0
    if max_bucket_size:
        texts = store(
            texts.join(
                broadcast_if_small(unresolved.select("line_id")), "line_id", "semi"
            )
        )
        sketches = store(_build_sketches(texts, similarity))
    while num_probed < max_bucket_size:
        if num_probed:
            unresolved = _find_unresolved_members(
                unresolved.filter(F.col("size") > num_probed), forest, store
            )
        probe_range = (num_probed, max(num_probed, 1) * PROBE_GROWTH)
        candidates = _generate_candidate_pairs(
            unresolved.join(sketches, "line_id"), probe_range, similarity.threshold
        )
        forest = forest.union(
            _verify_candidate_pairs(candidates, texts, similarity), store
        )
        num_probed = probe_range[1]
    return forest


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the distinct pairs whose full shingle sets have a Jaccard index at or above the threshold.

    The lowest bit of each hash is replaced with a tag for its source line. When both lines' hashes are sorted together,
    adjacent hashes that differ only in that bit mark a shared shingle; any other difference starts a new shingle.
    """
    pair_texts = (
        pairs.distinct()
        .join(texts.toDF("a", "line_a"), "a")
        .join(texts.toDF("b", "line_b"), "b")
    )
    # Grouping directly by the join keys would stop Spark from splitting a skewed pivot's pairs across tasks.
    pair_texts = pair_texts.withColumns(
        {"a": F.greatest("a", "b"), "b": F.least("a", "b")}
    )
    hashes_a = _shingle_hashes(
        F.col("line_a"), similarity, lambda shingle: F.xxhash64(shingle).bitwiseAND(-2)
    )
    hashes_b = _shingle_hashes(
        F.col("line_b"), similarity, lambda shingle: F.xxhash64(shingle).bitwiseOR(1)
    )
    hashes_by_pair = _explode_sorted_distinct_hashes(
        pair_texts, ["a", "b"], F.concat(hashes_a, hashes_b)
    ).groupBy("a", "b")
    counts = hashes_by_pair.agg(
        F.expr("sum(1D) AS sizes"),
        F.expr("sum(if((hash ^ previous) = 1, 1D, 0D)) AS common"),
    )
    threshold = similarity.threshold
    return counts.filter(
        counts.common * (1 + threshold) + ROUNDING_TOLERANCE >= counts.sizes * threshold
    ).select("a", "b")


def _find_unresolved_members(
    members: DataFrame, forest: Forest, store: Materializer
) -> DataFrame:
    """Return members of multi-component buckets. ``outsider`` flags those outside their bucket's largest component."""
    with_roots = forest.find(
        members.select("bucket", "size", "line_id"), "line_id", "root"
    )
    components = with_roots.groupBy("bucket", "root").count().groupBy("bucket")
    bucket_stats = components.agg(
        F.count("*").alias("parts"),
        F.max(F.struct("count", "root"))["root"].alias("main"),
    )
    # Spark can split skewed keys when joining a materialized table, but not when the join directly follows an aggregation.
    unresolved = with_roots.join(store(bucket_stats.filter("parts > 1")), "bucket")
    return store(
        unresolved.select(
            *with_roots.columns, (F.col("root") != F.col("main")).alias("outsider")
        )
    )


def _build_sketches(texts: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return each line's distinct shingle count (``shingles``) and a bitmap sketch in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on differing shingles (Sandes, Teodoro and Melo, 2020).
    """
    shingles = _explode_sorted_distinct_hashes(
        texts, ["line_id"], _shingle_hashes(F.col("line"), similarity, F.xxhash64)
    )
    bitmap_words = [
        F.expr(
            f"bit_xor(if(shiftrightunsigned(hash, 60) = {index}, shiftleft(1L, int(hash & 63)), 0L))"
        ).alias(name)
        for index, name in enumerate(SKETCH_COLUMNS)
    ]
    return shingles.groupBy("line_id").agg(F.expr("sum(1D) AS shingles"), *bitmap_words)


def _generate_candidate_pairs(
    members: DataFrame, probe_range: tuple[int, int], threshold: float
) -> DataFrame:
    """Pair each probe with lines from other components in its bucket, pruning pairs that their sketches rule out.

    Each line is hashed to a position in its bucket, and lines within ``probe_range`` are the probes. A probe from the
    largest component is joined only to lines outside that component.
    """
    position = F.pmod(F.xxhash64("line_id", "bucket"), "size")
    lines = members.withColumn("slice", F.floor(position / SLICE_LINES))
    probes = members.filter(position.between(probe_range[0], probe_range[1] - 1))
    probes = probes.withColumn(
        "outsider",
        F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("outsider")))),
    )
    probes = probes.withColumn(
        "slice",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / SLICE_LINES))),
    )

    hamming_distance = reduce(
        add,
        (
            F.expr(f"double(bit_count(line.{word} ^ probe.{word}))")
            for word in SKETCH_COLUMNS
        ),
    )
    max_distance = (
        F.expr("line.shingles + probe.shingles") * ((1 - threshold) / (1 + threshold))
        + ROUNDING_TOLERANCE
    )
    is_candidate = (F.expr("abs(line.shingles - probe.shingles)") <= max_distance) & (
        hamming_distance <= max_distance
    )
    pairs = lines.alias("line").join(
        probes.alias("probe"), ["bucket", "outsider", "slice"]
    )
    id_columns = "line.line_id", "probe.line_id"
    return pairs.filter(F.expr("line.root != probe.root") & is_candidate).select(
        F.greatest(*id_columns).alias("a"), F.least(*id_columns).alias("b")
    )


def _explode_sorted_distinct_hashes(
    rows: DataFrame, keys: list[str], hashes: Column
) -> DataFrame:
    """Explode an array into one row per distinct ``hash``, with the next smaller hash as ``previous``.

    Spark sorts an array of longs several times faster than it builds the hash sets used by its array set functions.
    """
    sorted_hashes = rows.select(*keys, F.sort_array(hashes).alias("hashes"))
    # With a non-outer generator, Spark would recompute the array to check whether it is empty.
    exploded = sorted_hashes.select(
        "*", F.posexplode_outer("hashes").alias("place", "hash")
    )
    exploded = exploded.select(
        *keys,
        "hash",
        F.expr("if(place > 0, element_at(hashes, place), NULL) AS previous"),
    )
    return exploded.filter(~exploded.hash.eqNullSafe(exploded.previous))


def _shingle_hashes(
    line: Column, similarity: MinHashConfig, hash_fn: Callable[[Column], Column]
) -> Column:
    def hash_shingles(wide: Column) -> Column:
        starts = F.sequence(
            F.lit(1), _last_shingle_start(wide, similarity), F.lit(BYTES_PER_CHAR)
        )
        return F.transform(
            starts, lambda start: hash_fn(_extract_shingle(wide, start, similarity))
        )

    return let(encode_utf32(line), hash_shingles)


def _last_shingle_start(wide: Column, similarity: MinHashConfig) -> Column:
    return F.greatest(
        F.length(wide) - (similarity.shingle_chars * BYTES_PER_CHAR - 1), F.lit(1)
    )


def _extract_shingle(wide: Column, start: Column, similarity: MinHashConfig) -> Column:
    return F.substring(wide, start, F.lit(similarity.shingle_chars * BYTES_PER_CHAR))
