"""Link 64-bit fingerprints within a Hamming radius using a meet-in-the-middle search.

Two fingerprints are within the radius if and only if they share a variant halfway between them, so each fingerprint
emits all variants within half the radius. An odd radius requires one extra bit flip, on one side only. One of the
two fingerprints has a 1 in most of the differing bits, so the extra variants can be limited to those that only
clear bits. At radius 3 this gives about 570 variants instead of 2,081.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.batches import to_list_array
from tradeloom.plans.workspace import Materializer

# Target number of variants sorted per cell (hash bucket) and generated per batch.
VARIANTS_PER_CELL = 1 << 20
CELLS_PER_TASK = 4

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, store: Materializer
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all distinct ``fingerprint`` values within the radius of each other.

    Variants are hash-partitioned into enough cells to keep each cell small. The number of fingerprints sharing a
    variant is bounded by the size of the Hamming ball, so even dense clusters cause no skew. Even- and odd-parity
    variants never collide and are processed in separate passes, so only half of them are on disk at a time.
    """
    ball = _HammingBall(radius)
    chunk_size = int(2 * VARIANTS_PER_CELL / ball.mean_size) + 1
    num_cells = fingerprints.count() // chunk_size + 1
    num_partitions = min(
        num_cells // CELLS_PER_TASK + 1,
        int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    repartitioned = fingerprints.select("fingerprint").repartition(num_partitions)

    def find_cell_collisions(cell: pa.Table) -> pa.Table:
        return ball.collisions(cell)

    def find_colliding_pairs(parity: int) -> DataFrame:
        def emit_variants(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch["fingerprint"].to_numpy().view(np.uint64)
                for offset in range(0, len(values), chunk_size):
                    yield ball.variants_by_cell(
                        values[offset : offset + chunk_size], parity, num_cells
                    )

        variants = repartitioned.mapInArrow(
            emit_variants, "cell long, fingerprints array<long>, flips array<short>"
        )
        return store(
            variants.groupBy("cell").applyInArrow(
                find_cell_collisions, "a long, b long"
            )
        )

    pairs = find_colliding_pairs(0).union(find_colliding_pairs(1)).distinct()
    return pairs.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)


class _HammingBall:
    """Bit-flip masks for the inner ball (up to ``radius // 2`` bits), followed by the outer shell for an odd radius."""

    def __init__(self, radius: int) -> None:
        if not 0 <= radius <= 6:
            raise ValueError(
                "The radius must be from 0 to 6; beyond that, a ball has over 80,000 variants"
            )
        inner_masks = [
            mask
            for num_bits in range(radius // 2 + 1)
            for mask in _bit_flip_masks(num_bits)
        ]
        shell_masks = _bit_flip_masks(radius // 2 + 1) if radius % 2 else []
        self.flips = np.array(inner_masks + shell_masks, np.uint64)
        self.inner_size = len(inner_masks)
        self.mean_size = len(inner_masks) + len(shell_masks) / 2 ** (radius // 2 + 1)

    def variants_by_cell(
        self, fingerprints: np.ndarray, parity: int, num_cells: int
    ) -> pa.RecordBatch:
        """Return one row per cell with its variants of the given parity, encoded as fingerprints and mask indices."""
        should_emit = fingerprints[:, None] & self.flips == self.flips
        should_emit[:, : self.inner_size] = True
        should_emit &= (
            np.bitwise_count(fingerprints)[:, None] + parity
        ) % 2 == np.bitwise_count(self.flips) % 2
        row_ids, flip_ids = np.nonzero(should_emit)
        variants = fingerprints[row_ids] ^ self.flips[flip_ids]
        hashes = (variants ^ (variants >> 32)) * HASH_MULTIPLIER >> 32
        cell_ids = (hashes * np.uint64(num_cells) >> 32).astype(
            np.min_scalar_type(num_cells)
        )
        order = np.argsort(cell_ids, kind="stable")
        unique_cells, sizes = np.unique(
            cell_ids[order].astype(np.int64), return_counts=True
        )
        columns = [
            fingerprints[row_ids[order]].view(np.int64),
            flip_ids[order].astype(np.uint16).view(np.int16),
        ]
        return pa.record_batch(
            [unique_cells, *(to_list_array(column, sizes) for column in columns)],
            ["cell", "fingerprints", "flips"],
        )

    def collisions(self, cell: pa.Table) -> pa.Table:
        """Pair fingerprints that share a variant with a pivot fingerprint whose inner ball contains that variant.

        The pivot is within the radius of all the others, so these edges give the same connected components as all pairs.
        """
        fingerprints, flip_ids = (
            cell[name].combine_chunks().flatten().to_numpy()
            for name in ("fingerprints", "flips")
        )
        flip_ids = flip_ids.view(np.uint16)
        variants = fingerprints.view(np.uint64) ^ self.flips[flip_ids]
        order = np.argsort(variants)
        is_duplicate = np.diff(variants[order]) == 0
        colliding = order[
            np.append(is_duplicate, False) | np.append(False, is_duplicate)
        ]
        colliding = colliding[
            np.lexsort(
                (
                    fingerprints[colliding],
                    flip_ids[colliding] >= self.inner_size,
                    variants[colliding],
                )
            )
        ]
        _, group_starts, group_sizes = np.unique(
            variants[colliding], return_index=True, return_counts=True
        )
        pivots = np.repeat(colliding[group_starts], group_sizes)
        is_edge = (flip_ids[pivots] < self.inner_size) & (pivots != colliding)
        return (
            pa.table(
                {
                    "a": fingerprints[colliding[is_edge]],
                    "b": fingerprints[pivots[is_edge]],
                }
            )
            .group_by(["a", "b"])
            .aggregate([])
        )


def _bit_flip_masks(num_bits: int) -> list[int]:
    return [
        sum(bits)
        for bits in combinations([1 << position for position in range(64)], num_bits)
    ]
