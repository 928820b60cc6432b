"""Sparse text features built by hashing words and word prefixes into a fixed-size feature space."""

import numpy as np
import pyarrow as pa

from tradeloom.llm.batches import to_lowercase_code_points, concat_ranges
from tradeloom.llm.ordinal import SparseRows

FEATURE_BITS = 22

# Prefixes approximate stemming, covering inflections that a small sample may not contain.
PREFIX_LENGTHS = (4, 6)

# This lookup table ends after the CJK punctuation block. All higher code points are treated as letters.
IS_WORD_CHARACTER = np.array(
    [chr(code_point).isalnum() for code_point in range(0x3042)]
)

HASH_MULTIPLIER = np.uint32(0x9E3779B1)
PLACE_VALUES = np.cumprod(np.full(64, HASH_MULTIPLIER), dtype=np.uint32)


def extract_word_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> SparseRows:
    """Return one sparse row per text, holding the square root of each feature's relative term frequency.

    Values therefore do not grow with text length. ``feature_mask`` spans all features and selects the columns to keep.
    """
    code_points, text_starts = to_lowercase_code_points(texts, gap=1)
    in_word = IS_WORD_CHARACTER.take(code_points, mode="clip")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    lengths = boundaries[1::2] - boundaries[::2]
    word_counts = np.diff(
        np.searchsorted(boundaries[::2], text_starts), append=len(lengths)
    )

    hash_terms = code_points[in_word] * PLACE_VALUES.take(
        concat_ranges(np.zeros_like(lengths), lengths), mode="clip"
    )
    cumulative_sums = np.append(np.uint32(0), np.cumsum(hash_terms, dtype=np.uint32))
    word_starts = np.cumsum(lengths) - lengths
    row_ids = np.repeat(np.arange(len(texts)), word_counts)
    flat_indices = []
    for prefix_len in (0, *PREFIX_LENGTHS):
        word_indices = np.flatnonzero(lengths > prefix_len)
        starts = word_starts[word_indices]
        hashes = (
            cumulative_sums[starts + (prefix_len or lengths)]
            - cumulative_sums[starts]
            + np.uint32(prefix_len)
        )
        features = ((hashes ^ (hashes >> 15)) * HASH_MULTIPLIER) >> (32 - FEATURE_BITS)
        selected = slice(None) if feature_mask is None else feature_mask.take(features)
        flat_indices.append(
            row_ids[word_indices[selected]] << FEATURE_BITS | features[selected]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, 1 << FEATURE_BITS)
    return SparseRows(len(texts), rows, columns, np.sqrt(counts / word_counts[rows]))
