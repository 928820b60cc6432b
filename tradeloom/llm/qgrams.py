"""Approximate passage matching within a maximum edit distance, using a q-gram filter and banded alignment.

By the q-gram lemma, a match of an m-character passage with at most k edits preserves at least m + 1 - q(k + 1)
q-grams, which lie on k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991). Counting shared q-grams in overlapping
diagonal bands therefore prunes almost every position with no false negatives (Rasmussen, Stoye and Myers, 2006).
Common phrases also pass this filter, so the remaining candidates are filtered again with grams of half the size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradeloom.llm.batches import to_list_array, to_lowercase_code_points, concat_ranges

# Batch sizes for enumerating q-gram hits and aligning characters. These bound memory use on repetitive text.
HITS_PER_STEP = 1 << 21
CHARS_PER_STEP = 1 << 12

HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# U+3000 is the highest whitespace code point in Unicode.
IS_SPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching an item. Matching is case-insensitive and collapses whitespace runs to one space.

    A passage is any substring of an item with a length from ``excerpt_chars`` to ``passage_chars``; a shorter item
    is a single passage. Items shorter than ``min_chars`` are too short to be meaningful and never match. A match may
    have an edit distance (insertions, deletions and substitutions) of up to ``error_rate`` times the passage length.
    """

    q: int = 8
    error_rate: float = 0.1
    passage_chars: int = 120
    min_chars: int = 20
    excerpt_chars: int = 80

    def __post_init__(self) -> None:
        if not (
            1 <= self.q <= self.min_chars <= self.passage_chars
            and 0 <= self.error_rate * self.q < 1
        ):
            raise ValueError(
                "Matching needs 1 <= q <= min_chars <= passage_chars and an error rate below 1 / q"
            )
        if self.excerpt_chars < self.min_chars:
            raise ValueError("Matching needs min_chars <= excerpt_chars")

    def edit_budget(self, length: int) -> int:
        """Return the maximum edit distance for a passage, capped so that short passages keep one q-gram intact."""
        return min(int(self.error_rate * length + 1e-9), length // self.q - 1)

    def passage_lengths(self, item_length: int) -> range:
        """Return the valid passage lengths for an item of at least ``min_chars`` characters."""
        max_length = min(item_length, self.passage_chars)
        return range(min(self.excerpt_chars, max_length), max_length + 1)

    def shared_grams(self, item_length: int, size: int) -> int:
        """Return the minimum number of grams of length ``size`` preserved by any match of an item's passages."""
        return min(
            length + 1 - size * (self.edit_budget(length) + 1)
            for length in self.passage_lengths(item_length)
        )


class PassageIndex:
    """Hash index from q-grams to their positions in the items. Collisions add candidates but never drop a match.

    Items are concatenated into one array, separated by padding longer than any passage. A key encodes a diagonal
    band and a position in that array as ``band * array_length + position``.
    """

    def __init__(self, item_ids: pa.Array, items: pa.Array, rules: MatchRules) -> None:
        texts = [
            " ".join(item.replace("\0", " ").split()) for item in items.to_pylist()
        ]
        valid_indices = np.flatnonzero([len(text) >= rules.min_chars for text in texts])
        lengths = np.array([len(text) for text in texts], int)[valid_indices]
        self._q = rules.q
        self._longest = rules.passage_chars
        self._item_ids = item_ids.take(valid_indices)
        self._points, self._starts = to_lowercase_code_points(
            pa.array(texts, pa.string()).take(valid_indices), gap=self._longest + 1
        )
        self._ends = self._starts + lengths
        unique_lengths, inverse_indices = np.unique(lengths, return_inverse=True)
        self._shortest = np.array(
            [rules.passage_lengths(length)[0] for length in unique_lengths], int
        )[inverse_indices]
        self._half_q = (rules.q + 1) // 2
        self._needed = {
            size: np.array(
                [rules.shared_grams(length, size) for length in unique_lengths], int
            )[inverse_indices]
            for size in (self._q, self._half_q)
        }
        self._half_band = rules.edit_budget(self._longest) + 1
        # Edit budgets indexed by length. The trailing -1 is a sentinel that rejects anything longer than a passage.
        self._budgets = np.array(
            [*map(rules.edit_budget, range(self._longest + 1)), -1]
        )

        positions = concat_ranges(self._starts, lengths - rules.q + 1)
        hashes = self._gram_hashes(self._points)[positions]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._places = positions[order].astype(np.int32)
        self._shift = 32 - min(len(hashes).bit_length() + 3, 22)
        bucket_sizes = np.bincount(
            self._hashes >> self._shift, minlength=1 << (32 - self._shift)
        )
        self._occupied = bucket_sizes > 0
        self._firsts = np.append(0, np.cumsum(bucket_sizes)).astype(np.int32)

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's best match per matching item, ranked by fewest edits, then longest, then earliest."""
        # The padding is wide enough that matches in different texts never end at the same key.
        code_points, text_starts = to_lowercase_code_points(
            texts, gap=3 * self._half_band
        )
        is_space = IS_SPACE.take(code_points, mode="clip")
        original_positions = np.flatnonzero(~(is_space & np.roll(is_space, 1)))
        code_points = np.where(is_space, np.uint32(ord(" ")), code_points)[
            original_positions
        ]

        candidate_batches = (
            keys
            for hits in self._hits(code_points)
            for keys in self._dense_stretches(hits, self._q)
        )
        short_gram_hits = (
            self._short_hits(code_points, keys) for keys in candidate_batches
        )
        candidate_batches = (
            keys
            for hits in short_gram_hits
            for keys in self._dense_stretches(hits, self._half_q)
        )
        alignments = [
            batch
            for keys in candidate_batches
            for batch in self._align(code_points, keys)
        ]
        item_indices, edits, lengths, starts, ends = np.hstack(
            [np.empty((5, 0), int), *alignments]
        )
        starts, ends = (
            original_positions.take(starts, mode="clip"),
            original_positions.take(ends - 1, mode="clip") + 1,
        )

        # A match can extend into the padding around its text, but crossing it would exceed the edit budget.
        row_indices = np.searchsorted(text_starts, ends) - 1
        text_lengths = pc.utf8_length(texts).fill_null(0).to_numpy()[row_indices]
        starts, ends = (
            np.clip(positions - text_starts[row_indices], 0, text_lengths)
            for positions in (starts, ends)
        )
        order = np.lexsort((ends, starts, -lengths, edits, item_indices, row_indices))
        best = order[
            np.unique(
                (row_indices * len(self._item_ids) + item_indices)[order],
                return_index=True,
            )[1]
        ]
        fields = [
            self._item_ids.take(item_indices[best]),
            edits[best],
            starts[best],
            ends[best],
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["item_id", "edits", "start", "end"]
        )
        return to_list_array(
            matches, np.bincount(row_indices[best], minlength=len(texts))
        )

    def _gram_hashes(self, code_points: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(code_points) - self._q + 1, 0), np.uint32)
        for offset in range(self._q):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= HASH_MULTIPLIER
        return hashes

    def _hits(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of sorted keys for shared q-grams. Bands overlap by half, so each hit produces two keys."""
        hashes = self._gram_hashes(code_points)
        positions = np.flatnonzero(self._occupied.take(hashes >> self._shift))
        buckets = hashes[positions] >> self._shift
        bucket_starts = self._firsts.take(buckets)
        bucket_sizes = self._firsts.take(buckets + 1) - bucket_starts
        band_stride = len(self._points)

        # All hits of a match fall within this many positions, so consecutive batches overlap by that amount.
        overlap = self._longest + self._half_band
        batch_starts = np.flatnonzero(
            np.diff(np.cumsum(bucket_sizes) // HITS_PER_STEP, prepend=-1)
        )
        for start, end in zip(batch_starts, [*batch_starts[1:], len(positions)]):
            batch = slice(start, end + overlap)
            entries = concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            text_positions = np.repeat(positions[batch], bucket_sizes[batch])
            is_hit = self._hashes[entries] == hashes[text_positions]
            item_positions = self._places[entries[is_hit]]
            keys = (
                text_positions[is_hit] - item_positions + band_stride
            ) // self._half_band * band_stride + item_positions
            yield np.sort(np.concatenate([keys - band_stride, keys]))

    def _short_hits(self, code_points: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the keys where a half-size gram matches on any diagonal of the band."""
        item_positions, text_positions = self._locate(keys)
        is_match = (
            code_points.take(
                text_positions + np.arange(2 * self._half_band)[:, None], mode="clip"
            )
            == self._points[item_positions]
        )
        for _ in range(self._half_q - 1):
            is_match = is_match[:, :-1] & is_match[:, 1:]
        return keys[np.flatnonzero(is_match.any(axis=0))]

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode each key into its item position and the text position on the first diagonal of its band."""
        bands, item_positions = np.divmod(keys, len(self._points))
        return item_positions, item_positions + bands * self._half_band - len(
            self._points
        )

    def _dense_stretches(self, hits: np.ndarray, size: int) -> Iterator[np.ndarray]:
        """Yield batches of keys for every sliding window along a band that meets the q-gram lemma's hit threshold."""
        item_positions = hits % len(self._points)
        item_indices = np.searchsorted(self._ends, item_positions)
        last_hit_indices = np.arange(len(hits)) + self._needed[size][item_indices] - 1
        slack = self._longest - (hits.take(last_hit_indices, mode="clip") + size - hits)
        is_dense = (last_hit_indices < len(hits)) & (slack >= 0)
        if not is_dense.any():
            return
        hits = hits[is_dense]
        item_positions = item_positions[is_dense]
        item_indices = item_indices[is_dense]
        slack = slack[is_dense]
        window_starts = hits - np.minimum(
            slack, item_positions - self._starts[item_indices]
        )
        window_ends = (
            hits
            + np.minimum(self._longest, self._ends[item_indices] - item_positions)
            + 1
        )
        window_starts[1:] = np.maximum(window_starts[1:], window_ends[:-1])
        cumulative_sizes = np.cumsum(window_ends - window_starts)
        for start in range(0, cumulative_sizes[-1], CHARS_PER_STEP):
            offsets = np.arange(
                start, min(start + CHARS_PER_STEP + self._longest, cumulative_sizes[-1])
            )
            window_indices = np.searchsorted(cumulative_sizes, offsets, side="right")
            yield window_ends[window_indices] - cumulative_sizes[
                window_indices
            ] + offsets

    def _align(self, code_points: np.ndarray, keys: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the item, edits, length, start and end of the best passage match, if any, ending before each key.

        The dynamic programming matrix has one cell per key and band diagonal. Each cell stores the start of the
        longest alignment ending there, encoded as ``key_index * band_width + diagonal``. Each iteration allows one
        more edit, applied at the diagonal's last mismatch, so passages at all offsets are aligned simultaneously.
        """
        item_positions, text_positions = self._locate(keys)
        item_indices = np.searchsorted(self._ends, item_positions)
        band_width = 2 * self._half_band
        key_indices = np.arange(len(keys), dtype=np.int32)
        diagonals = np.arange(band_width, dtype=np.int32)[:, None]
        cell_ids = key_indices * band_width + diagonals
        run_starts = np.flatnonzero(np.diff(keys, prepend=keys[0]) != 1)
        is_mismatch = (
            code_points.take(text_positions - 1 + diagonals, mode="clip")
            != self._points[item_positions - 1]
        )
        is_mismatch[:, run_starts] = True
        last_mismatches = np.maximum.accumulate(
            is_mismatch.ravel() * np.arange(cell_ids.size)
        ).reshape(cell_ids.shape)

        edited_cells = cell_ids.copy()
        min_lengths = self._shortest[item_indices]
        is_unmatched = np.ones(len(keys), bool)
        for edits in range(self._half_band):
            cells = edited_cells.take(last_mismatches)
            start_cells = cells.min(axis=0)
            lengths = key_indices - start_cells // band_width
            match_indices = np.flatnonzero(
                is_unmatched
                & (lengths >= min_lengths)
                & (edits <= self._budgets.take(lengths, mode="clip"))
            )
            if len(match_indices):
                is_unmatched[match_indices] = False
                starts = (
                    text_positions[match_indices]
                    - lengths[match_indices]
                    + start_cells[match_indices] % band_width
                )
                ends = text_positions[match_indices] + cells[:, match_indices].argmin(
                    axis=0
                )
                yield np.array(
                    [
                        item_indices[match_indices],
                        np.full(len(match_indices), edits),
                        lengths[match_indices],
                        starts,
                        ends,
                    ]
                )
            edited_cells[:, 1:] = cells[:, :-1]
            np.minimum(edited_cells[:-1, 1:], cells[1:, :-1], out=edited_cells[:-1, 1:])
            np.minimum(edited_cells[1:], cells[:-1], out=edited_cells[1:])
            edited_cells[:, run_starts] = cell_ids[:, run_starts]
