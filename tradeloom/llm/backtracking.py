"""Exact byte-pair encoding of a single word in linear time, without replaying the merges.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its concatenated
text. The encoder therefore tries the longest matching token, falls back to shorter ones until one is compatible
with the previous token, and backtracks if none is. Each prefix of a word has a unique encoding, so a failed
position never needs to be retried.
"""

from collections.abc import Iterable

import ahocorasick

NO_TOKEN = -1

# The pair compatibility cache is populated lazily and cleared once it exceeds this size.
MAX_CACHED_PAIRS = 1 << 18


class BacktrackingEncoder:
    """Backtracking BPE encoder. Internal token ids are assigned to base symbols first, then to merges by rank."""

    def __init__(
        self, symbols: Iterable[str], merges: Iterable[tuple[str, str]]
    ) -> None:
        vocab = {symbol: token_id for token_id, symbol in enumerate(symbols)}
        self._symbol_count = len(vocab)
        self._merged: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        for left, right in merges:
            # Skip merges that are always preempted by an earlier merge, since their tokens are unreachable.
            if (
                left in vocab
                and right in vocab
                and self._stay_apart(vocab[left], vocab[right])
            ):
                pair = vocab[left], vocab[right]
                self._parts[len(vocab)] = pair
                self._merged[pair] = vocab[left + right] = len(vocab)

        self.spellings = list(vocab)
        self._lengths = [len(token) for token in vocab]
        self._shorter = [_longest_proper_prefix(token, vocab) for token in vocab]
        self._compatible: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for token, token_id in vocab.items():
            self._automaton.add_word(token, (len(token) - 1, token_id))
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the internal token ids for a word, which must contain only known symbols."""
        lengths = self._lengths
        prefix_ids = self._shorter
        pair_cache = self._compatible
        if len(pair_cache) > MAX_CACHED_PAIRS:
            pair_cache.clear()
        word_length = len(word)
        longest_matches = [NO_TOKEN] * (word_length + 1)
        for last_index, (last_offset, token_id) in self._automaton.iter(word):
            longest_matches[last_index - last_offset] = token_id

        token_ids = []
        failed_positions = set()
        position = 0
        token_id = longest_matches[0]
        while position < word_length:
            end = position + lengths[token_id]
            is_valid = end not in failed_positions
            if is_valid and token_ids:
                pair_key = token_ids[-1] * len(lengths) + token_id
                is_valid = pair_cache.get(pair_key)
                if is_valid is None:
                    is_valid = pair_cache[pair_key] = self._stay_apart(
                        token_ids[-1], token_id
                    )
            if is_valid:
                token_ids.append(token_id)
                position, token_id = end, longest_matches[end]
            elif prefix_ids[token_id] != NO_TOKEN:
                token_id = prefix_ids[token_id]
            else:
                failed_positions.add(position)
                token_id = token_ids.pop()
                position -= lengths[token_id]
        return token_ids

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the boundary between two tokens by undoing their merges in reverse order."""
        rank_limit = float("inf")
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < self._symbol_count and right < self._symbol_count:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Merges of equal rank are applied left to right.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


def _longest_proper_prefix(token: str, vocab: dict[str, int]) -> int:
    for length in range(len(token) - 1, 0, -1):
        if token[:length] in vocab:
            return vocab[token[:length]]
    return NO_TOKEN
