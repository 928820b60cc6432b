"""BPE encoding and decoding using a vocabulary in the ``tokenizer.json`` format."""

import json
import os
import re
from array import array
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tradeloom.llm.backtracking import BacktrackingEncoder
from tradeloom.llm.batches import to_list_array, map_slices, to_utf8_bytes

# Entry count and key length limits for the per-task encoding caches.
MAX_CACHED_WORDS = 600_000
MAX_CACHE_KEY_LENGTH = 48

# Byte-level vocabularies map these bytes to their own code points, and all others to code points starting at 256.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SYMBOL_TO_BYTE = {chr(byte): byte for byte in VISIBLE_BYTES} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(VISIBLE_BYTES)))
}

# Code point offset that makes a word's last symbol distinct when the vocabulary uses an end-of-word suffix.
WORD_END_SHIFT = 0x200

CHUNK_BOUNDARY_PATTERN = re.compile(rb"(?<=[!-~])(?= )")

# Fast-path characters: Latin-1 and basic Cyrillic letters, plus common trailing punctuation.
PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x100), *range(0x400, 0x460)]))
)
TRAILING_PUNCTUATION = ".,;:!?"
PLAIN_CHUNK_PATTERN = re.compile(f"( ?[{PLAIN_LETTERS}]+)([{TRAILING_PUNCTUATION}]*)")


def encode(
    docs: DataFrame, tokenizer: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Encode each text into a ``token_ids`` column, without truncating, padding or adding special tokens.

    ``tokenizer`` is a file path or a file name in ``$TOKENIZER_DIR``. Null or empty text produces no tokens.
    Special tokens that appear literally in the text map to their own ids. Rows are encoded independently.
    """
    codec = _Codec(tokenizer)
    return map_slices(
        docs, "text", lambda texts: [codec.encode(texts)], "token_ids array<int>", keep
    )


def count_tokens(
    docs: DataFrame, tokenizer: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add an ``n_tokens`` column with the number of tokens that ``encode`` produces."""
    codec = _Codec(tokenizer)
    return map_slices(
        docs,
        "text",
        lambda texts: [codec.encode(texts).value_lengths()],
        "n_tokens long",
        keep,
    )


def decode(
    encoded_df: DataFrame, tokenizer: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` text column.

    Null lists are treated as empty, and null or unknown ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
    If the tokenizer config has no decoder, the raw vocabulary tokens are joined with spaces.
    """
    codec = _Codec(tokenizer)
    return map_slices(
        encoded_df, "token_ids", lambda ids: [codec.decode(ids)], "decoded string", keep
    )


def round_trip(
    docs: DataFrame, tokenizer: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Apply ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    codec = _Codec(tokenizer)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return map_slices(
        docs, "text", encode_and_decode, "token_ids array<int>, decoded string", keep
    )


def read_tokenizer_config(tokenizer: str) -> dict:
    """Read and parse a tokenizer JSON file."""
    return json.loads(_read_file(tokenizer))


def _read_file(tokenizer: str) -> bytes:
    path = Path(tokenizer)
    return (
        path if path.exists() else os.environ.get("TOKENIZER_DIR", ".") / path
    ).read_bytes()


class _Codec:
    """Codec initialized lazily in each task. It embeds the tokenizer file's bytes, so executors need no local copy."""

    def __init__(self, tokenizer: str) -> None:
        self._file = _read_file(tokenizer)
        self._encoder = None
        self._decoder = None
        _validate_tokenizer_config(json.loads(self._file))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        self._encoder = self._encoder or TextEncoder(json.loads(self._file))
        return self._encoder.encode(texts)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        self._decoder = self._decoder or TextDecoder(json.loads(self._file))
        return self._decoder.decode(id_lists)


class WordSplitter:
    """Splits a text chunk into byte-level words using the configured normalizer and pre-tokenizer.

    Calling these is slower than encoding a word. Most chunks contain only letters and trailing punctuation, so they
    use a per-character fast path, enabled only if both paths agree on probe strings covering all supported letters.
    """

    def __init__(self, settings: dict) -> None:
        empty_model = {**settings["model"], "vocab": {}, "merges": []}
        preprocessor = Tokenizer.from_str(
            json.dumps({**settings, "model": empty_model})
        )
        self._normalizer = preprocessor.normalizer
        self._pre_tokenizer = preprocessor.pre_tokenizer
        self.keeps_spaces = bool(self._by_rules(" \t\n\v\f\r"))
        self._symbols = {
            ord(letter): "".join(self._by_rules(letter))
            for letter in f" {PLAIN_LETTERS}"
        }
        probes = [PLAIN_LETTERS, f" {PLAIN_LETTERS[::-1]}{TRAILING_PUNCTUATION}"]
        self._has_shortcut = all(
            self._by_letter(probe) == self._by_rules(probe) for probe in probes
        )

    def words(self, chunk: str) -> list[str]:
        return (self._has_shortcut and self._by_letter(chunk)) or self._by_rules(chunk)

    def _by_rules(self, chunk: str) -> list[str]:
        normalized = (
            chunk if self._normalizer is None else self._normalizer.normalize_str(chunk)
        )
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]

    def _by_letter(self, chunk: str) -> list[str] | None:
        match = PLAIN_CHUNK_PATTERN.fullmatch(chunk)
        return match and [match[1].translate(self._symbols), *match[2].split()]


class TextEncoder:
    """Encodes texts word by word, caching the results."""

    def __init__(self, settings: dict) -> None:
        _validate_tokenizer_config(settings)
        model = settings["model"]
        self._suffix = model.get("end_of_word_suffix") or ""
        self._splitter = WordSplitter(settings)
        self._special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        sorted_special_tokens = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, sorted_special_tokens)) or '(?!)'})"
        )

        token_to_symbols = {symbol: symbol for symbol in SYMBOL_TO_BYTE}
        token_to_symbols |= {
            symbol + self._suffix: self._with_word_end(symbol)
            for symbol in SYMBOL_TO_BYTE
        }
        base_symbols = list(token_to_symbols.values())
        merges = []
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            merges.append((token_to_symbols[left], token_to_symbols[right]))
            token_to_symbols[left + right] = (
                token_to_symbols[left] + token_to_symbols[right]
            )
        self._encoder = BacktrackingEncoder(base_symbols, merges)
        vocab_ids = {
            symbols: model["vocab"][token]
            for token, symbols in token_to_symbols.items()
        }
        self._packed_ids = [
            array("i", [vocab_ids[symbols]]).tobytes()
            for symbols in self._encoder.spellings
        ]
        self._chunks, self._words = _BoundedCache(self._encode_chunk), _BoundedCache(
            self._encode_word
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts in cacheable chunks, splitting where a run of spaces starts since no word spans that point."""
        split_chunks = (
            CHUNK_BOUNDARY_PATTERN.split if self._splitter.keeps_spaces else bytes.split
        )
        encoded = [
            b"".join(map(self._chunks.__getitem__, split_chunks(text)))
            for text in to_utf8_bytes(texts)
        ]
        return to_list_array(
            np.frombuffer(b"".join(encoded), np.int32),
            np.array([len(ids) // 4 for ids in encoded]),
        )

    def _encode_chunk(self, chunk: bytes) -> bytes:
        encoded = []
        for part in self._special.split(chunk.decode()):
            if part in self._special_ids:
                encoded.append(array("i", [self._special_ids[part]]).tobytes())
            else:
                encoded += map(self._words.__getitem__, self._splitter.words(part))
        return b"".join(encoded)

    def _encode_word(self, word: str) -> bytes:
        return b"".join(
            [
                self._packed_ids[token_id]
                for token_id in self._encoder.encode(self._with_word_end(word))
            ]
        )

    def _with_word_end(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + WORD_END_SHIFT) if self._suffix else word


class TextDecoder:
    """Decodes token ids using a contiguous buffer of token bytes and an offset table indexed by id."""

    def __init__(self, settings: dict) -> None:
        _validate_tokenizer_config(settings)
        self._byte_level = settings["decoder"] is not None
        id_to_bytes = {
            token_id: self._bytes_of(token)
            for token, token_id in settings["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in settings["added_tokens"]
        }
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        self._buffer = b"".join(token_bytes)
        self._offsets = np.cumsum([0, *map(len, token_bytes)], dtype=np.int32)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = np.pad(np.diff(self._offsets) > 0, 1).take(
            ids.astype(np.int64) + 1, mode="clip"
        )
        row_indices = np.repeat(
            np.arange(len(id_lists)), id_lists.value_lengths().fill_null(0).to_numpy()
        )
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._buffer)]
        vocab = pa.Array.from_buffers(pa.binary(), len(self._offsets) - 1, buffers)
        tokens = to_list_array(
            vocab.take(ids[is_known]),
            np.bincount(row_indices[is_known], minlength=len(id_lists)),
        )
        joined = pc.binary_join(tokens, pa.scalar(b"" if self._byte_level else b" "))
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _bytes_of(self, token: str) -> bytes:
        return (
            bytes(map(SYMBOL_TO_BYTE.__getitem__, token))
            if self._byte_level
            else token.encode()
        )


class _BoundedCache(dict):
    """Memoizes a function for short keys, evicting all entries when full."""

    def __init__(self, func: Callable) -> None:
        self._function = func

    def __missing__(self, key: bytes | str) -> bytes:
        result = self._function(key)
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result


def _validate_tokenizer_config(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    byte_level_steps = [
        step
        for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        if step.get("type") == "ByteLevel"
    ]
    token_options = ("lstrip", "rstrip", "single_word", "normalized")
    unsupported = {
        "a model other than BPE": model.get("type") != "BPE",
        "no byte-level pre-tokenizer": not byte_level_steps,
        "add_prefix_space": any(step["add_prefix_space"] for step in byte_level_steps),
        "a decoder other than ByteLevel": (settings["decoder"] or {}).get("type")
        not in (None, "ByteLevel"),
        **{
            option: model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        },
        **{
            option: any(token[option] for token in settings["added_tokens"])
            for option in token_options
        },
        "white space in an added token": any(
            re.search(r"\s", token["content"]) for token in settings["added_tokens"]
        ),
    }
    if any(unsupported.values()):
        raise ValueError(
            f"Unsupported tokenizer: {', '.join(name for name, found in unsupported.items() if found)}"
        )
