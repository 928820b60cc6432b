"""Column expression helpers for traversing strings and arrays in linear time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_CHAR = 4
BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"

SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, binding ``value`` once so Spark does not re-evaluate it on each inner lambda call."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def encode_utf32(text: Column) -> Column:
    """Encode text as UTF-32 so that substring cost is independent of the offset, unlike with UTF-8."""
    return F.encode(text, "UTF-32")


def utf32_substring(encoded: Column, start: Column, length: Column) -> Column:
    """Decode ``length`` characters of ``encode_utf32`` output, beginning at the zero-based index ``start``."""
    substring_bytes = F.substring(
        encoded, start * BYTES_PER_CHAR + 1, length * BYTES_PER_CHAR
    )
    # The decoder strips a leading byte order mark, so prepend one to preserve any that is part of the text.
    return F.decode(F.concat(F.lit(BYTE_ORDER_MARK), substring_bytes), "UTF-32")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running results of folding ``combine`` over an integer array, including the initial value 0.

    Each append copies the array, so results are accumulated in small blocks and appended one block at a time.
    """

    def append_value(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

    def scan_blocks(elements: Column) -> Column:
        def append_block(acc: Column, start: Column) -> Column:
            block = F.aggregate(
                F.slice(elements, start, SCAN_BLOCK_SIZE),
                F.slice(acc, -1, 1),
                append_value,
            )
            return F.concat(acc, F.slice(block, 2, SCAN_BLOCK_SIZE))

        block_starts = F.sequence(
            F.lit(1), F.array_size(elements) + 1, F.lit(SCAN_BLOCK_SIZE)
        )
        return F.aggregate(block_starts, F.array(F.lit(0)), append_block)

    return let(values, scan_blocks)
