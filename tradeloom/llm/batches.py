"""Apply Python functions to text or token list columns in Arrow slices sized independently of the session config."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tradeloom.functions.names import as_column

# Target slice size, in text bytes or tokens. Rows larger than this are not split.
SLICE_SIZE = 1 << 19


def map_slices(
    df: DataFrame,
    input_column: str,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``func``, which maps an ``input_column`` slice to one array per column.

    ``keep`` lists the columns to pass through (all by default). No shuffle is required. The function is broadcast
    along with any model it captures, so the caller must limit the model's size.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(added_schema).types
    passthrough = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in added_schema.names
    ]
    broadcast_func = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(func))
    # Use positional aliases because mapInArrow does not support arbitrary column names.
    aliases = {
        name: f"column_{index}"
        for index, name in enumerate(dict.fromkeys([*passthrough, input_column]))
    }
    output_schema = StructType(
        [
            *(
                StructField(aliases[name], df.schema[name].dataType)
                for name in passthrough
            ),
            *added_schema,
        ]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = cloudpickle.loads(broadcast_func.value)
        for chunk in (
            chunk
            for batch in batches
            for chunk in _iter_slices(batch, aliases[input_column])
        ):
            arrays = [
                pa.array(*args)
                for args in zip(
                    compute(chunk[aliases[input_column]]), arrow_types, strict=True
                )
            ]
            yield pa.record_batch(
                [*chunk.columns[: len(passthrough)], *arrays], names=output_schema.names
            )

    projected_df = df.select(
        *(as_column(name).alias(alias) for name, alias in aliases.items())
    )
    return projected_df.mapInArrow(process_batches, output_schema).toDF(
        *passthrough, *added_schema.names
    )


def _iter_slices(batch: pa.RecordBatch, input_column: str) -> Iterator[pa.RecordBatch]:
    length_func = (
        pc.list_value_length
        if pa.types.is_nested(batch[input_column].type)
        else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_func(batch[input_column]).fill_null(0).to_numpy(), dtype=np.int64
    )
    slice_starts = np.flatnonzero(np.diff(cumulative_sizes // SLICE_SIZE, prepend=-1))
    for start, row_count in zip(slice_starts, np.diff(slice_starts, append=len(batch))):
        yield batch.slice(start, row_count)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, where ``split``, ``strip`` and ``lower`` are ASCII-only. Nulls become empty."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def to_lowercase_code_points(
    texts: pa.Array, gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points, with ``gap`` zeros around each text, and the start offsets."""
    lowered = pc.utf8_lower(texts.fill_null(""))
    joined = ("\0" * gap).join(["", *lowered.to_pylist(), ""])
    lengths = pc.utf8_length(lowered).to_numpy().astype(np.int64)
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        np.cumsum(lengths + gap) - lengths,
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
