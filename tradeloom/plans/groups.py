"""Apply NumPy functions to groups of rows whose size is bounded or has been checked."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


def groups_fit_in_task(df: DataFrame, keys: Sequence[str], max_rows: int) -> bool:
    """Return whether every group has at most ``max_rows`` rows, so that it fits in a single task."""
    return df.groupBy(*keys).count().where(F.col("count") > max_rows).isEmpty()


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Mapping[str, Any]],
    schema: str,
) -> DataFrame:
    """Run ``func`` with ``applyInArrow``, dropping the grouping keys from its input and prepending them to its output.

    ``func`` must return an array for each column of ``schema``. NaN values are converted to null.
    """
    keys, result_schema = list(keys), StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def apply(group: pa.Table) -> pa.Table:
        output = func(group.drop_columns(keys).combine_chunks())
        result_columns = [
            pa.array(output[field.name], field.type, from_pandas=True)
            for field in arrow_schema
        ]
        key_columns = [pa.repeat(group[key][0], len(result_columns[0])) for key in keys]
        return pa.table(key_columns + result_columns, names=keys + arrow_schema.names)

    key_fields = [StructField(key, df.schema[key].dataType) for key in keys]
    return df.groupBy(*keys).applyInArrow(
        apply, StructType(key_fields + result_schema.fields)
    )
