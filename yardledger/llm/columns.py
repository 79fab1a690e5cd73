"""Helpers for applying Arrow UDFs to columns and adding the results to a DataFrame."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode_outer,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from yardledger.llm.arrays import SLICE_SIZE, bounded_slices

Compute = Callable[[pa.Array], list]


def clean_utf8(column: str) -> Column:
    """Cast to valid UTF-8, replacing NULL with an empty string and invalid bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_computed(
    rows: DataFrame,
    source: Column,
    schema: str,
    prepare: Callable[[], Compute],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add or replace the columns in ``schema``, computing them from ``source``.

    ``prepare`` is called once per task. The function it returns takes bounded slices of
    ``source`` and returns one array or list per output column. Other columns never leave the JVM.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @arrow_udf(result_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = prepare()
        for batch in batches:
            for row_slice in bounded_slices(batch, slice_size):
                columns = zip(compute(batch[row_slice]), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Wrap the UDF in explode_outer so it is evaluated once, even if the caller filters on it.
    result_col = temp_column_name()
    result_df = rows.withColumn(result_col, explode_outer(array(compute_udf(source))))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in result_type.names}
    ).drop(result_col)
