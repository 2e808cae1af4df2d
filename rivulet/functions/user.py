"""User-supplied functions over lines and readings, in batch or on a stream.

Built-in ``Column`` expressions are the fast path and are accepted everywhere. Python
functions run vectorized: one-to-one maps and predicates as Arrow-batched pandas UDFs,
flat maps per Arrow batch with ``mapInArrow``. All of them are stateless, so the same call
works on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_column(df: DataFrame, fn: Callable[[pd.Series], pd.Series] | Column,
               return_type: str | T.DataType, input_col: str = "value",
               output_col: str = "result") -> DataFrame:
    """Add ``output_col`` = ``fn(input_col)``, one output per row.

    ``fn`` is a ``Column`` or a vectorized ``pandas.Series -> pandas.Series`` function.
    """
    if isinstance(fn, Column):
        return df.withColumn(output_col, fn.cast(return_type))
    return df.withColumn(output_col, series_udf(fn, return_type)(F.col(input_col)))


def filter_rows(df: DataFrame, predicate: Callable[[pd.Series], pd.Series] | Column,
                input_col: str = "value") -> DataFrame:
    """Rows for which ``predicate`` holds (a boolean ``Column`` or a vectorized
    ``pandas.Series -> bool Series`` function of ``input_col``)."""
    if isinstance(predicate, Column):
        return df.filter(predicate)
    udf = series_udf(predicate, T.BooleanType())
    return df.filter(F.coalesce(udf(F.col(input_col)), F.lit(False)))


def series_udf(fn: Callable[[pd.Series], pd.Series], return_type):
    """A pandas UDF of one column from a plain ``Series -> Series`` function (no hints needed)."""
    def apply(values: pd.Series) -> pd.Series:
        return fn(values)

    return F.pandas_udf(apply, return_type)


def frame_udf(fn: Callable[[pd.DataFrame], pd.Series], return_type):
    """A pandas UDF of a struct column from a ``DataFrame -> Series`` function."""
    def apply(rows: pd.DataFrame) -> pd.Series:
        return fn(rows)

    return F.pandas_udf(apply, return_type)


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[tuple]],
             schema: str | T.StructType) -> DataFrame:
    """Any number of output rows per input row: ``fn(row_dict)`` yields tuples of ``schema``.

    Rows are handed over in Arrow batches and the output is built per batch, so the JVM
    and Python exchange columnar data only; NaN values survive unchanged.
    """
    out_schema = _struct(df, schema)
    arrow_schema = _arrow_schema(out_schema)
    names = out_schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [tuple(r) for rec in batch.to_pylist() for r in fn(rec)]
            columns = list(zip(*rows)) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), type=arrow_schema.field(i).type) for i, c in enumerate(columns)],
                schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def _struct(df: DataFrame, schema: str | T.StructType) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return df.sparkSession.createDataFrame([], schema).schema


_ARROW = {
    T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(),
    T.DoubleType: pa.float64(), T.FloatType: pa.float32(), T.BooleanType: pa.bool_(),
    T.BinaryType: pa.binary(), T.DateType: pa.date32(), T.ShortType: pa.int16(),
}


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    return _ARROW[type(dt)]


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    return pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
