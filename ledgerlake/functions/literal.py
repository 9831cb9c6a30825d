"""Small DataFrames of literal rows, built inside the JVM.

``SparkSession.createDataFrame`` on a Python list plans a Python-backed RDD,
which needs Python workers to read and hides the rows from the optimizer.
Audit records, manifests, offsets and listings are instead built as literal
expressions over a one-row range, which Spark plans as a local relation.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    StructType,
    TimestampNTZType,
    TimestampType,
    _parse_datatype_string,
)


def schema_of(ddl: str) -> StructType:
    return _parse_datatype_string(ddl)


def literal(value, dtype: DataType) -> Column:
    """A literal of ``dtype``; timestamps are taken as naive UTC wall times."""
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, ArrayType):
        if not value:
            return F.array().cast(dtype)
        return F.array(*[literal(v, dtype.elementType) for v in value])
    if isinstance(dtype, StructType):
        return F.struct(*[literal(value[i], f.dataType).alias(f.name) for i, f in enumerate(dtype.fields)])
    if isinstance(dtype, (TimestampNTZType, TimestampType)) and isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast(dtype)
    if isinstance(dtype, DateType) and isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast(dtype)
    if isinstance(value, Decimal):
        return F.lit(str(value)).cast(dtype)
    return F.lit(value).cast(dtype)


def literal_frame(spark: SparkSession, rows, ddl: str) -> DataFrame:
    """A DataFrame holding ``rows`` (tuples in column order) with schema ``ddl``."""
    schema = schema_of(ddl)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [literal(tuple(r), schema) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
