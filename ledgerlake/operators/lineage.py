"""Lineage stamped on every loaded row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ntz_literal(ts: dt.datetime):
    """A TIMESTAMP_NTZ literal of a naive UTC time, independent of the session time zone."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def with_lineage(df: DataFrame, run_id: str, ts: dt.datetime, file_name: str) -> DataFrame:
    """Add run id, one ingestion time per load (UTC, naive) and the file's base name."""
    return df.withColumns(
        {
            "pipeline_run_id": F.lit(run_id).cast("string"),
            "ingestion_timestamp": ntz_literal(ts),
            "source_file_name": F.lit(file_name).cast("string"),
        }
    )


def apply_defaults(df: DataFrame, now: dt.datetime) -> DataFrame:
    """Fill an omitted ingestion_timestamp with the load time; explicit NULLs stay."""
    if "ingestion_timestamp" in df.columns:
        return df
    return df.withColumn("ingestion_timestamp", ntz_literal(now))
