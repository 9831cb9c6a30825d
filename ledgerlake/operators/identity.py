"""Dense surrogate ids in extract row order, without a global sort.

A global ``row_number`` would pull every row through one task.  Instead the
position of a row is (file, row index within file): Parquet exposes the row
index as scan metadata, so each row's id is its file's offset plus its index.
Only one count per file reaches the driver, a list as long as the number of
files, never the data.  Text extracts, which have no row index, fall back to
per-partition offsets over the scan's partition order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.literal import literal_frame
_FILE = "__ll_file"
_POS = "__ll_pos"


POSITION_COLUMNS = (_FILE, _POS)


def with_row_position(df: DataFrame) -> DataFrame:
    """Tag each row of a freshly scanned Parquet frame with (file, row index).

    Frames that are not a Parquet scan are returned unchanged; ``with_identity``
    then numbers them in partition order.
    """
    try:
        return df.withColumns(
            {_FILE: F.col("_metadata.file_path"), _POS: F.col("_metadata.row_index")}
        )
    except Exception:
        return df


def _with_offsets(df: DataFrame, key_col: str, counts: dict) -> DataFrame:
    """Join each row to the number of rows in all earlier keys (files or partitions).

    The offsets table has exactly one row per key, a size known from the
    counts just collected, so it is broadcast.
    """
    offsets, acc = [], 0
    for k in sorted(counts):
        offsets.append((k, acc))
        acc += counts[k]
    key_type = df.schema[key_col].dataType.simpleString()
    table = literal_frame(df.sparkSession, offsets, f"{key_col} {key_type}, __ll_offset bigint")
    return df.join(F.broadcast(table), key_col, "left")


def with_identity(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... following extract row order, no gaps.

    ``df`` must carry the position columns of ``with_row_position`` or be a
    scan whose partition order is its row order.
    """
    if _FILE in df.columns:
        counts = {r[0]: r[1] for r in df.groupBy(_FILE).count().collect()}
        joined = _with_offsets(df, _FILE, counts)
        ids = F.col("__ll_offset") + F.col(_POS) + F.lit(start)
        out = joined.withColumn(name, ids.cast("bigint")).drop(_FILE, _POS, "__ll_offset")
    else:
        tagged = df.withColumns(
            {"__ll_pid": F.spark_partition_id(), "__ll_mid": F.monotonically_increasing_id()}
        )
        counts = {r[0]: r[1] for r in tagged.groupBy("__ll_pid").count().collect()}
        joined = _with_offsets(tagged, "__ll_pid", counts)
        within = F.col("__ll_mid") - F.shiftleft(F.col("__ll_pid").cast("bigint"), 33)
        ids = F.col("__ll_offset") + within + F.lit(start)
        out = joined.withColumn(name, ids.cast("bigint")).drop("__ll_pid", "__ll_mid", "__ll_offset")
    return out.select(name, *[c for c in out.columns if c != name])
