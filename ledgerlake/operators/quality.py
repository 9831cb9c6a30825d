"""Key and relationship checks, returned as DataFrames.

Every check is a distributed aggregate: nothing is collected but the final
one-row-per-check results.  Referential checks pre-aggregate the child side
by key (map-side combine) before the anti join, so a hot key costs one row
per partition rather than one per child row, and the parent side is reduced
to its distinct keys first.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.specs import COVERAGES, FOREIGN_KEYS, Coverage, ForeignKey


def _any_null(keys: Iterable[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def _all_not_null(keys: Iterable[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def null_key_count(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    return df.agg(F.count_if(_any_null(keys)).cast("bigint").alias("null_key_count"))


def key_counts(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Rows per key value; NULL keys group together."""
    keys = list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts."""
    keys = list(keys)
    return (
        key_counts(df, keys)
        .where(F.col("_n") > 1)
        .select(*keys, F.col("_n").cast("bigint").alias("duplicate_count"))
    )


def key_value_text(keys: Iterable[str]) -> Column:
    """Key columns as text joined by '|', NULL written as ''."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def profile_one(table_name: str, df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Rows, NULL-key rows and duplicate groups of one table: one scan, one shuffle."""
    keys = list(keys)
    counts = key_counts(df, keys)
    return counts.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(_any_null(keys), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("null_key_count"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_groups"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(", ".join(keys)).alias("primary_key"),
        "row_count",
        "null_key_count",
        "duplicate_groups",
    )


def key_profile(tables: Mapping[str, DataFrame], keys: Mapping[str, tuple[str, ...]]) -> DataFrame:
    """K1-K3 for every table that has configured keys, as one union."""
    parts = [profile_one(name, tables[name], keys[name]) for name in sorted(tables) if keys.get(name)]
    return union_all(parts)


def duplicate_key_report(tables: Mapping[str, DataFrame], keys: Mapping[str, tuple[str, ...]]) -> DataFrame:
    parts = []
    for name in sorted(tables):
        ks = keys.get(name)
        if not ks:
            continue
        parts.append(
            duplicate_keys(tables[name], ks).select(
                F.lit(name).alias("table_name"),
                key_value_text(ks).alias("key_value"),
                "duplicate_count",
            )
        )
    return union_all(parts)


def distinct_values(df: DataFrame, col: str, where: Column | None = None) -> DataFrame:
    """Distinct non-NULL values of a column, optionally under a filter."""
    if where is not None:
        df = df.where(where)
    return df.where(F.col(col).isNotNull()).select(col).distinct()


def orphan_keys(child: DataFrame, parent: DataFrame, child_keys, parent_keys) -> DataFrame:
    """Distinct non-NULL child keys with no parent, with the child rows holding each."""
    child_keys, parent_keys = list(child_keys), list(parent_keys)
    counted = (
        child.where(_all_not_null(child_keys))
        .groupBy(*child_keys)
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(
        *[F.col(p).alias(c) for c, p in zip(child_keys, parent_keys)]
    ).where(_all_not_null(child_keys)).distinct()
    return counted.join(parents, child_keys, "left_anti")


def orphan_count(child: DataFrame, parent: DataFrame, child_keys, parent_keys) -> DataFrame:
    return orphan_keys(child, parent, child_keys, parent_keys).agg(
        F.coalesce(F.sum("child_rows"), F.lit(0)).cast("bigint").alias("violation_count")
    )


def uncovered_values(child: DataFrame, col: str, fx: DataFrame, target: str = "USD",
                     exempt_target: bool = False) -> DataFrame:
    """Distinct non-NULL child currencies with no FX row to ``target`` (any date or rate)."""
    needed = distinct_values(child, col).withColumnRenamed(col, "currency")
    rated = distinct_values(fx, "original_currency", F.col("target_currency") == F.lit(target))
    out = needed.join(rated.withColumnRenamed("original_currency", "currency"), "currency", "left_anti")
    if exempt_target:
        out = out.where(F.col("currency") != F.lit(target))
    return out


def uncovered_count(child: DataFrame, col: str, fx: DataFrame, target: str = "USD") -> DataFrame:
    return uncovered_values(child, col, fx, target).agg(
        F.count(F.lit(1)).cast("bigint").alias("violation_count")
    )


def _check_row(no: int, name: str, agg: DataFrame) -> DataFrame:
    return agg.select(
        F.lit(no).cast("int").alias("check_no"),
        F.lit(name).alias("check_name"),
        F.col("violation_count").cast("bigint").alias("violation_count"),
        F.when(F.col("violation_count") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        F.col("missing_values"),
    )


def relationship_report(
    views: Mapping[str, DataFrame],
    fx: DataFrame,
    rules: Iterable[ForeignKey] = FOREIGN_KEYS,
    coverages: Iterable[Coverage] = COVERAGES,
) -> DataFrame:
    """Referential and FX-coverage checks in check order, PASS when the count is 0.

    ``views`` maps entity name to its staging frame.  The missing currencies
    of a failing coverage check come from the same anti join as its count.
    """
    parts = []
    for r in rules:
        agg = orphan_count(views[r.child], views[r.parent], r.child_keys, r.parent_keys)
        parts.append(_check_row(r.check_no, r.name, agg.withColumn("missing_values", F.lit(None).cast("string"))))
    for c in coverages:
        missing = uncovered_values(views[c.child], c.column, fx, c.target, c.exempt_target)
        agg = missing.agg(
            F.count(F.lit(1)).cast("bigint").alias("violation_count"),
            F.array_join(F.sort_array(F.collect_list("currency")), ", ").alias("_vals"),
        ).select(
            "violation_count",
            F.when(F.col("violation_count") > 0, F.col("_vals")).alias("missing_values"),
        )
        parts.append(_check_row(c.check_no, c.name, agg))
    return union_all(parts)


def orphan_rows(views: Mapping[str, DataFrame], rules: Iterable[ForeignKey] = FOREIGN_KEYS) -> DataFrame:
    """Row-level detail of the referential checks: one row per missing key."""
    parts = []
    for r in rules:
        keys = list(r.child_keys)
        o = orphan_keys(views[r.child], views[r.parent], keys, r.parent_keys)
        parts.append(
            o.select(
                F.lit(r.check_no).cast("int").alias("check_no"),
                key_value_text(keys).alias("missing_key"),
                F.col("child_rows").cast("bigint"),
            )
        )
    return union_all(parts)


def missing_values(views: Mapping[str, DataFrame], fx: DataFrame, rules: Iterable[ForeignKey] = FOREIGN_KEYS, coverages: Iterable[Coverage] = COVERAGES) -> DataFrame:
    """Every value that a relationship check misses (check_no, missing_key, child_rows); a currency counts as one row."""
    currencies = [
        uncovered_values(views[c.child], c.column, fx, c.target, c.exempt_target).select(
            F.lit(c.check_no).alias("check_no"), F.col("currency").alias("missing_key"), F.lit(1).cast("bigint").alias("child_rows"))
        for c in coverages
    ]
    return union_all([orphan_rows(views, rules), *currencies])


def compared_report(before: DataFrame, now: DataFrame, checks: DataFrame) -> DataFrame:
    """The relationship report from two sets of missing values: its state now, and what came and went since ``before``.

    ``checks`` lists check_no and whether the check names its missing values.
    """
    old = before.select("check_no", "missing_key", F.lit(0).cast("bigint").alias("child_rows"), F.lit(True).alias("old"))
    both = old.unionByName(now.withColumn("old", F.lit(False))).groupBy("check_no", "missing_key").agg(
        F.sum("child_rows").alias("child_rows"), F.bool_or("old").alias("was"), F.bool_or(~F.col("old")).alias("is"))
    # Only currencies are named, a short list; keys are merely counted.
    named = both.join(F.broadcast(checks), "check_no", "right")
    found = named.groupBy("check_no").agg(
        F.coalesce(F.sum("child_rows"), F.lit(0)).alias("violation_count"),
        F.array_join(F.sort_array(F.collect_list(F.when(F.col("named") & F.col("is"), F.col("missing_key")))), ", ").alias("missing"),
        F.count_if(F.col("is") & ~F.col("was")).alias("new_keys"), F.count_if(F.col("was") & ~F.col("is")).alias("resolved_keys"))
    return found.select(
        "check_no", "violation_count", F.when(F.col("violation_count") == 0, "PASS").otherwise("FAIL").alias("status"),
        F.nullif("missing", F.lit("")).alias("missing_values"), "new_keys", "resolved_keys")
