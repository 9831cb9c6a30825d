"""Keys and references found from the values of the tables alone.

Keys are searched level by level over column sets.  A set whose parts have too
few values to multiply up to the bar is ruled out without reading rows.  One
sketch pass per level estimates how many value combinations each other set has;
only sets that come near the bar are counted exactly, and only sets below it
are extended, so the result holds the smallest ones.

References come from one pass over all columns' distinct values: each value is
reduced to the set of columns that hold it, and equal sets are counted.  What
any two columns have in common follows from that small table.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.quality import union_all
from ledgerlake.session import stored

#: A column set identifies rows when its combinations number at least this share of the distinct rows.
KEY_SHARE = 0.95
#: Size of the sketches (2**12 registers), their relative standard error, and how many errors below the bar a set is still counted.
SKETCH_BITS, SKETCH_ERROR, MARGIN = 12, 0.017, 5
PARENT_SHARE, PARENT_SIZE = 0.8, 0.5


def _combination(columns) -> Column:
    """A hash of several columns that tells nulls from each other's places."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c), F.col(c).isNull())])


def minimal_keys(rows: DataFrame, share: float = KEY_SHARE) -> tuple[list[tuple[tuple[str, ...], int]], int]:
    """The smallest column sets that identify the distinct ``rows``, each with its number of combinations; and the number of rows.

    Only column names and counts reach the driver.
    """
    total = rows.count()
    if not total:
        return [], 0
    found: list[tuple[tuple[str, ...], int]] = []
    most: dict[tuple[str, ...], float] = {}  # combinations that a column set has at most
    level = [(c,) for c in rows.columns]
    while level:
        if len(level[0]) > 1:
            most |= {s: min(most[s[:i] + s[i + 1:]] * most[s[i:i + 1]] for i in range(len(s))) for s in level}
        able = [s for s in level if most.get(s, total) >= share * total]
        near = []
        if able:
            # Hashing in a projection of its own is more than twice as fast as inside the sketches.
            hashed = rows.select(*[_combination(s).alias(str(i)) for i, s in enumerate(able)])
            sketches = hashed.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_BITS)).alias(c) for c in hashed.columns]).first()
            near = [s for s, n in zip(able, sketches) if n >= share * total * (1 - MARGIN * SKETCH_ERROR)]
            most |= {s: max(n, 1) / (1 - MARGIN * SKETCH_ERROR) for s, n in zip(able, sketches)}
        exact = {}
        if near:
            counts = union_all([rows.select(*s).distinct().agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n") for i, s in enumerate(near)])
            exact = {near[r.i]: r.n for r in counts.collect()}
        keys = {s for s, n in exact.items() if n >= share * total}
        found += [(s, exact[s]) for s in level if s in keys]
        # A larger set is worth a look only if none of its subsets is a key.
        rest = set(level) - keys
        size = len(level[0]) + 1
        wider = {tuple(c for c in rows.columns if c in {*a, *b}) for a in rest for b in rest if a[:-1] == b[:-1] and a != b}
        level = sorted(s for s in wider if all(part in rest for part in combinations(s, size - 1)))
    return found, total


def column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The distinct non-null values of every bigint and string column, as (column, kind, value); columns are named table.column."""
    parts = []
    for name, df in tables.items():
        fields = [F.struct(F.lit(f"{name}.{c}").alias("column"), F.lit(t).alias("kind"), F.col(c).cast("string").alias("value")) for c, t in df.dtypes if t in ("bigint", "string")]
        parts.append(df.select(F.inline(F.array(*fields))).where(F.col("value").isNotNull()).distinct())
    return union_all(parts)


def references(tables: Mapping[str, DataFrame]) -> list[tuple]:
    """(table, column, parent table, parent column, values, values in the parent, fit) of each column that refers to another table.

    ``tables`` hold distinct rows.  The tables' columns bound what is collected:
    how many values occur in exactly which columns.
    """
    sizes = {r.name: r.n for r in union_all([df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("name"), "n") for t, df in tables.items()]).collect()}
    holders = column_values(tables).groupBy("kind", "value").agg(F.array_sort(F.collect_set("column")).alias("columns"))
    shared = holders.groupBy("kind", "columns").agg(F.count(F.lit(1)).alias("n")).collect()
    values: dict[str, int] = {}
    both: dict[tuple[str, str], int] = {}
    for row in shared:
        for c in row.columns:
            values[c] = values.get(c, 0) + row.n
            for p in row.columns:
                both[c, p] = both.get((c, p), 0) + row.n
    parent = {}
    for (c, p), n in both.items():
        table = p.split(".")[0]
        if c.split(".")[0] != table and n >= PARENT_SHARE * values[c] and values[p] >= PARENT_SIZE * sizes[table]:
            choice = (-n / (values[c] + values[p] - n), *p.split("."), n)
            parent[c] = min(parent.get(c, choice), choice)
    parents = {f"{t}.{c}" for _, t, c, _ in parent.values()}
    return [(*c.split("."), t, p, values[c], n, -fit) for c, (fit, t, p, n) in sorted(parent.items()) if c not in parents]


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    return stored(df.distinct(), f"distinct_{name}")
