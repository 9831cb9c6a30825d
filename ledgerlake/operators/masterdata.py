"""Master-data consistency: conflicting keys, shared codes and name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import name_key


def _sorted_join(col: str, sep: str, cast: str | None = None):
    c = F.col(col) if cast is None else F.col(col).cast(cast)
    return F.array_join(F.array_sort(F.collect_set(c)), sep)


def customer_key_conflicts(stg_customer: DataFrame) -> DataFrame:
    """Keys with two or more distinct (name, tier) pairs after cleaning.

    Rows are first reduced to distinct (key, name, tier), so verbatim copies
    and a hot key's repeats collapse map-side; only the per-key distinct
    variants are gathered.
    """
    variants = stg_customer.where(F.col("customer_nsid").isNotNull()).select(
        "customer_nsid", "customer_name", "customer_tier"
    ).distinct()
    return (
        variants.groupBy("customer_nsid")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("variants"),
            F.array_join(F.array_sort(F.collect_set("customer_name")), " | ").alias("names"),
        )
        .where(F.col("variants") >= 2)
    )


def most_frequent_values(df: DataFrame, key: str, cols) -> DataFrame:
    """Per non-NULL key: each column's most frequent non-NULL value, the lowest by code point on a tie.

    Every column is counted in the same pass; a hot key's rows collapse to one
    count per distinct value before they meet.
    """
    cells = df.where(F.col(key).isNotNull()).select(
        key, F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in cols])).alias("cell")
    )
    counts = cells.groupBy(key, "cell").agg(F.count(F.lit(1)).alias("n"))

    def chosen(c):
        of_column = (F.col("cell.name") == c) & F.col("cell.value").isNotNull()
        ranked = F.struct((-F.col("n")).alias("rank"), F.col("cell.value").alias("value"))
        return F.min(F.when(of_column, ranked))["value"].alias(c)

    return counts.groupBy(key).agg(*[chosen(c) for c in cols])


def subsidiary_code_conflicts(stg_subsidiary: DataFrame) -> DataFrame:
    by_code = stg_subsidiary.where(F.col("bu_code").isNotNull()).groupBy("bu_code").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("bu_nsid").cast("bigint").alias("subsidiaries"),
        F.count_distinct("bu_currency").cast("bigint").alias("currencies"),
        F.array_join(F.transform(F.array_sort(F.collect_set("bu_nsid")), lambda x: x.cast("string")), ",")
        .alias("bu_nsids"),
    )
    return by_code.where(F.col("_rows") >= 2).drop("_rows")


def budget_currency_mismatch(stg_budget: DataFrame, stg_subsidiary: DataFrame) -> DataFrame:
    subs = stg_subsidiary.where(F.col("bu_code").isNotNull())
    code_currencies = subs.groupBy("bu_code").agg(
        F.array_join(F.array_sort(F.collect_set("bu_currency")), ",").alias("subsidiary_currencies")
    )
    code_pairs = subs.where(F.col("bu_currency").isNotNull()).select("bu_code", "bu_currency").distinct()
    budget = (
        stg_budget.where(F.col("bu_code").isNotNull() & F.col("bu_currency").isNotNull())
        .groupBy("bu_code", "bu_currency")
        .agg(F.count(F.lit(1)).cast("bigint").alias("budget_rows"))
    )
    return (
        budget.join(code_currencies, "bu_code")
        .join(code_pairs, ["bu_code", "bu_currency"], "left_anti")
        .select("bu_code", "bu_currency", "budget_rows", "subsidiary_currencies")
    )


def unique_attribute(df: DataFrame, key: str, cols) -> DataFrame:
    """Per key: each column's value when all rows agree (NULL counting as a value),
    else NULL, plus whether any column disagreed."""
    cols = list(cols)
    distinct = df.select(key, *cols).distinct()
    aggs = []
    for c in cols:
        aggs += [
            F.count_distinct(F.coalesce(F.col(c).cast("string"), F.lit("\u0000null"))).alias(f"_{c}_n"),
            F.first(c, ignorenulls=False).alias(f"_{c}_v"),
        ]
    g = distinct.groupBy(key).agg(*aggs)
    out = [F.col(key)]
    conflict = F.lit(False)
    for c in cols:
        one = F.col(f"_{c}_n") == 1
        out.append(F.when(one, F.col(f"_{c}_v")).alias(c))
        conflict = conflict | ~one
    return g.select(*out, conflict.alias("conflict"))


def item_dimension(stg_item: DataFrame, stg_category: DataFrame, stg_pattern: DataFrame) -> DataFrame:
    items = stg_item.where(F.col("item_nsid").isNotNull())
    attrs = ["item_name", "item_code", "item_type", "project_code", "item_category_nsid", "item_pattern_nsid"]
    dim = unique_attribute(items, "item_nsid", attrs)
    cats = unique_attribute(
        stg_category.where(F.col("item_category_nsid").isNotNull()),
        "item_category_nsid", ["item_category", "item_sub_category"],
    ).drop("conflict")
    pats = unique_attribute(
        stg_pattern.where(F.col("item_pattern_nsid").isNotNull()), "item_pattern_nsid", ["item_pattern"]
    ).drop("conflict")
    return (
        dim.join(cats, "item_category_nsid", "left")
        .join(pats, "item_pattern_nsid", "left")
        .select("item_nsid", "item_name", "item_code", "item_type", "item_category",
                "item_sub_category", "item_pattern", "conflict")
    )


def item_categories(stg_item: DataFrame, stg_category: DataFrame) -> DataFrame:
    """item_nsid -> its cleaned (category, sub-category), NULL when the item is
    missing, maps to several category ids, or its category id is missing."""
    ids = stg_item.where(F.col("item_nsid").isNotNull()).groupBy("item_nsid").agg(
        F.count_distinct(F.coalesce(F.col("item_category_nsid").cast("string"), F.lit("null"))).alias("_n"),
        F.first("item_category_nsid").alias("item_category_nsid"),
    ).where(F.col("_n") == 1).drop("_n")
    cats = unique_attribute(
        stg_category.where(F.col("item_category_nsid").isNotNull()),
        "item_category_nsid", ["item_category", "item_sub_category"],
    ).drop("conflict")
    return ids.join(cats, "item_category_nsid", "inner").select(
        "item_nsid", "item_category", "item_sub_category"
    )


def budget_customer_match(budget: DataFrame, customer: DataFrame) -> DataFrame:
    b = (
        budget.select(name_key("customer_name").alias("name_key"))
        .where(F.col("name_key").isNotNull())
        .groupBy("name_key")
        .agg(F.count(F.lit(1)).cast("bigint").alias("budget_rows"))
    )
    c = (
        customer.where(F.col("customer_nsid").isNotNull())
        .select(name_key("customer_name").alias("name_key"), "customer_nsid")
        .where(F.col("name_key").isNotNull())
        .groupBy("name_key")
        .agg(
            F.min("customer_nsid").alias("customer_nsid"),
            F.count_distinct("customer_nsid").cast("bigint").alias("candidates"),
        )
    )
    return b.join(c, "name_key", "left").select(
        "name_key", "budget_rows", "customer_nsid",
        F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates"),
    )


#: Largest edit distance of a suggested name.
NEAR = 2


def near_names(names: DataFrame, masters: DataFrame, most: int = NEAR) -> DataFrame:
    """Pairs (name_key, master_name_key, distance) within ``most`` edits, for names that are no master name.

    A master name is cut into one piece more than there may be edits, so at
    least one piece survives unchanged in any name that near, moved by at most
    as many places.  Names meet on such pieces; the distance is then measured.
    """
    names, masters = names.select("name_key").distinct(), masters.select(F.col("name_key").alias("master_name_key")).distinct()
    unknown = names.join(masters, names["name_key"] == masters["master_name_key"], "left_anti")
    pieces = most + 1

    def piece(length, i):
        """Start (from 0) and size of piece ``i`` of a name of this length."""
        start = F.floor(length * i / pieces).cast("int")
        return start, F.floor(length * (i + 1) / pieces).cast("int") - start

    def cut(length, text, shifts):
        out = []
        for i in range(pieces):
            start, size = piece(length, i)
            for shift in shifts:
                at = start + shift
                fits = (at >= 0) & (at + size <= F.length(text))
                out.append(F.when(fits, F.struct(length.cast("int").alias("length"), F.lit(i).alias("i"), F.substring(text, at + 1, size).alias("piece"))))
        return out

    master, name = F.col("master_name_key"), F.col("name_key")
    held = masters.select("master_name_key", F.inline(F.array(*cut(F.length(master), master, [0]))))
    around = range(-most, most + 1)
    sought = F.array(*[p for d in around for p in cut(F.length(name) + d, name, around)])
    asked = unknown.select("name_key", F.inline(F.array_distinct(F.filter(sought, lambda p: p.isNotNull() & (p["length"] > 0)))))
    pairs = asked.join(held, ["length", "i", "piece"]).select("name_key", "master_name_key")
    distance = F.levenshtein("name_key", "master_name_key", most)
    return pairs.withColumn("distance", distance).where(F.col("distance") >= 0).distinct()


def name_suggestions(budget_keys: DataFrame, customer: DataFrame) -> DataFrame:
    """For budget names (name_key, one row each) that match no customer, the customers whose names are spelled nearly alike."""
    keyed = customer.select(name_key("customer_name").alias("name_key"), "customer_nsid").where(F.col("name_key").isNotNull())
    masters = keyed.groupBy(F.col("name_key").alias("master_name_key")).agg(F.min("customer_nsid").alias("customer_nsid"))
    rows = budget_keys.groupBy("name_key").agg(F.count(F.lit(1)).alias("budget_rows"))
    found = near_names(budget_keys.where(F.col("name_key").isNotNull()), keyed)
    return found.join(masters, "master_name_key").join(rows, "name_key").select("name_key", "master_name_key", "distance", "customer_nsid", "budget_rows")
