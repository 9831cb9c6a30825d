"""Row-level access grants applied to sales lines.

Lines are first summed per (subsidiary, customer, item).  Of the customers'
names and the items' types only those that some grant names can matter, so
these sums collapse to a few classes that every grant treats alike.  Classes
and grants then meet on equal values, with ``*`` standing for "all"; a class
seen through several grants counts once per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import clean_text

ALL = "*"


def _granted(col: str) -> Column:
    """The lower-cased values that one grant field names, or ``*`` alone."""
    raw = F.col(col)
    items = F.filter(F.transform(F.split(raw, ","), lambda x: F.lower(F.trim(x))), lambda x: x != "")
    return F.when(raw.isNull() | (F.lower(F.trim(raw)) == "all"), F.array(F.lit(ALL))).otherwise(items)


def grants(user_rls: DataFrame) -> DataFrame:
    """One row per user and granted (bu_code, customer_name, item_type)."""
    rows = user_rls.select(F.lower(F.trim("user_email")).alias("user_email"), *[
        _granted(f"authorized_{c}").alias(c) for c in ("bu_code", "customer_name", "item_type")])
    for c in ("bu_code", "customer_name", "item_type"):
        rows = rows.withColumn(c, F.explode(c))
    return rows.distinct()


def _named(rows: DataFrame, key: str, value: Column, g: DataFrame, name: str) -> DataFrame:
    """Per key, the sorted values that some grant names."""
    values = rows.select(key, value.alias(name)).where(F.col(key).isNotNull() & F.col(name).isNotNull())
    return values.join(g.select(name).distinct(), name).groupBy(key).agg(F.array_sort(F.collect_set(name)).alias(name))


def visible_sales(
    sales: DataFrame,
    stg_subsidiary: DataFrame,
    stg_customer: DataFrame,
    stg_item: DataFrame,
    user_rls: DataFrame,
) -> DataFrame:
    g = grants(user_rls)
    attributes = {
        "bu_nsid": _named(stg_subsidiary, "bu_nsid", F.lower("bu_code"), g, "bu_code"),
        "customer_nsid": _named(stg_customer, "customer_nsid", F.lower("customer_name"), g, "customer_name"),
        "item_nsid": _named(stg_item, "item_nsid", F.lower(clean_text("item_type")), g, "item_type"),
    }
    classes = sales.groupBy(*attributes).agg(F.count(F.lit(1)).alias("lines"), F.sum("amount_usd").alias("usd"))
    for key, named in attributes.items():
        classes = classes.join(named, key, "left")
    fields = ("bu_code", "customer_name", "item_type")
    none = F.array().cast("array<string>")
    classes = classes.groupBy(*[F.coalesce(c, none).alias(c) for c in fields]).agg(F.sum("lines").alias("lines"), F.sum("usd").alias("usd"))
    seen = classes.select(F.struct(*fields).alias("class"), "lines", "usd", *fields)
    for c in fields:
        seen = seen.withColumn(c, F.explode(F.concat(F.array(F.lit(ALL)), c)))
    per_user = (
        seen.join(g, list(fields)).dropDuplicates(["user_email", "class"])
        .groupBy("user_email")
        .agg(F.sum("lines").alias("visible_lines"), F.sum("usd").alias("visible_usd"))
    )
    users = user_rls.select(F.lower(F.trim("user_email")).alias("user_email")).distinct()
    return users.join(per_user, "user_email", "left").select(
        "user_email",
        F.coalesce(F.col("visible_lines"), F.lit(0)).cast("bigint").alias("visible_lines"),
        F.coalesce(F.col("visible_usd"), F.lit(0)).cast("decimal(28,2)").alias("visible_usd"),
    )
