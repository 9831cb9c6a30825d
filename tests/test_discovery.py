"""Keys, references, near names and differing rows against brute force on small tables."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.text import case_fold
from ledgerlake.operators import comparison, discovery, masterdata
from ledgerlake.plans import kept
from ledgerlake.specs import ALL_SPECS


@pytest.mark.parametrize("seed", [1, 2])
def test_smallest_keys_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    names = list("abcde")
    rows = sorted({tuple(rng.choice([None, *range(k)]) for k in (3, 6, 9, 12, 2)) for _ in range(150)}, key=str)
    found, total = discovery.minimal_keys(spark.createDataFrame(rows, ", ".join(f"{n} int" for n in names)))
    keys = {}
    for size in range(1, 6):
        for s in itertools.combinations(range(5), size):
            n = len({tuple(r[i] for i in s) for r in rows})
            if n >= 0.95 * len(rows) and not any(set(k) < set(s) for k in keys):
                keys[s] = n
    assert total == len(rows) and dict(found) == {tuple(names[i] for i in s): n for s, n in keys.items()} and keys


def test_no_rows_no_keys(spark):
    assert discovery.minimal_keys(spark.createDataFrame([], "a int, b int")) == ([], 0)


def test_references(spark):
    tables = {
        "orders": spark.createDataFrame([(i, i % 7 if i % 9 else None, "x", f"c{i % 3}") for i in range(30)], "id long, customer long, note string, code string"),
        "customers": spark.createDataFrame([(i, f"c{i}") for i in range(6)], "customer long, code string"),
        "empty": spark.createDataFrame([], "customer long"),
    }
    # Six of the seven ordered customers exist; half of the customers' codes are used.
    assert discovery.references(tables) == [
        ("orders", "code", "customers", "code", 3, 3, 0.5), ("orders", "customer", "customers", "customer", 7, 6, 6 / 7)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_near_names_equal_brute_force(spark):
    rng = random.Random(4)
    names = {"".join(rng.choices("abé你 ", k=rng.randrange(1, 9))) for _ in range(160)}
    masters, asked = set(list(names)[:80]), set(list(names)[40:]) | {"b"}
    found = masterdata.near_names(spark.createDataFrame([(n,) for n in asked], "name_key string"), spark.createDataFrame([(n,) for n in masters], "name_key string"))
    want = {(a, m, distance(a, m)) for a in asked - masters for m in masters if distance(a, m) <= 2}
    assert {tuple(r) for r in found.collect()} == want and want


def test_suggestions_count_rows_and_pick_the_smallest_id(spark):
    customers = spark.createDataFrame([(9, " ACME  Ltd"), (4, "acme ltd"), (None, "Other Co"), (1, "far away")], "customer_nsid long, customer_name string")
    budget = spark.createDataFrame([("acm ltd",), ("acm ltd",), ("other co",), ("othr co",), (None,)], "name_key string")
    assert sorted(tuple(r) for r in masterdata.name_suggestions(budget, customers).collect()) == [("acm ltd", "acme ltd", 1, 4, 2), ("othr co", "other co", 1, None, 1)]


def test_differing_keys_equal_brute_force(spark):
    rng = random.Random(8)
    sides = [[(rng.choice([None, *range(12)]), rng.randrange(3), rng.choice([None, "x", "y"])) for _ in range(60)] for _ in range(2)]
    sides[1] += [(100 + i, 0, "same") for i in range(20)]
    sides[0] += [(100 + i, 0, "same") for i in reversed(range(20))]
    left, right = (spark.createDataFrame(s, "a int, b int, c string") for s in sides)
    want = set()
    for key in {r[:2] for s in sides for r in s}:
        rows = [Counter(r for r in s if r[:2] == key) for s in sides]
        if rows[0] != rows[1]:
            n, m = (sum(r.values()) for r in rows)
            want.add((*key, n, m, "changed" if n and m else "only left" if n else "only right"))
    assert {tuple(r) for r in comparison.differing_keys(left, right, ("a", "b")).collect()} == want
    assert comparison.differing_keys(left, left.orderBy("c"), ("a", "b")).count() == 0


def test_case_fold_is_full_folding(spark):
    letters = [chr(i) for i in range(0x110000) if chr(i).casefold() != chr(i)] + ["ΑΣ ΑΣΑ", "Straße", "ﬃ"]
    df = spark.createDataFrame([(c,) for c in letters], "c string")
    assert all(r.f == r.c.casefold() for r in df.select("c", case_fold(F.col("c")).alias("f")).collect())


def test_report_shows_new_and_resolved_values(spark):
    def views(customers, headers, currencies):
        frames = {s.entity: spark.createDataFrame([], s.ddl(with_lineage=False)) for s in ALL_SPECS}
        frames["customer"] = spark.createDataFrame([(c, None, None) for c in customers], frames["customer"].schema)
        frames["transaction"] = spark.createDataFrame([(i, None, c, *[None] * 6) for i, c in enumerate(headers)], frames["transaction"].schema)
        frames["transactionline"] = spark.createDataFrame([(None, None, 1, None, None, c, None, None) for c in currencies], frames["transactionline"].schema)
        return frames

    def report(load):
        return {r.check_no: tuple(r)[1:] for r in kept.refresh_relationships(wh, load).collect()}

    wh = kept.open_kept(spark)
    first, second = views([1], [1, 2, 2, 3, None], ["SEK", "EUR", "EUR"]), views([1, 2], [1, 2, 3, 3, 4], ["EUR"])
    got = report(first)
    assert len(got) == 9 and got[1] == (0, "PASS", None, 0, 0)
    assert got[3] == (3, "FAIL", None, 2, 0) and got[8] == (2, "FAIL", "EUR, SEK", 2, 0)
    got = report(second)
    assert got[3] == (3, "FAIL", None, 1, 1) and got[8] == (1, "FAIL", "EUR", 0, 1)
    assert report(second)[3] == (3, "FAIL", None, 0, 0)


def test_sets_with_too_few_values_are_not_sketched(spark, monkeypatch):
    rows = spark.range(100).selectExpr("id % 2 AS a", "id % 2 AS b", "id % 2 AS c", "id div 2 AS x")
    sketched = []
    sketch = F.hll_sketch_agg
    monkeypatch.setattr(F, "hll_sketch_agg", lambda *args: sketched.append(args) or sketch(*args))
    assert discovery.minimal_keys(rows) == ([((c, "x"), 100) for c in "abc"], 100)
    assert len(sketched) == 4 + 3  # every column, then only the pairs with x
