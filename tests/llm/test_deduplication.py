import hashlib
import random
import re
from collections import defaultdict

import pytest
from corpus import ODD, docs, make_words

from ledgerlake.llm import exact_dedup, similarity_join
from ledgerlake.llm.words import maybe_among
from ledgerlake.operators.graph import components


def test_exact_groups_match_a_plain_grouping(spark):
    rng = random.Random(1)
    base = [" ".join(make_words(rng, 8)) for _ in range(30)]
    rows = [(i, rng.choice(base).replace(" ", rng.choice([" ", "\t", " \n "])), "en", "s") for i in range(200)] + ODD
    got = exact_dedup.find_duplicates(docs(spark, rows, extra=True), capacity=4).collect()
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[re.sub(r"[ \t-\r]+", " ", t or "")].append(i)
    assert len(got) == len(rows)
    for r in got:
        norm = re.sub(r"[ \t-\r]+", " ", r.doc.text or "")
        ids = [i for i in groups[norm] if i is not None]
        assert r.keep_id == (min(ids) if ids else None) and r.group_size == len(groups[norm])
        assert r.text_sha256 == hashlib.sha256(norm.encode()).hexdigest()


def test_directory_splits_only_overfull_buckets(spark):
    keys = [(i << 61) - 2**63 for i in range(8)] + [-(2**63) + (i << 58) for i in range(1, 6)]
    entries = spark.createDataFrame([(k,) for k in keys], "key long")
    cells, depth = exact_dedup.directory(entries, capacity=3)
    cells = {r.cell: r.bucket for r in cells.collect()}
    assert set(cells) == set(range(2**depth)) and depth > 3
    assert cells[2**depth - 1] != 2**depth - 1 or depth == 2  # the sparse end shares a bucket


def test_one_row_stays_for_each_text_and_columns_are_kept(spark):
    df = docs(spark, [(3, "a b", "en", "s"), (1, "a  b", "en", "s"), (2, "c", "en", "s"), *ODD], extra=True)
    out = exact_dedup.without_duplicates(df)
    assert out.columns == df.columns
    assert sorted(r.doc_id or 0 for r in out.collect()) == [0, 1, 2, 9001, 9003, 9004, 9005, 9007]
    assert exact_dedup.without_duplicates(df.limit(0)).count() == 0


def _grams(text):
    w = (text or "").split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def _near_copies(rng, groups, copies, words=120):
    rows = []
    for _ in range(groups):
        original = make_words(rng, words, 5000)
        for c in range(copies):
            w = list(original)
            for _ in range(rng.randrange(0, 5)):
                w[rng.randrange(len(w))] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(w), "en", "s"))
    return rows


def test_links_match_brute_force(spark):
    rows = _near_copies(random.Random(5), 25, 8) + ODD[:7]
    got = {r.doc_id: r for r in similarity_join.near_duplicates(docs(spark, rows, extra=True)).collect()}
    sets = [(i, _grams(t)) for i, t, *_ in rows]
    links = defaultdict(int)
    pairs = []
    for a, (i, x) in enumerate(sets):
        for j, y in sets[a + 1:]:
            if x and y and len(x & y) >= 0.8 * len(x | y):
                links[i] += 1
                links[j] += 1
                pairs.append((i, j))
    assert len(pairs) > 100
    missed = sum(abs(got[i].n_links - links[i]) for i, *_ in rows if i != 9006)
    assert missed <= 0.01 * 2 * len(pairs)
    assert sum(got[i].class_id != got[j].class_id for i, j in pairs) <= 0.01 * len(pairs)
    assert got[9001].n_links == 0 and got[9002].class_id == 9002


def test_one_document_of_each_near_group_stays(spark):
    df = docs(spark, _near_copies(random.Random(9), 5, 4, 400) + ODD, extra=True)
    out = similarity_join.without_near_duplicates(df)
    kept = [r.doc_id for r in out.collect()]
    assert out.columns == df.columns and {0, 4, 8, 12, 16} <= set(kept) and len([k for k in kept if k is not None and k < 20]) == 5
    assert {9001, 9002, 9003, 9004, 9005, 9007, None} <= set(kept) and 9006 not in kept
    assert similarity_join.without_near_duplicates(df.limit(0)).count() == 0


def test_near_copies_are_told_apart_by_text_not_by_id_alone(spark):
    # Made-up clashes: different texts share id 5, and two near copies have no id.
    rng = random.Random(12)
    a, b, c, alone = (" ".join(make_words(rng, 200, 5000)) for _ in range(4))
    rows = [(1, a), (5, a + " end"), (5, alone), (7, b), (None, b + " end"), (None, c), (None, c + " end")]
    df = docs(spark, [(i, t, "en", "s") for i, t in rows])
    kept = [r.text for r in similarity_join.without_near_duplicates(df).collect()]
    assert len(kept) == 4 and {a, alone, b} <= set(kept) and (c in kept) != (c + " end" in kept)
    got = similarity_join.near_duplicates(df).collect()
    assert sorted(r.n_links for r in got) == [0, 1, 1, 1, 1, 1, 1]
    assert sorted(r.class_id for r in got if r.doc_id is not None) == [1, 1, 5, 7]
    assert sum(r.class_id == 7 for r in got) == 2


@pytest.mark.parametrize("length", [1, 300])
def test_components_of_a_long_chain(spark, length):
    links = spark.range(length).selectExpr("id AS a", "id + 1 AS b")
    got = components(links, "a", "b").collect()
    assert len(got) == length + 1 and {r.component for r in got} == {0}


def test_one_of_repeated_rows_is_kept(spark):
    rows = [(2, "a b", "en", "s"), (1, "a  b", "en", "s"), (1, "a\nb", "en", "s"), (3, "c", "en", "s"), (3, "c", "en", "s"), (None, "d", "en", "s"), (None, "d", "en", "s")]
    found = exact_dedup.marked(exact_dedup.find_duplicates(docs(spark, rows)))
    assert sorted((r.text_sha256, r.doc_id or 0) for r in found.collect() if r.kept) == sorted(
        (hashlib.sha256(t.encode()).hexdigest(), i) for i, t in ((1, "a b"), (3, "c"), (0, "d")))


def test_ids_may_be_text(spark):
    rows = spark.createDataFrame([("b", "same"), ("a", "same"), (None, "same"), (None, "other")], "doc_id string, text string")
    assert {tuple(r) for r in exact_dedup.without_duplicates(rows).collect()} == {(None, "other"), ("a", "same")}


def test_filter_of_keys_loses_no_row(spark):
    rows = spark.range(50_000).selectExpr("cast(id as string) AS key", "id AS number")
    keys = rows.where("number % 100 = 0").select("key")
    found = maybe_among(rows, "key", keys, 500)
    assert found.columns == rows.columns
    assert found.join(keys, "key", "left_semi").count() == 500
    assert found.count() < 10_000
    assert maybe_among(rows, "key", keys.limit(0), 0).count() == 0
