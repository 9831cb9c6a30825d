"""The manifest of a data set against hashing by hand, and proofs that notice changes."""

import hashlib
from collections import Counter

import pytest
from corpus import ODD, docs
from pyspark.sql import functions as F

from ledgerlake.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The top of ``nodes`` and, for each, its (before, after) siblings."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for path, i in zip(paths, at):
            path.append(("", level[i + 1] if i + 1 < len(level) else "") if i % 2 == 0 else (level[i - 1], ""))
        level = [h(*level[i:i + 2]) for i in range(0, len(level), 2)]
        at = [i // 2 for i in at]
    return level[0], paths


def expected(rows):
    groups = {}
    for i, text, lang, source in rows:
        values = (i, source, lang, None if text is None else len(text), text)
        leaf = h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])
        groups.setdefault(lang, []).append((i is not None, i or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: climb([x[2] for x in sorted(groups[g])]) for g in names}
    root, upper = climb([tops[g][0] for g in names])
    out = Counter()
    for g, above in zip(names, upper):
        for (has_id, i, leaf), path in zip(sorted(groups[g]), tops[g][1]):
            out[i if has_id else None, leaf, tops[g][0], root, h(*[s for step in path + above for s in step])] += 1
    return out


@pytest.mark.parametrize("sizes", [(1,), (2, 1), (200, 64, 65), (5000, 3)])
def test_equals_hashing_by_hand(spark, sizes):
    rows = [(n * 7919 % 100_003, f"text {n}", f"l{g}", "s") for g, size in enumerate(sizes) for n in range(size)]
    rows += ODD if len(sizes) == 3 else []
    found = manifest.verified_rows(docs(spark, rows), F.col("n_chars")).collect()
    assert Counter(tuple(r)[:5] for r in found) == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    rows = [(i, f"text {i}", "en" if i % 3 else None, "s") for i in range(150)] + ODD
    changed = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    found = manifest.verified_rows(docs(spark, rows), F.col("n_chars") + changed.cast("int"))
    assert all(r.verified == (r.doc_id is None or r.doc_id % 5 != 0) for r in found.collect())


def test_no_rows(spark):
    assert manifest.verified_rows(docs(spark, []), F.col("n_chars")).count() == 0
