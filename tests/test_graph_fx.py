from collections import defaultdict, deque
from decimal import Decimal

import pytest

from ledgerlake.operators.fx import triangulate
from ledgerlake.operators.graph import connected_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = defaultdict(list)
    for i, v in edges:
        find(i)
        by_value[v].append(i)
    for ids in by_value.values():
        for a, b in zip(ids, ids[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for i in parent:
        groups[find(i)].append(i)
    return {i: min(g) for g in groups.values() for i in g}


def test_components_match_union_find(spark):
    # Made-up id/name links, including a chain 1-2-3-4 and a lone id.
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (10, "x"), (11, "x"), (20, "solo")]
    df = spark.createDataFrame(edges, "id bigint, v string")
    got = {r.id: r.group_id for r in connected_components(df, "id", "v").collect()}
    assert got == _union_find(edges)


def _bfs(edges, target="USD"):
    """Brute force: every simple path to target, shortest then smallest intermediates."""
    out = {}
    nodes = {s for s, _, _ in edges} | {d for _, d, _ in edges}
    adj = defaultdict(dict)
    for s, d, r in edges:
        adj[s][d] = r
    for c in nodes - {target}:
        best = None
        q = deque([(c, [c], 1.0)])
        while q:
            node, path, prod = q.popleft()
            for nxt, r in adj[node].items():
                if nxt in path:
                    continue
                if nxt == target:
                    cand = (len(path), path[1:], prod * r)
                    if best is None or cand[:2] < best[:2]:
                        best = cand
                else:
                    q.append((nxt, path + [nxt], prod * r))
        if best:
            out[c] = best
    return out


def test_triangulation_matches_brute_force(spark):
    rates = [("SEK", "EUR", "0.09"), ("EUR", "USD", "1.1"), ("NOK", "SEK", "1.01"), ("NOK", "DKK", "0.7"),
             ("DKK", "EUR", "0.13"), ("GBP", "USD", "1.3"), ("CHF", "GBP", "0.9"), ("CHF", "EUR", "1.05"),
             ("XXX", "YYY", "2")]
    rows = [(s, d, "2024-01-31", Decimal(r)) for s, d, r in rates]
    df = spark.createDataFrame(rows, "original_currency string, target_currency string, rate_date string, avg_rate decimal(18,8)")
    df = df.withColumn("rate_date", df.rate_date.cast("date"))
    got = {r.currency: (r.hops, r.via, r.usd_rate) for r in triangulate(df).collect()}
    expected = _bfs([(s, d, float(r)) for s, d, r in rates])
    assert set(got) == set(expected)
    for c, (hops, via, prod) in expected.items():
        assert got[c][0] == hops and got[c][1] == ">".join(via)
        assert got[c][2] == pytest.approx(prod)
