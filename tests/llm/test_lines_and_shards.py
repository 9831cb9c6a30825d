import random
from collections import Counter, defaultdict

from corpus import ODD, docs, make_words

from ledgerlake.llm import line_dedup, sharding

WHITE = b" \t\n\x0b\f\r"


def _key(line):
    return line.encode().strip(WHITE).lower()


def _rows(rng):
    common = [" ".join(make_words(rng, 5)) for _ in range(6)] + ["ÄB c"]
    rows = []
    for i in range(120):
        lines = [rng.choice(common) if rng.random() < 0.3 else " ".join(make_words(rng, 4)) for _ in range(rng.randrange(1, 9))]
        rows.append((i, "\n".join(x.upper() + " " if rng.random() < 0.2 else x for x in lines), "en", "s"))
    return rows + ODD


def test_shared_lines_match_plain_counts(spark):
    rows = _rows(random.Random(1))
    held = Counter(k for _, t, *_ in rows for k in {_key(x) for x in (t or "").split("\n")})
    df = docs(spark, rows, extra=True)
    for bits in (1 << 22, 1 << 19):  # a filter that is far too small only lets more through
        got = line_dedup.drop_repeated_lines(df, filter_bits=bits).collect()
        assert len(got) == len(rows)
        for r in got:
            lines = (r.doc.text or "").split("\n")
            kept = [x for x in lines if not _key(x) or held[_key(x)] < 10]
            assert (r.kept_text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_repeated_lines(df.limit(0)).count() == 0


def test_first_occurrence_can_stay(spark):
    df = docs(spark, [(i, f"own {i}\nshared\nshared", "en", "s") for i in range(12)])
    got = {r.doc.doc_id: r.kept_text for r in line_dedup.drop_repeated_lines(df, keep_first=True).collect()}
    assert got == {i: f"own {i}" + "\nshared" * (i == 0) for i in range(12)}


def test_shards_have_equal_bytes_and_keep_equal_texts_together(spark):
    rng = random.Random(2)
    texts = [" ".join(make_words(rng, rng.randrange(1, 60))) for _ in range(1500)]
    rows = [(i, rng.choice(texts), "en", "s") for i in range(3000)] + ODD
    got = sharding.shard(docs(spark, rows, extra=True)).collect()
    size, slots, where = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        assert r.size == len((r.doc.text or "").encode()) + 1
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        where[r.doc.text or ""].add(r.shard)
    assert len(got) == len(rows) and set(size) == set(range(8)) and max(size.values()) < 1.03 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in where.values())


def test_a_group_larger_than_a_shard_is_spread(spark):
    rows = [(i, "same text " * 5 if i % 2 else f"text {i} " * 6, "en", "s") for i in range(4000)]
    size = Counter()
    for r in sharding.shard(docs(spark, rows)).collect():
        size[r.shard] += r.size
    assert max(size.values()) < 1.2 * min(size.values())
    assert sharding.shard(docs(spark, rows[:1]).limit(0)).count() == 0
