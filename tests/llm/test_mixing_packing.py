import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from corpus import ODD, docs, make_words

from ledgerlake.llm import mixing, packing
from ledgerlake.llm.words import word_count


def _sources(rng):
    rows = []
    for source, n in (("a", 60), ("b", 10), ("c", 80), ("d", 2), (None, 5)):
        rows += [(len(rows) + k, " ".join(make_words(rng, rng.randrange(1, 300))), "en", source) for k in range(n)]
    return rows


def _expected_targets(size):
    """Targets by sharing again and again what capped sources leave."""
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    target, open_, left = {}, set(order), float(sum(size.values()))
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > 3 * size[s]}
        if not full:
            return target | {s: unit * weight[s] for s in open_}
        for s in full:
            target[s] = 3.0 * size[s]
            left -= target[s]
        open_ -= full
    return target


def test_mix_reaches_its_targets(spark):
    df = docs(spark, _sources(random.Random(2)), extra=True)
    got = mixing.mix(df.withColumn("n", word_count(df.text)), "n", block_words=256).collect()
    size, taken, per_doc = defaultdict(int), defaultdict(int), defaultdict(int)
    for d in df.collect():
        size[d.source] += len(d.text.split())
    want = _expected_targets(size)
    for r in got:
        taken[r.doc.source] += r.taken
        per_doc[r.doc.doc_id] += r.taken
        assert r.target == pytest.approx(want[r.doc.source]) and r.source_size == size[r.doc.source]
        assert per_doc[r.doc.doc_id] <= 3 * r.size and (r.slot is None) == (r.copy is None)
    assert len(per_doc) == df.count()
    for s in size:
        assert abs(taken[s] - want[s]) <= 1


def test_every_row_has_its_words_in_the_mix_counted_once(spark, tmp_path):
    # Made-up repeats: rows without words share an id or have none.
    rows = _sources(random.Random(4)) + ODD + [(7000, "", "en", "a")] * 3 + [(None, None, "en", "b"), (None, " ", "en", "b")] + [(7001, "twice here", "en", "a")] * 2
    df = docs(spark, rows)
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.source_mix(spark, str(tmp_path)).collect()
    assert sorted(str((r.doc_id, r.source, r.size)) for r in got) == sorted(str((i, s, len((t or "").split()))) for i, t, _, s in rows)
    per_copy, in_all = defaultdict(int), defaultdict(int)
    for r in mixing.mix(df.withColumn("n", word_count(df.text)), "n").collect():
        per_copy[r.doc.source] += r.taken
    for r in got:
        in_all[r.source] += r.taken
    assert per_copy == in_all


def test_any_stretch_of_the_mix_holds_the_target_shares(spark):
    targets = spark.createDataFrame([("=a", 100_000.0), ("=b", 300_000.0)], "source_key string, target double")
    slots = sorted((r.slot, r.source_key, r.block) for r in mixing.schedule(targets, 1000).collect())
    assert [b for _, k, b in slots if k == "=a"] == list(range(100))
    for i in range(0, 380, 20):
        assert 3 <= sum(k == "=a" for _, k, _ in slots[i:i + 20]) <= 7


def test_mixed_documents_keep_columns_and_odd_rows_do_no_harm(spark):
    df = docs(spark, _sources(random.Random(3)) + ODD, extra=True)
    out = mixing.mixed_documents(df)
    assert out.columns == df.columns
    again = sorted(map(str, mixing.mixed_documents(df.repartition(3)).collect()))
    assert sorted(map(str, out.collect())) == again
    assert mixing.mixed_documents(df.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _check_pieces(pieces, texts, tokenizer, length=2048):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert len(p.ids) == 4 * p.length
    for doc_id, text in texts.items():
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        mine = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in mine), np.uint32).tolist() == want
        assert [p.start for p in mine] == np.cumsum([0, *[p.length for p in mine]])[:-1].tolist()
        assert {p.doc_tokens for p in mine} == {len(want)}
    for ps in by_sequence.values():
        ps.sort(key=lambda p: p.offset)
        assert [p.offset for p in ps] == np.cumsum([0, *[p.length for p in ps]])[:-1].tolist()
        assert sum(p.length for p in ps) <= length
    return sum(p.length for p in pieces) / (length * len(by_sequence))


def test_packing_round_trip(spark, tokenizer):
    odd = ["", None, "ΟΔΟΣ Straße É é İstanbul", "a.b, c... don't 12,5 x y\x1cz", "<|endoftext|> q", "word " * 9000, "\n\t", "日本語。テキスト", "UPPER. Lower, mIxEd.", "ab### Cd%%% e!! f...... g.) h_ don't. it's, a-b"]
    rng = random.Random(4)
    rows = [(i, t, "en", "s") for i, t in enumerate(odd)]
    rows += [(100 + i, " ".join(make_words(rng, rng.randrange(1, 900))) + ".", "en", "s") for i in range(200)]
    df = docs(spark, rows).coalesce(1)
    filled = _check_pieces(packing.pack(df).collect(), {r[0]: r[1] for r in rows}, tokenizer)
    assert filled > 0.97
    assert packing.pack(df.limit(0)).count() == 0


def test_cuts_are_optimal():
    rng = random.Random(6)
    for _ in range(50):
        ends = np.array(sorted(rng.sample(range(1, 60), 20)) + [60])
        costs = np.array([rng.randrange(5) for _ in ends])
        length = max(15, int(np.diff(np.r_[0, ends]).max()))
        price = dict(zip(ends.tolist(), costs.tolist()))

        def cost(plan):
            return sum(length - (b - a) + price[b] for a, b in zip([0, *plan], plan))

        best = {0: 0}
        for e in ends.tolist():
            best[e] = min(best[s] + length - (e - s) + price[e] for s in best if e - s <= length)
        plan = packing.cuts(ends, costs, length)
        assert cost(plan) == best[60] and all(b - a <= length for a, b in zip([0, *plan], plan))


def test_word_by_word_encoding_equals_the_tokenizer(monkeypatch):
    from tokenizers import Tokenizer

    definition = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")
    plain, encoder = Tokenizer.from_str(definition), packing.Encoder(definition)
    monkeypatch.setattr(packing, "REMEMBERED", 500)
    texts = [f"a{chr(c)}b {chr(c)}{chr(c)}1 {chr(c)}" for c in range(1, 0x600)]
    texts += ["", "\n\n", "  a  ", "Don't STOP's 12345 ½ <|endoftext|>x Straße a\tb été 漢字 🙂", "same words", "same words"]
    for k in range(0, len(texts), 50):
        part = texts[k:k + 50]
        assert [ids.tolist() for ids in encoder.encode(part)] == [plain.encode(t, add_special_tokens=False).ids for t in part]
        assert [ids.tolist() for ids in encoder.encode(part)] == [plain.encode(t, add_special_tokens=False).ids for t in part]
