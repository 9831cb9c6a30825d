"""Alignment of two tokenizers against a plain computation with the published libraries."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from corpus import ODD, docs
from tokenizers import Tokenizer

from ledgerlake.llm import token_alignment
from ledgerlake.llm.words import byte_of_symbol


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def spelled(libraries, text):
    """(id, end) of the tokens of both sides, each byte range by byte range."""
    a, b = libraries
    symbols = byte_of_symbol()
    sides = []
    tokens_a = [(i, bytes(symbols[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    tokens_b = [(i, bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    for tokens in (tokens_a, tokens_b):
        if not text or b"".join(t for _, t in tokens) != (" " + text).encode():
            return [], []
        end, out = 0, []
        for i, t in tokens:
            out.append((i, end, end + len(t)))
            end += len(t)
        sides.append(out)
    return sides


def expected(libraries, text):
    a, b = spelled(libraries, text or "")
    links = Counter()
    for i, s, e in a:
        for j, u, v in b:
            if s < v and u < e:
                links[i, j] += 1
    groups, left_a, left_b = [], [], []
    for end in sorted({t[2] for t in a} & {t[2] for t in b}):
        left_a, left_b = [i for i, _, e in a if e <= end], [j for j, _, e in b if e <= end]
        done_a, done_b = sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups)
        groups.append((left_a[done_a:], left_b[done_b:]))
    written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
    return len(a), len(b), len(groups), written, dict(links)


# Texts that the two sides cut differently: accents, symbols, strings of special tokens, runs of white space.
TEXTS = ["Plain words here.", "naïve café 你好 \U0001f600!", "<|endoftext|> and </s><s>", "a  b   c\n\n d \t e ", " starts blank", "▁ is kept by one side only",
         "it's 12345 years; x_y=z", " ﬁ", "word\nword\nword", "the the the"]


def texts_of(rng):
    words = [w for t in TEXTS if "▁" not in t for w in t.split(" ")]
    return [" ".join(rng.choices(words, k=rng.randrange(1, 120))) for _ in range(25)]


@pytest.mark.parametrize("range_chars", [30, 100_000])
def test_groups_and_links_equal_brute_force(spark, libraries, range_chars):
    rng = random.Random(range_chars)
    rows = [(i, t, "en", "s") for i, t in enumerate(TEXTS + texts_of(rng))] + ODD
    found = token_alignment.aligned(docs(spark, rows, extra=True), range_chars=range_chars)
    got = Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.groups, frozenset((x.a, x.b, x.times) for x in r.links)) for r in found.collect())
    want = Counter()
    for i, t, _, _ in rows:
        n_a, n_b, n_groups, written, links = expected(libraries, t)
        want[i, n_a, n_b, n_groups, written, frozenset((a, b, n) for (a, b), n in links.items())] += 1
    assert got == want


def test_fragments_compose_in_any_order(libraries):
    folder = os.environ["TOKENIZER_DIR"]
    t = token_alignment.Tokenizers(open(f"{folder}/byte_bpe_50k.json", encoding="utf-8").read(), open(f"{folder}/piece_bpe_32k.model", "rb").read())
    import numpy as np

    text = texts_of(random.Random(5))[0] + " 你好 café"
    tokens = np.array([(side, i, e) for side, x in enumerate(spelled(libraries, text)) for i, _, e in x], token_alignment.TOKENS)
    size = int(tokens["end"].max())
    rng = random.Random(9)
    for _ in range(20):
        # Each side is cut at its own tokens nearest to the same bytes, so ranges begin and end unevenly.
        edges = [0, *sorted(rng.sample(range(1, size), 5)), size]
        parts = [token_alignment.fragment(t, tokens[(tokens["end"] > s) & (tokens["end"] <= e)]) for s, e in zip(edges[:-1], edges[1:])]
        while len(parts) > 1:
            k = rng.randrange(len(parts) - 1)
            parts[k:k + 2] = [token_alignment.compose(t, parts[k], parts[k + 1])]
        x = token_alignment.whole(t, parts[0])
        assert (x.n_a[0], x.n_b[0], x.n_groups[0], x.groups[0]) == expected(libraries, text)[:4]


def test_links_are_weighed_over_all_texts(spark, libraries):
    rows = [(i, t, "en", "s") for i, t in enumerate(TEXTS + texts_of(random.Random(3)) + ["the the the"])] + ODD
    found = token_alignment.with_link_counts(token_alignment.aligned(docs(spark, rows)))
    links = [expected(libraries, t)[4] for _, t, _, _ in rows]
    count = Counter(pair for x in links for pair in x)
    best = {}
    for (a, _), n in count.items():
        best[a] = max(n, best.get(a, 0))
    want = Counter((r[0], sum(x.values()), sum(n for (a, b), n in x.items() if count[a, b] == best[a]), sum(n * count[p] for p, n in x.items())) for r, x in zip(rows, links))
    assert Counter((r.doc_id, r.n_links, r.n_best, r.count_sum) for r in found.collect()) == want
    assert token_alignment.with_link_counts(token_alignment.aligned(docs(spark, []))).count() == 0
