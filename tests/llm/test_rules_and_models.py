import random
import re

import pytest
from corpus import ODD, docs, make_words

from ledgerlake.llm import language_id, pseudonyms, quality, toxicity


def _repeated(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    at = {}
    for i in range(len(w) - 2):
        at.setdefault(tuple(w[i:i + 3]), []).append(i)
    return len({p + k for places in at.values() if len(places) > 1 for p in places for k in range(3)})


def test_quality_counts_match_plain_code(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(" ".join(make_words(rng, rng.randrange(0, 12), 6)) for _ in range(rng.randrange(1, 9))) + " $#", "en", "s") for i in range(150)]
    got = {r.doc.text: r for r in quality.judge(docs(spark, rows + ODD, extra=True)).collect()}
    for _, t, *_ in rows + ODD:
        r, t = got[t], t or ""
        lines = [x for x in t.split("\n") if x.strip(" \t\r\x0b\f")]
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), _repeated(t))
        assert r.base_failed == (len(w) < 50 or 2 * r.n_repeat_words > len(w))


def test_quality_keeps_prose_and_rejects_symbols(spark):
    rng = random.Random(5)
    prose = " ".join(w if k % 3 else rng.choice(["the", "of", "and"]) for k, w in enumerate(make_words(rng, 200, 10**6)))
    got = {r.doc.doc_id: r.kept for r in quality.judge(docs(spark, [(1, prose, "en", "s"), (2, prose.replace(" ", "## "), "en", "s"), (3, "", "en", "s")])).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_toxic_sentences_are_learned_from_document_labels(spark):
    # Made-up words stand for insults.
    rng = random.Random(7)

    def text(toxic):
        sentences = [" ".join(rng.choice("abcdefgh") + rng.choice(["la", "mo", "ti"]) for _ in range(8)) for _ in range(rng.randrange(2, 9))]
        if toxic:
            sentences[rng.randrange(len(sentences))] += rng.choice([" vilegrub", " vilegrunt", " zorkface"])
        return ". ".join(sentences)

    labels = [i % 4 == 0 for i in range(800)]
    texts = [text(y) for y in labels]
    df = docs(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])
    known = spark.createDataFrame([(i, int(y)) for i, y in enumerate(labels) if i < 600], "doc_id long, toxic int")
    weights = toxicity.train(df, known)
    got = toxicity.score_documents(docs(spark, [(i, t, "en", "s") for i, t in enumerate(texts) if i >= 600] + ODD, extra=True), weights).collect()
    held = [r for r in got if r.doc.doc_id is not None and r.doc.doc_id < 9000]
    assert sum((r.score >= 0.5) == labels[r.doc.doc_id] for r in held) >= 0.97 * len(held)
    assert all("vile" in r.worst or "zork" in r.worst for r in held if labels[r.doc.doc_id])
    assert all(0 <= r.score <= 0.5 for r in got if not r.doc.text)
    assert toxicity.train(df.limit(0), known).parts == {}


VALUES = [
    # Invented numbers and addresses.
    ("4111 1111 1111 1111", "card"), ("GB82 WEST 1234 5698 7654 32", "account"), ("2024-02-29", "date"), ("31/12/2023", "date"), ("10.0.0.1", "address"),
    ("+1 (017) 555-7713", "phone"), ("a.b77@x.example.com", "mail"), ("123-45-6789", "social"), ("b44e15e09fd311c3cf3163b66d5a9875b883d8ce", "secret"),
]


@pytest.mark.parametrize("value,kind", VALUES)
def test_pseudonyms_keep_the_format_and_can_be_reversed(value, kind):
    p = pseudonyms.Permutation(b"k")
    text = f"see {value}, or\n{value}."
    new, kinds = pseudonyms.pseudonymise(text, p)
    assert kinds == [kind, kind] and value not in new
    again = new[4:new.index(", or")]
    assert new == f"see {again}, or\n{again}."
    assert pseudonyms.pseudonymise(again, p)[1] == [kind]
    assert pseudonyms.pseudonymise(new, p, back=True)[0] == text
    assert pseudonyms.pseudonymise(text, pseudonyms.Permutation(b"other"))[0] != new


# Made-up accounts with a right remainder, and dates that only month-first order makes real.
@pytest.mark.parametrize("value,kind", [
    ("AT61 1904 3002 3457 3201", "account"), ("BE68 5390 0754 7034", "account"), ("ES9121000418450200051332", "account"),
    ("PL61 1090 1014 0000 0712 1981 2874", "account"), ("SE45 5000 0000 0583 9825 7466", "account"),
    ("DE89 3704 0044 0532 0130 00", "account"), ("NO93 8601 1117 947", "account"), ("12/31/2024", "date"), ("02.28.1999", "date")])
@pytest.mark.parametrize("after", [" BIC: X", " 12 EUR", " OK", " IBAN BE68 5390 0754 7034", " 4111 1111 1111 1111"])
def test_values_are_found_whatever_follows(value, kind, after):
    for key in (b"k", b"l", b"m"):
        p = pseudonyms.Permutation(key)
        new, kinds = pseudonyms.pseudonymise(value + after, p)
        assert kinds == [kind] + ["account"] * ("IBAN" in after) + ["card"] * ("4111" in after)
        assert value not in new and len(new) == len(value + after)
        assert pseudonyms.pseudonymise(new, p, back=True)[0] == value + after


# Made-up values that stand behind digits and codes which could begin one themselves.
@pytest.mark.parametrize("value,kind", [
    ("4111 1111 1111 1111", "card"), ("3782 822463 10005", "card"), ("5500-0000-0000-0004", "card"), ("+44 20 7946 0958", "phone"), ("+49 30 901820 12", "phone"),
    ("BE68 5390 0754 7034", "account"), ("de89 3704 0044 0532 0130 00", "account"), ("2024-12-31", "date"), ("192.168.1.20", "address"), ("a.b@c.example", "mail")])
@pytest.mark.parametrize("before", ["REF2024 ", "PO07 ", "2024 ", "No. 12 ", "AT61 1904 ", "0000 0000 0001 "])
def test_values_are_found_whatever_stands_before(value, kind, before):
    new, kinds = pseudonyms.pseudonymise(before + value, pseudonyms.Permutation(b"k"))
    assert kinds == [kind] and value not in new
    alone = pseudonyms.pseudonymise(value, pseudonyms.Permutation(b"k"))[0]
    assert new == before + alone


def test_the_key_comes_from_the_session(spark):
    assert pseudonyms.session_key(spark) != pseudonyms.session_key(spark)
    spark.conf.set(pseudonyms.KEY_CONF, "made-up key for this test")
    assert pseudonyms.session_key(spark) == b"made-up key for this test"
    spark.conf.unset(pseudonyms.KEY_CONF)


def test_a_date_has_one_pseudonym_in_every_order():
    p = pseudonyms.Permutation(b"k")
    year, month, day = pseudonyms.pseudonymise("2024-12-31", p)[0].split("-")
    assert pseudonyms.pseudonymise("12/31/2024 31/12/2024", p)[0] == f"{month}/{day}/{year} {day}/{month}/{year}"


def test_invalid_values_and_plain_texts_stay(spark):
    plain = ["4111 1111 1111 1112", "300.1.1.1", "2023-02-30", "version 3.11.2, 50,000 words", "GB83 WEST 1234 5698 7654 32"]
    df = docs(spark, [(i, t, "en", "s") for i, t in enumerate(plain)] + ODD, extra=True)
    assert all(r.new_text == r.doc.text and r.kinds == [] for r in pseudonyms.replace_private(df, b"k").collect())


def test_permutation_is_one_to_one():
    p = pseudonyms.Permutation(b"k")
    for n in (1, 2, 10, 1000):
        assert sorted(p.apply("x", n, v) for v in range(n)) == list(range(n))


WORDS = {"en": "the house and a garden with this tree", "de": "das haus und ein garten mit diesem baum", "fr": "la maison et un jardin avec cet arbre", "es": "la casa y un huerto con este roble"}


def test_language_follows_the_evidence(spark):
    rng = random.Random(8)
    say = lambda lang, n: " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))
    rows = [(i, say(lang, 40), lang, f"{lang}.example") for i in range(60) for lang in WORDS]
    rows = [(k, t, "en" if k % 20 == 0 else lang, s) for k, (_, t, lang, s) in enumerate(rows)]  # some declarations are wrong
    df = docs(spark, rows + [(8000, "", "fr", "fr.example"), (8001, None, None, None)] + ODD, extra=True)
    got = {r.doc.doc_id: r for r in language_id.identify_documents(df).collect()}
    assert all(got[k].language == s[:2] and got[k].accepted for k, (_, _, _, s) in enumerate(rows))
    assert got[8000].language == "fr" and got[8001].confidence < 0.9
    assert language_id.in_known_language(df).columns == df.columns
    assert language_id.in_known_language(df.limit(0)).count() == 0


def test_page_languages_use_markup_and_address(spark):
    pages = [(i, f"https://www.site{i % 3}.{lang}/p", f'<html lang="{lang}"><style>x</style><p>{WORDS[lang] * 4}</p></html>') for i, lang in enumerate(list(WORDS) * 20)]
    pages += [(900, None, None), (901, "not an address", "<html></html>"), (902, "http://www.site1.de/", "<html><p></p></html>")]
    got = {r.doc.page_id: r.language for r in language_id.identify_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(got[i] == list(WORDS)[i % 4] for i in range(80)) and got[902] == "de" and len(got) == 83
