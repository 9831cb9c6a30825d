"""Format-preserving pseudonyms for personal data in texts.

Values are found by their form and validated: card numbers by their check
digit, bank accounts by their remainder, network addresses and
dates by their ranges.  A keyed Feistel network then permutes each value within
its own format, so a card number becomes another one with a right check digit
and a date another real date.  The same value becomes the same pseudonym in
every document, and whoever holds the key can reverse it.  Groups of digits right beside
a number can read as part of another one; there, reversing may pick other groups.

Defined results: a null text stays null; texts without such values, empty ones
included, come back unchanged.  Rows are handled one by one, so repeated rows
get equal results.
"""

from __future__ import annotations

import datetime
import re
import secrets
from collections.abc import Callable
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import documents, in_small_batches, packed

ROUNDS = 8
EPOCH, DAYS = datetime.date(1900, 1, 1), 73_049  # to 2099-12-31


class Permutation:
    """A keyed permutation of 0 .. size - 1 for any size and kind of value."""

    def __init__(self, key: bytes):
        self.key = key

    def _step(self, kind: str, n: int, value: int, rounds) -> int:
        half = max(1, ((n - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        left, right = value >> half, value & mask
        forward = rounds[0] == 0
        for r in rounds:
            part = right if forward else left
            digest = blake2b(part.to_bytes(half // 8 + 1, "big") + bytes([r]) + n.to_bytes(40, "big") + kind.encode(), key=self.key, digest_size=32).digest()
            mix = int.from_bytes(digest, "big") & mask
            left, right = (right, left ^ mix) if forward else (right ^ mix, left)
        return left << half | right

    def apply(self, kind: str, size: int, value: int, back: bool = False) -> int:
        """The value's place in the permutation; steps that leave the range go on until one is back in it."""
        rounds = range(ROUNDS)[::-1] if back else range(ROUNDS)
        while True:
            value = self._step(kind, size, value, rounds)
            if value < size:
                return value


def _luhn(digits: str) -> int:
    """The check digit that completes ``digits``."""
    total = sum(sum(divmod(2 * int(d), 10)) if k % 2 == 0 else int(d) for k, d in enumerate(reversed(digits)))
    return -total % 10


def _refill(form: str, digits: str) -> str:
    """``form`` with its digits replaced in turn."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in form)


def _number(kind: str, p: Callable, digits: str) -> str:
    return str(p(kind, 10 ** len(digits), int(digits))).zfill(len(digits))


def _card(m: str, p: Callable) -> str | None:
    d = re.sub(r"\D", "", m)
    if _luhn(d[:-1]) != int(d[-1]):
        return None
    body = _number("card", p, d[:-1])
    return _refill(m, body + str(_luhn(body)))


def _phone(m: str, p: Callable) -> str | None:
    d = re.sub(r"\D", "", m)
    if not 10 <= len(d) <= 15:
        return None
    return _refill(m, d[:-9] + _number("phone", p, d[-9:]))


def _social(m: str, p: Callable) -> str:
    return _refill(m, _number("social", p, re.sub(r"\D", "", m)))


def _address(m: str, p: Callable) -> str | None:
    parts = [int(x) for x in m.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, p("address", 2**32, int.from_bytes(bytes(parts), "big")).to_bytes(4, "big")))


def _date(m: str, p: Callable) -> str | None:
    """Year first, or day first, or else month first.

    Days after the 12th stay after the 12th, so that the new date is read in the same order.
    """
    d = re.split(r"\D", m)
    for year, month, day in [(0, 1, 2)] if len(d[0]) == 4 else [(2, 1, 0), (2, 0, 1)]:
        try:
            new = datetime.date(int(d[year]), int(d[month]), int(d[day]))
        except ValueError:
            continue
        if not 0 <= (new - EPOCH).days < DAYS:
            return None
        late = new.day > 12
        while True:
            new = EPOCH + datetime.timedelta(p("date", DAYS, (new - EPOCH).days))
            if (new.day > 12) == late:
                break
        d[year], d[month], d[day] = new.isoformat().split("-")
        return _refill(m, "".join(d))
    return None


def _account(m: str, p: Callable) -> str | None:
    country, body = m[:2], m[4:].replace(" ", "")
    rest = lambda b: int("".join(str(int(c, 36)) for c in b + country + "00")) % 97
    if 98 - rest(body) != int(m[2:4]):
        return None
    digits = _number("account", p, "".join(c for c in body if c.isdigit()))
    new = _refill(m[4:], digits)
    return f"{country}{98 - rest(new.replace(' ', '')):02d}{new}"


def _hex(m: str, p: Callable) -> str:
    new = f"{p('secret', 16 ** len(m), int(m, 16)):0{len(m)}x}"
    return new.upper() if m.isupper() else new


def _mail(m: str, p: Callable) -> str:
    """Letters stay letters and digits digits in the part before the @."""
    name, host = m.split("@")
    sizes = [26 if "a" <= c.lower() <= "z" else 10 if c.isdigit() else 1 for c in name]
    value, size = 0, 1
    for c, n in zip(name.lower(), sizes):
        value, size = value * n + (ord(c) - 97 if n == 26 else int(c) if n == 10 else 0), size * n
    value, out = p("mail", size, value), []
    for c, n in zip(reversed(name), reversed(sizes)):
        value, k = divmod(value, n)
        out.append(chr(97 + k) if n == 26 else str(k) if n == 10 else c)
    return "".join(reversed(out)) + "@" + host


KEY_CONF = "spark.ledgerlake.pseudonymKey"

#: Characters of an account number, spaces not counted, by its country code.
ACCOUNT_SIZES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account_form() -> str:
    """Groups of four and a rest, as many as the country has; other countries' accounts take all groups that follow."""
    forms = [f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[0-9A-Z]{{4}}){{{size // 4 - 1}}}" + (f" ?[0-9A-Z]{{{size % 4}}}" if size % 4 else "")
             for size, codes in ACCOUNT_SIZES.items()]
    forms = [f"(?i:{'|'.join(forms)})"]
    known = "|".join(ACCOUNT_SIZES.values()).replace(" ", "|")
    forms.append(f"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?: ?[0-9A-Z]{{4}}){{2,7}}(?: ?[0-9A-Z]{{1,3}})?")
    return f"(?<![0-9A-Za-z])(?:{'|'.join(forms)})(?![0-9A-Za-z])"


#: (kind, form, permutation within the form or None if the value is not valid), the first form that fits and holds counts.
KINDS = (
    ("secret", r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])", _hex),
    ("account", _account_form(), _account),
    ("address", r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])", _address),
    ("date", r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[/.][0-9]{2}[/.][0-9]{4})(?![0-9])", _date),
    ("social", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _social),
    ("card", r"(?<![0-9+])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])", _card),
    ("phone", r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ ]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])|\+[0-9]{10,15}(?![0-9])|\+[0-9]{1,3}(?:[ .-][0-9]{2,8}){2,5}(?![0-9])", _phone),
    ("mail", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _mail),
)
FORMS = re.compile("|".join(f"(?:{form})" for _, form, _ in KINDS))
EACH = [(kind, re.compile(form), change) for kind, form, change in KINDS]
#: What a form that does not hold is left behind by: its first group, as a value may begin with the next.
GROUP = re.compile(r"[^0-9A-Za-z]*[0-9A-Za-z]+|.")
#: Every form holds one of these, so other lines are passed over.
HINT = re.compile(r"[0-9@]")


def pseudonymise(text: str, permutation: Permutation, back: bool = False) -> tuple[str, list[str]]:
    """The text with its values replaced (restored if ``back``), and their kinds in order of place."""
    found: list[str] = []

    def p(kind: str, size: int, value: int) -> int:
        return permutation.apply(kind, size, value, back)

    def change(m: re.Match) -> str | None:
        for kind, form, permuted in EACH:
            if form.fullmatch(m.string, m.start(), m.end()) and (new := permuted(m.group(), p)) is not None:
                found.append(kind)
                return new
        return None

    def changed(line: str) -> str:
        out, done, at = [], 0, 0
        while m := FORMS.search(line, at):
            new = change(m)
            if new is None:
                at = GROUP.match(line, m.start()).end()
            else:
                out += [line[done:m.start()], new]
                done = at = m.end()
        return "".join(out) + line[done:]

    if HINT.search(text):
        text = "\n".join(changed(line) if HINT.search(line) else line for line in text.split("\n"))
    return text, found


def replace_private(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Each document (struct doc) with new_text and kinds, one entry for each value that was replaced."""

    @F.pandas_udf("new_text string, kinds array<string>")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        permutation = Permutation(key)
        rows = [(None, []) if t is None else pseudonymise(t, permutation) for t in texts]
        return pd.DataFrame(rows, columns=["new_text", "kinds"])

    return in_small_batches(docs).select(packed(docs), replaced(F.col(text_col)).alias("found")).select("doc", "found.*")


def session_key(spark) -> bytes:
    """The secret key that the session names in KEY_CONF; a new random one if it names none, which links values within one run only."""
    named = spark.conf.get(KEY_CONF, None)
    return named.encode() if named else secrets.token_bytes(32)


def private_values_replaced(spark, sf_dir: str) -> DataFrame:
    """Every document's text with pseudonyms for personal data, and how many values were replaced."""
    found = replace_private(documents(spark, sf_dir, "doc_id", "text"), session_key(spark))
    return found.select(F.col("doc.doc_id").alias("doc_id"), F.col("new_text").alias("text"), F.size("kinds").cast("long").alias("n_replaced"), "kinds")
