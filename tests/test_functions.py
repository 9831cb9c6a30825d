import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.functions import clean_code, clean_text, name_key, parse_date, parse_rate


def test_clean_text_trims_spaces_only(spark):
    rows = [("   ",), ("\tx",), (" eur ",), ("a ",), (None,), ("",), (" in side ",)]
    df = spark.createDataFrame(rows, "v string")
    out = [r[0] for r in df.select(clean_text("v")).collect()]
    assert out == [None, "\tx", "eur", "a ", None, None, "in side"]
    codes = [r[0] for r in df.select(clean_code("v")).collect()]
    assert codes[2] == "EUR" and codes[1] == "\tX" and codes[0] is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=" \tabAB ", max_size=6), min_size=1, max_size=5))
def test_cleaning_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(clean_code("v").alias("v"))
    twice = once.select(clean_code("v").alias("v"))
    assert once.collect() == twice.collect()


def test_parse_date_strict(spark):
    ok = spark.createDataFrame([("01/01/2023",), (None,), (" 31/12/2025 ",)], "d string")
    assert [r[0] for r in ok.select(parse_date("d")).collect()] == [
        dt.date(2023, 1, 1), None, dt.date(2025, 12, 31)
    ]
    bad = spark.createDataFrame([("31/02/2024",)], "d string")
    with pytest.raises(Exception, match="unparseable"):
        bad.select(parse_date("d")).collect()


def test_parse_rate_lenient(spark):
    cells = ["0.123456785", "1,5", "n/a", "", None, "2", "-0.5", "1.", "NaN"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    out = [r[0] for r in df.select(parse_rate("c")).collect()]
    assert out == [Decimal("0.12345679"), None, None, None, None, Decimal("2.00000000"),
                   Decimal("-0.50000000"), None, None]


def test_name_key_folds_spacing_and_case(spark):
    names = [("  Acme  Ltd\t",), ("acme ltd",), ("   ",), (None,)]
    df = spark.createDataFrame(names, "n string")
    assert [r[0] for r in df.select(name_key("n")).collect()] == ["acme ltd", "acme ltd", None, None]


def test_name_key_applies_full_case_folds(spark):
    # Made-up names that differ only by case folds lower() alone misses.
    df = spark.createDataFrame([("Straße GmbH",), ("STRASSE gmbh",), ("ﬁne ΟΔΟΣ",), ("FINE οδος",)], "n string")
    keys = [r[0] for r in df.select(name_key("n")).collect()]
    assert keys[0] == keys[1] == "strasse gmbh"
    assert keys[2] == keys[3]
