"""Column expressions over hand-written JSON values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crmforge.functions import casts, clock, jsonx


def one_row(spark, text):
    return spark.createDataFrame([(text,)], "r string").select(jsonx.parse_variant("r").alias("v"))


@pytest.mark.parametrize("doc,expected", [
    ('{"a": "x", "b": "y", "c": "z"}', "x"),
    ('{"a": "", "b": 0, "c": "z"}', "z"),
    ('{"a": "", "b": 0, "c": ""}', ""),
    ('{"a": false, "c": 0}', "0"),
    ('{"a": [], "b": {}, "c": false}', "false"),
    ('{"a": "0"}', "0"),
    ('{"a": 0.0, "b": "1"}', "1"),
    ('{"a": null}', None),
    ('{}', None),
    ('{"b": 17}', "17"),
])
def test_first_truthy(spark, doc, expected):
    df = one_row(spark, doc)
    got = df.select(jsonx.first_truthy(jsonx.field("v", "a"), jsonx.field("v", "b"),
                                       jsonx.field("v", "c"))).first()[0]
    assert got == expected


def test_text_and_nested(spark):
    doc = ('{"s": " A é ", "n": 12345678.9, "b": true, "o": {"id": 5}, "u": "x", "nul": null,'
           ' "arr": [1, "a", null], "dup": 1, "dup": 2}')
    row = one_row(spark, doc).select(
        jsonx.as_text(jsonx.field("v", "s")), jsonx.as_text(jsonx.field("v", "n")),
        jsonx.as_text(jsonx.field("v", "b")), jsonx.as_text(jsonx.nested("v", "o")),
        jsonx.as_text(jsonx.nested("v", "u")), jsonx.as_text(jsonx.field("v", "nul")),
        jsonx.as_text(jsonx.field("v", "missing")), jsonx.text_array(jsonx.field("v", "arr")),
        jsonx.text_array(jsonx.field("v", "u")), jsonx.as_text(jsonx.field("v", "dup")),
        jsonx.n_fields("v")).first()
    assert row[0] == " A é "
    assert Decimal(row[1]) == Decimal("12345678.9")
    assert row[2] == "true" and row[3] == "5" and row[4] is None and row[5] is None and row[6] is None
    assert row[7] == ["1", "a", None] and row[8] == []
    assert row[9] == "2"
    assert row[10] == 8


@pytest.mark.parametrize("text,value,valid", [
    ("true", True, True), (" T ", True, True), ("ye", True, True), ("on", True, True),
    ("1", True, True), ("of", False, True), ("off", False, True), ("fals", False, True),
    ("NO", False, True), ("o", None, False), ("junk", None, False), ("", None, False),
    (None, None, True),
])
def test_cast_boolean(spark, text, value, valid):
    df = spark.createDataFrame([(text,)], "t string")
    v, ok = casts.cast_boolean(F.col("t"))
    assert tuple(df.select(v, ok).first()) == (value, valid)


@pytest.mark.parametrize("text,value,valid", [
    ("3", 3, True), (" -12 ", -12, True), ("+4", 4, True), ("", None, False), ("1.5", None, False),
    ("1e3", None, False), ("2147483648", None, False), ("-2147483648", -2147483648, True),
])
def test_cast_int(spark, text, value, valid):
    df = spark.createDataFrame([(text,)], "t string")
    v, ok = casts.cast_int(F.col("t"))
    assert tuple(df.select(v, ok).first()) == (value, valid)


@pytest.mark.parametrize("text,value,valid", [
    ("2024-05-02T10:00:00-03:00", dt.datetime(2024, 5, 2, 13, 0), True),
    ("2024-05-02T10:00:00.123456Z", dt.datetime(2024, 5, 2, 10, 0, 0, 123456), True),
    ("2024-05-02T10:00:00.5+00:00", dt.datetime(2024, 5, 2, 10, 0, 0, 500000), True),
    ("2024-05-02", None, False), ("2024-05-02T10:00:00", None, False), ("", None, False),
    ("2024-02-30T10:00:00Z", None, False),
])
def test_cast_timestamp(spark, text, value, valid):
    df = spark.createDataFrame([(text,)], "t string")
    v, ok = casts.cast_timestamp(F.col("t"))
    assert tuple(df.select(v, ok).first()) == (value, valid)


@pytest.mark.parametrize("text,value,valid", [
    ("12345678.9", Decimal("12345678.900000"), True), ("0", Decimal("0"), True),
    (" 1e3 ", Decimal("1000"), True), ("0.0000005", Decimal("0.000001"), True),
    ("-0.0000005", Decimal("-0.000001"), True), ("R$ 12.00", None, False),
    ("1.234,50", None, False), ("NaN", None, False), ("", None, False), ("1,5", None, False),
])
def test_cast_decimal(spark, text, value, valid):
    df = spark.createDataFrame([(text,)], "t string")
    v, ok = casts.cast_decimal(F.col("t"))
    got = df.select(v, ok).first()
    assert got[1] == valid and (got[0] == value if value is not None else got[0] is None)


def test_bounds_drop_fractions(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 1, 12, 0, 0, 900000),)], "t timestamp")
    row = df.select(clock.bound_text(clock.won_cutoff(F.col("t"))),
                    clock.bound_text(clock.changed_since(F.col("t")))).first()
    assert tuple(row) == ("2023-06-01T12:00:00Z", "2024-06-01T11:00:00Z")
