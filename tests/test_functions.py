"""Column expressions: parsing, stripping, tokenizing, bands, years and number styles."""

from __future__ import annotations

import contextlib
import io
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ratelens.functions import (
    format_half_even,
    format_half_up,
    parse_double,
    parse_int,
    parse_long,
    strip_low,
    utc_year,
    word_tokens,
)

from ratelens.functions.text import split_pieces


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("v")).first()["v"]


def test_parse_long_is_strict(spark):
    cases = {"42": 42, "+7": 7, "-3": -3, "007": 7, " 4": None, "4.0": None, "": None, "abc": None,
             "99999999999999999999": None, "9223372036854775807": 9223372036854775807}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", parse_long("s").alias("v")).collect()}
    assert got == cases


def test_parse_int_rejects_values_outside_32_bits(spark):
    assert _one(spark, parse_int("s"), "2147483648", "s string") is None
    assert _one(spark, parse_int("s"), "-2147483648", "s string") == -2147483648


def test_parse_double_accepts_finite_decimals_only(spark):
    cases = {"4.5": 4.5, "4.": 4.0, ".5": 0.5, "-1e2": -100.0, "NaN": None, "Infinity": None,
             "1e999": None, "four": None, "": None, "4,5": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", parse_double("s").alias("v")).collect()}
    assert got == cases


def test_strip_low_removes_tabs_and_carriage_returns(spark):
    assert _one(spark, strip_low("s"), "\t 12 x\r", "s string") == "12 x"


def test_word_tokens_keep_attached_punctuation(spark):
    # Made-up review text for the test.
    text = "ĐẸP,(good.) 5* b2 !!! \"Room\"\tok"
    assert _one(spark, word_tokens("s"), text, "s string") == ["đẹp", "good.", "room", "\tok"]


def test_word_tokens_of_null_is_null(spark):
    assert _one(spark, word_tokens("s"), None, "s string") is None


def test_utc_year_ignores_session_time_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    df = spark.createDataFrame([(1577836799,), (1577836800,), (0,), (-1,)], "ts bigint")
    assert [r["y"] for r in df.select(utc_year("ts").alias("y")).collect()] == [2019, 2020, 1970, 1969]


def _python_half_even(x: float) -> str:
    return "%.2f" % x


def _java_half_up(x: float) -> str:
    return str(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_number_styles_match_their_definitions(spark):
    rng = random.Random(7)
    values = [3.775, 3.125, 3.725, 2.675, 1234.5, 0.0, 5.0, 4.005, 1.115]
    values += [rng.randint(1, 10) / 2 * rng.randint(1, 9) / rng.randint(1, 9) for _ in range(300)]
    values += [s / n for n in range(1, 41) for s in range(n, 10 * n + 1) if (s * 1000) % n == 0][:400]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", format_half_up("x").alias("up"), format_half_even("x").alias("even")).collect()
    for r in rows:
        assert r["up"] == _java_half_up(r["x"]), r["x"]
        assert r["even"] == _python_half_even(r["x"]), r["x"]


def test_number_styles_keep_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    r = df.select(format_half_up("x").alias("a"), format_half_even("x").alias("b")).first()
    assert r["a"] is None and r["b"] is None


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_no_python_in_expression_plans(spark):
    df = spark.createDataFrame([("a b",)], "s string").select(word_tokens("s"), F.lit(1))
    assert "Python" not in plan_text(df)


def test_edge_values_of_functions(spark):
    row = spark.range(1).select(
        split_pieces(F.lit("\u039f\u03a3 \u0130A")).alias("pieces"),
        parse_long(F.lit("12\r")).alias("cr"),
        parse_long(F.lit("12\n")).alias("lf"),
        utc_year(F.lit(-(2**63)).cast("long")).alias("year"),
    ).first()
    assert row.pieces == ["\u03bf\u03c3", "ia"]
    assert (row.cr, row.lf, row.year) == (None, None, None)
