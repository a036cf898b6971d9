import pytest
from pyspark.sql import functions as F

from batchlens.functions import integer_at_least, java_split, signed_long, tab_fields, text_lines


def _apply(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_java_split_on_spaces(spark):
    got = _apply(spark, lambda c: java_split(c, " "), ["a  b  ", " a", "  ", "", "It it,", "a b\nc"])
    assert got == [["a", "", "b"], ["", "a"], [], [""], ["It", "it,"], ["a", "b\nc"]]


def test_tab_fields_drop_trailing_empties(spark):
    got = _apply(spark, tab_fields, ["a\t\tb\t\t", "\t\t", "x"])
    assert got == [["a", "", "b"], [], ["x"]]


def test_text_lines_at_every_terminator(spark):
    got = _apply(spark, text_lines, ["a\n\nb\n", "a\r\nb", "a\rb\r", "", "x", "\n"])
    assert got == [["a", "", "b"], ["a", "b"], ["a", "b"], [], ["x"], [""]]


@pytest.mark.parametrize(
    "text,value",
    [("+5", 5), ("-5", -5), ("007", 7), (" 5", None), ("5.0", None), ("5\r", None), ("", None),
     ("n/a", None), ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None)],
)
def test_signed_long(spark, text, value):
    assert _apply(spark, signed_long, [text]) == [value]


def test_integers_of_any_length_compare_by_value(spark):
    texts = ["60", "+060", "59", "9", "100", "-60", "-61", "9" * 40, "-" + "9" * 40, "0", "-0", "", "6 0", "60\n", "6.1", None, "+"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    for bound in (60, 0, -60, 1, 10**25):
        got = {r.t for r in frame.where(integer_at_least(F.col("t"), bound)).collect()}
        assert got == {t for t in texts if t and t.isprintable() and t.lstrip("+-").isdigit() and int(t) >= bound}
