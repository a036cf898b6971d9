"""String splitting with the semantics of Java's ``String.split`` and of line readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal integer: optional + or -, then ASCII digits, nothing else.
# \z (not $) so that a trailing CR or LF does not slip through.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

# Line terminators of text readers: CRLF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"


def java_split(text: Column, sep: str = " ") -> Column:
    """Split like Java's ``text.split(sep)`` for a one-character literal ``sep``.

    Leading and inner empty tokens stay, trailing empty tokens are dropped, an
    empty string gives ``[""]`` and a string made only of ``sep`` gives ``[]``.
    """
    if len(sep) != 1:
        raise ValueError("java_split takes a one-character separator")
    esc = "\\" + sep if not sep.isalnum() else sep
    stripped = F.rtrim(text, F.lit(sep))
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc))
    )


def tab_fields(line: Column) -> Column:
    """Tab-separated fields of a line, trailing empty fields dropped."""
    return java_split(line, "\t")


def text_lines(text: Column) -> Column:
    """Lines of a text, split at LF, CR or CRLF.

    A final terminator adds no line, inner blank lines give empty lines and an
    empty text has no lines, as a line reader sees a file.
    """
    parts = F.split(text, LINE_BREAK, -1)
    ends_with_break = text.rlike(r"[\r\n]\z")
    return (
        F.when(text == "", F.array().cast("array<string>"))
        .when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )


def signed_long(text: Column) -> Column:
    """The value of ``text`` as a bigint when it is a signed decimal that fits 64 bits, else null."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))


def integer_at_least(text: Column, bound: int) -> Column:
    """Whether ``text`` is a signed decimal integer, of any length, that is at least ``bound``; false if it is null or none."""
    digits = F.ltrim(F.regexp_replace(text, r"^[+-]", ""), F.lit("0"))
    # without leading zeros, numbers compare by length and then as text
    value, wanted = F.struct(F.length(digits), digits), F.struct(F.lit(len(str(abs(bound)))), F.lit(str(abs(bound))))
    larger, smaller = value >= wanted, value <= wanted
    negative = text.startswith("-") & (digits != "")
    enough = F.when(negative, smaller if bound < 0 else F.lit(False)).otherwise(larger if bound > 0 else F.lit(True))
    return F.coalesce(text.rlike(SIGNED_DIGITS) & enough, F.lit(False))
