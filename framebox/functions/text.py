"""Text formatting of numbers, as column expressions that stay on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from framebox.functions.binding import let

_SCI = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def _place_point(t: Column) -> Column:
    digits = F.when(t["digits"] == "", F.lit("0")).otherwise(t["digits"])
    n = F.length(digits)
    point = t["point"]
    positive = F.when(n <= point, F.concat(digits, F.repeat(F.lit("0"), point - n))).otherwise(
        F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1))
    )
    negative = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    return F.concat(t["sign"], F.when(point > 0, positive).otherwise(negative))


def _expand_exponent(s: Column) -> Column:
    """``-d.dddE<n>`` written as a plain decimal without trailing zeros."""
    parts = F.struct(
        F.regexp_extract(s, _SCI, 1).alias("sign"),
        F.regexp_replace(F.concat(F.regexp_extract(s, _SCI, 2), F.regexp_extract(s, _SCI, 3)), "0+$", "").alias("digits"),
        (F.regexp_extract(s, _SCI, 4).cast("int") + 1).alias("point"),
    )
    return let(parts, _place_point)


def _shortest_scientific(d: Column) -> Column:
    """The fewest significant digits (1 to 17) whose rounding reads back as ``d``, as ``d.dddE<n>``."""
    chosen = None
    for p in range(1, 18):
        candidate = F.format_string(f"%.{p - 1}E", d)
        chosen = (F.when if chosen is None else chosen.when)(candidate.cast("double") == d, candidate)
    chosen = chosen.otherwise(d.cast("string"))
    # format_string writes 5E-324 / 1.5E+05; normalise to 5.0E-324 / 1.5E5
    return F.regexp_replace(F.regexp_replace(chosen, r"E\+?(-?)0*([0-9])", "E$1$2"), r"^(-?[0-9])E", "$1.0E")


def plain_decimal(value: Column) -> Column:
    """The shortest plain decimal (no exponent) that reads back as the double ``value``.

    Between 1e-3 and 1e7 Java's ``Double.toString`` already writes the
    shortest digits in plain form, so only a trailing ``.0`` is dropped.
    Outside that range it writes ``d.dddE<n>`` and Java 17 may add digits
    (``4.9E-324`` for 5e-324), so the 1- to 17-digit roundings are tried in
    turn and the first that reads back as the same double is kept; then the
    exponent is expanded. NULL stays NULL.
    """

    d = value.cast("double")
    java = d.cast("string")
    # only the rare scientific form needs the digit search; it binds the double once
    scientific = let(d, lambda x: let(_shortest_scientific(x), _expand_exponent))
    return F.when(java.contains("E"), scientific).otherwise(F.regexp_replace(java, r"\.0$", ""))


def percentage(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` with one decimal and ``%``; ``0%`` unless the denominator is positive.

    The value is the double quotient; ``format_number`` rounds that double
    correctly (ties to even). Grouping commas are removed.
    """
    value = numerator.cast("double") / denominator.cast("double") * F.lit(100.0)
    text = F.concat(F.regexp_replace(F.format_number(value, 1), ",", ""), F.lit("%"))
    return F.when(denominator > 0, text).otherwise(F.lit("0%"))
