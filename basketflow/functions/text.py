"""Column functions for export lines and printed text.

All of them are built from Spark SQL expressions so they run inside
whole-stage code generation (or, for the higher-order ones, inside the JVM)
and never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separator between fields: a comma with any ASCII white space around it.
FIELD_SEPARATOR = r"\s*,\s*"


def is_blank(line: Column) -> Column:
    """True for empty lines and lines made only of white space (any Unicode
    white space in the ``Character.isWhitespace`` sense)."""
    return line.rlike(r"^\p{javaWhitespace}*$")


def split_fields(line: Column) -> Column:
    """Split at every comma together with the white space around it.

    Empty fields at the end vanish; a leading empty field (a line starting
    with a comma) stays, and the line is not trimmed otherwise.
    """
    stripped = F.regexp_replace(line, r"(\s*,\s*)+$", "")
    return F.split(stripped, FIELD_SEPARATOR)


_INT_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$"


def strict_int(text: Column) -> Column:
    """32-bit integer from an optional sign and ASCII digits, no spaces;
    null for anything else, including values outside the int range."""
    return F.when(text.rlike(_INT_PATTERN), text.try_cast("int"))


def strict_double(text: Column) -> Column:
    """Double from a decimal number (sign, digits, optional point and
    exponent), white space around it allowed; null for anything else."""
    return F.when(text.rlike(_DECIMAL_PATTERN), F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "").try_cast("double"))


_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strict_epoch_millis(text: Column) -> Column:
    """Epoch milliseconds (UTC) of a ``yyyy-MM-dd HH:mm:ss`` time with
    two-digit fields. A day 29 to 31 past the end of its month becomes the
    month's last day; any other out-of-range field gives null.

    The shape is checked once with a regular expression; the fields are then
    cut at fixed positions (cheap substrings, no regex groups).
    """
    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).cast("int")

    year, month, day = part(1, 4), part(6, 2), part(9, 2)
    hour, minute, second = part(12, 2), part(15, 2), part(18, 2)
    ok = (text.rlike(_TIME_PATTERN) & month.between(1, 12) & day.between(1, 31)
          & hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59))
    month_days = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    date = F.make_date(year, month, F.least(day, month_days))
    seconds = (F.unix_date(date).cast("bigint") * 86400 + hour * 3600 + minute * 60 + second)
    return F.when(ok, seconds * 1000)


def java_string_hash31(key: Column) -> Column:
    """The 32-bit wrapping string hash over UTF-16 code units
    (``h = 31 * h + unit``), masked to its low 31 bits.

    Masking commutes with the fold, so the fold runs modulo 2^31 in
    ``bigint`` and never overflows. Null keys give null.
    """
    units = F.regexp_extract_all(F.hex(F.encode(key, "UTF-16BE")), F.lit(".{4}"), 0)
    return F.aggregate(
        units, F.lit(0).cast("bigint"),
        lambda h, u: (h * 31 + F.conv(u, 16, 10).cast("bigint")) % F.lit(2147483648))


def key_partition(key: Column, partitions: int) -> Column:
    """Log partition of a record key: masked string hash modulo ``partitions``;
    a null key goes to partition 0."""
    return F.coalesce(java_string_hash31(key) % partitions, F.lit(0)).cast("int")


def null_text(col: Column) -> Column:
    """Text of a value as a console line prints it: null becomes ``null``."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def shortest_double_text(x: Column) -> Column:
    """A double printed as the shortest decimal that reads back to the same
    value, with at least one digit after the point; from 10^7 upward or below
    10^-3 in magnitude it uses the ``1.0E7`` form. NaN and infinities print
    as ``NaN``, ``Infinity`` and ``-Infinity``.
    """
    # Smallest count of significant digits whose %e rendering reads back exactly.
    precisions = F.sequence(F.lit(1), F.lit(17))
    fitting = F.filter(precisions, lambda p: _rendered(x, p).cast("double") == x)
    p = F.array_min(fitting)
    sci = _rendered(x, p)
    mantissa = F.regexp_extract(sci, r"^-?([0-9.]+)e", 1)
    digits = F.regexp_replace(mantissa, r"\.", "")
    digits = F.regexp_replace(digits, r"(?<=.)0+$", "")
    exp = F.regexp_extract(sci, r"e([+-][0-9]+)$", 1).cast("int")
    sign = F.when(sci.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    n = F.length(digits)
    plain_big = F.concat(
        F.rpad(digits, F.greatest(n, exp + 1), "0").substr(F.lit(1), exp + 1), F.lit("."),
        F.when(n > exp + 1, digits.substr(exp + 2, F.lit(64))).otherwise(F.lit("0")))
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    scientific = F.concat(digits.substr(1, 1), F.lit("."),
                          F.when(n > 1, digits.substr(F.lit(2), F.lit(64))).otherwise(F.lit("0")),
                          F.lit("E"), exp.cast("string"))
    body = (F.when(F.abs(x) == 0, F.lit("0.0"))
            .when((F.abs(x) >= 1e-3) & (F.abs(x) < 1e7),
                  F.when(exp >= 0, plain_big).otherwise(plain_small))
            .otherwise(scientific))
    special = (F.when(F.isnan(x), F.lit("NaN"))
               .when(x == float("inf"), F.lit("Infinity"))
               .when(x == float("-inf"), F.lit("-Infinity")))
    return F.when(x.isNotNull(), F.coalesce(special, F.concat(sign, body)))


def _rendered(x: Column, p: Column) -> Column:
    """``x`` in %e form with ``p`` significant digits."""
    fmt = F.concat(F.lit("%."), (p - 1).cast("string"), F.lit("e"))
    return F.call_function("format_string", fmt, x)
