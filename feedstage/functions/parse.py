"""Lenient parsers for the text that custodial feeds carry.

Every parser is a native Spark expression (no Python UDF), so the whole clean
and map step stays inside one whole-stage-codegen projection. A value that does
not parse becomes NULL; the row always survives. The results do not depend on
the session's ANSI or datetime-parser settings: each parser first checks the
text's shape with a regular expression and only then casts with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,8)"

# Shapes accepted after trimming; see the function docstrings. The date and
# timestamp shapes match the whole text, whatever it is, so that one
# ``regexp_replace`` both tests the shape and rewrites it as ISO text: of a text
# in another shape no digits are left. Spark computes an expression once for
# each place it stands in, so every parser names its text once if it can.
_PLAIN_OR_EXPONENT_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
_ZERO_MANTISSA = r"^[+-]?(0+[.]?0*|[.]0+)([eE][+-]?[0-9]+)?\z"
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
_INTEGER_WITH_FRACTION = r"^ *([+-]?[0-9]+)([.][0-9]*)? *\z"
_MONTH_FIRST_DATE = r"(?s)^ *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})([^0-9].*)?$|^.*$"
_MONTH_FIRST_MINUTE = r"(?s)^ *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})([^0-9].*)?$|^.*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: Column | str) -> Column:
    """The value as text, whatever type the column arrived with."""
    return _col(c).cast("string")


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or only spaces."""
    t = F.trim(as_text(c))
    return t.isNull() | (t == F.lit(""))


def is_present(c: Column | str) -> Column:
    """True when the value is non-NULL and not blank after trimming."""
    return ~is_blank(c)


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, NULL when blank."""
    t = F.trim(as_text(c))
    return F.when(t != F.lit(""), t)


def trim_upper(c: Column | str) -> Column:
    """Trimmed, upper-cased text, NULL when blank: the normal form of codes."""
    return F.upper(blank_to_null(c))


def parse_amount(c: Column | str) -> Column:
    """Amount text to ``decimal(38,8)``.

    Trims, deletes every comma, then reads a plain or exponent decimal, rounding
    half away from zero to 8 places. Anything else (accounting negatives,
    currency signs, ``NaN``, over 30 integer digits) is NULL. Comma removal does
    not look at locale, so ``1.234,56`` reads as 1.23456.
    """
    t = F.replace(F.trim(as_text(c)), F.lit(","), F.lit(""))
    # The decimal cast rejects a zero with a large exponent (0e100) as too
    # wide; such a value is zero, so it is tested for only when the cast fails.
    zero = F.when(t.rlike(_ZERO_MANTISSA), F.lit(0).cast(AMOUNT_TYPE))
    return F.coalesce(F.regexp_extract(t, _PLAIN_OR_EXPONENT_DECIMAL, 0).try_cast(AMOUNT_TYPE), zero)


def parse_date(c: Column | str) -> Column:
    """Month-first date text to ``date``.

    After leading spaces, ``M/d/yyyy`` with one- or two-digit month and day,
    then a non-digit or the end; the rest is ignored. Impossible dates are NULL.
    One regular-expression pass rewrites the date as ``yyyy-M-d``, which the
    date cast validates.
    """
    return F.regexp_replace(as_text(c), _MONTH_FIRST_DATE, "$3-$1-$2").try_cast("date")


def parse_timestamp(c: Column | str) -> Column:
    """Month-first date and 24-hour ``H:m`` text to a UTC ``timestamp``.

    Seconds, AM/PM markers and any other trailing text are ignored; an hour of
    24 or more, a minute of 60 or more, or an impossible date gives NULL.
    """
    return F.regexp_replace(as_text(c), _MONTH_FIRST_MINUTE, "$3-$1-$2 $4:$5:00Z").try_cast("timestamp")


def parse_int(c: Column | str, int_type: str = "int") -> Column:
    """Integer text to ``int`` or ``bigint``: trimmed, signed, any fraction dropped, overflow NULL."""
    return F.regexp_extract(as_text(c), _INTEGER_WITH_FRACTION, 1).try_cast(int_type)


def value_kind(c: Column | str) -> Column:
    """Kind of a raw value: ``long``, ``double``, ``string``, or NULL when blank.

    ``long`` is an optionally signed run of digits within 64-bit range;
    ``double`` is otherwise a finite plain or exponent decimal; everything else,
    ``NaN``, grouped numbers and dates included, is ``string``.
    """
    t = F.trim(as_text(c))
    as_double = t.try_cast("double")
    return (
        F.when(t.isNull() | (t == F.lit("")), F.lit(None).cast("string"))
        .when(t.rlike(_SIGNED_DIGITS) & t.try_cast("bigint").isNotNull(), F.lit("long"))
        .when(
            t.rlike(_PLAIN_OR_EXPONENT_DECIMAL)
            & as_double.isNotNull()
            & ~F.isnan(as_double)
            & (F.abs(as_double) != F.lit(float("inf"))),
            F.lit("double"),
        )
        .otherwise(F.lit("string"))
    )


def percent_decode(c: Column | str) -> Column:
    """Percent-decoded path text; ``+`` stays a plus, malformed escapes stay as written."""
    t = as_text(c)
    return F.coalesce(F.try_url_decode(F.replace(t, F.lit("+"), F.lit("%2B"))), t)


def file_name_provider(path: Column | str) -> Column:
    """Provider number ``nn`` from a feed file name ``PRVnn_POS_…`` or ``PRVnn_TRN_…``."""
    nn = F.regexp_extract(as_text(path), r"PRV([0-9]+)_(POS|TRN)_[0-9]{8}", 1)
    return F.when(nn != F.lit(""), nn.try_cast("int")).cast("int")


def file_name_business_date(path: Column | str) -> Column:
    """Business date ``yyyymmdd`` from a feed file name, as a ``date``."""
    ymd = F.regexp_extract(as_text(path), r"PRV[0-9]+_(POS|TRN)_([0-9]{8})", 2)
    iso = F.concat_ws("-", F.substring(ymd, 1, 4), F.substring(ymd, 5, 2), F.substring(ymd, 7, 2))
    return F.when(ymd != F.lit(""), iso.try_cast("date")).cast("date")
