"""Column expressions that turn raw feed text into typed values.

Everything here returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage codegen and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is a run of characters other than the separator and the quote, or a
# quoted section (which may hold the separator); an unclosed quote runs to the
# end of the line.  Each field is captured after a leading separator, which
# the caller prepends to the line.
_FIELD_AFTER_PIPE = r'\|((?:[^|"]|"[^"]*(?:"|$))*)'

ALL_DIGITS = r"^[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PLAIN_AMOUNT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
FIVE_DIGITS = r"^[0-9]{5}\z"
ZIP5_OR_ZIP9 = r"^[0-9]{5}(-[0-9]{4})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_one_trailing_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return (CRLF files)."""
    line = _col(line)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_pipe_fields(line: Column | str) -> Column:
    """Raw fields of a pipe-delimited line, split outside double quotes.

    The returned strings still carry their quote characters; use
    :func:`field_value` to turn one into a value.
    """
    return F.regexp_extract_all(F.concat(F.lit("|"), _col(line)), F.lit(_FIELD_AFTER_PIPE), 1)


def field_value(raw: Column) -> Column:
    """Quotes removed; an empty or ``""`` field becomes NULL."""
    v = F.replace(raw, F.lit('"'), F.lit(""))
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def nth_field(fields: Column, n: int) -> Column:
    """The n-th (1-based) field value, NULL when the line is short."""
    return field_value(F.try_element_at(fields, F.lit(n)))


def digits_id(text: Column | str) -> Column:
    """BIGINT when the trimmed text is only digits, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(ALL_DIGITS), t.try_cast("bigint"))


def is_digits(text: Column | str) -> Column:
    return F.coalesce(F.trim(_col(text)).rlike(ALL_DIGITS), F.lit(False))


def iso_date(text: Column | str, trim: bool = False) -> Column:
    """DATE when the text is a valid calendar date written YYYY-MM-DD."""
    t = _col(text)
    if trim:
        t = F.trim(t)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def plain_amount(text: Column | str) -> Column:
    """DECIMAL(18,2) when the trimmed text is -?digits[.d[d]], else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(PLAIN_AMOUNT), t.try_cast("decimal(18,2)"))


def file_date(file_name: Column | str) -> Column:
    """The YYYYMMDD date embedded in a landed file name, as a DATE."""
    d = F.regexp_extract(_col(file_name), r"_([0-9]{8})(?:_|\.|$)", 1)
    return F.when(d != "", F.try_to_date(d, "yyyyMMdd"))


def zip5(zip_text: Column | str) -> Column:
    """First five characters of a 5-digit or ZIP+4 code, else NULL."""
    z = _col(zip_text)
    return F.when(z.rlike(ZIP5_OR_ZIP9), z.substr(1, 5))


def normalized_name(name: Column | str) -> Column:
    """Trimmed, inner space runs collapsed, lower-cased (Unicode aware)."""
    n = F.regexp_replace(F.trim(_col(name)), " +", " ")
    return F.lower(n)


def upper_trim(text: Column | str) -> Column:
    return F.upper(F.trim(_col(text)))
