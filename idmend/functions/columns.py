"""Scalar column expressions: the name key, the domestic test, ID status and text folding.

Each function returns a ``Column`` so that it runs inside whole-stage codegen; none is a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# An identifier is valid when it has at least this many code points. Nothing else is checked.
MIN_ID_LENGTH = 10

# A name key is domestic when its first character is none of these (ASCII letters and '?').
_FOREIGN_START = "^[^a-zA-Z?]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(name: str | Column = "name") -> Column:
    """The name with every U+0020 space removed; tabs, no-break and zero-width spaces stay."""
    return F.replace(_col(name), F.lit(" "), F.lit(""))


def domestic(key: str | Column = "name_key") -> Column:
    """True when the key is non-empty and does not start with an ASCII letter or '?'.

    Only the first character counts, so digits, punctuation, tabs, accented Latin letters
    and the Arabic question mark pass. Null and empty keys are not domestic.
    """
    return F.coalesce(_col(key).rlike(_FOREIGN_START), F.lit(False))


def usable(value: str | Column) -> Column:
    """True when a donor value is neither null nor the empty string."""
    v = _col(value)
    return v.isNotNull() & (v != F.lit(""))


def qualifies(value: str | Column, min_length: int = MIN_ID_LENGTH) -> Column:
    """True when a value has ``min_length`` or more code points (spaces and any digits count)."""
    return F.coalesce(F.length(_col(value)) >= F.lit(min_length), F.lit(False))


def id_status(value: str | Column = "national_id", min_length: int = MIN_ID_LENGTH) -> Column:
    """'missing' for null, 'short' under ``min_length`` code points (empty included), else 'valid'."""
    v = _col(value)
    return (
        F.when(v.isNull(), F.lit("missing"))
        .when(F.length(v) < F.lit(min_length), F.lit("short"))
        .otherwise(F.lit("valid"))
    )


# Arabic letters that Persian text often carries in place of the Persian forms:
# U+064A ARABIC LETTER YEH -> U+06CC ARABIC LETTER FARSI YEH,
# U+0643 ARABIC LETTER KAF -> U+06A9 ARABIC LETTER KEHEH.
ARABIC_TO_PERSIAN = {"\u064a": "\u06cc", "\u0643": "\u06a9"}

# Unicode White_Space characters, plus the zero-width non-joiner and zero-width space.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
INVISIBLE_JOINERS = "\u200c\u200b"


def fold_letters(value: str | Column) -> Column:
    """Map Arabic yeh and kaf to their Persian forms."""
    src = "".join(ARABIC_TO_PERSIAN)
    dst = "".join(ARABIC_TO_PERSIAN.values())
    return F.translate(_col(value), src, dst)


def fold_name_key(key: str | Column = "name_key") -> Column:
    """Letter variants folded and all white space and zero-width joiners removed."""
    src = "".join(ARABIC_TO_PERSIAN) + WHITE_SPACE + INVISIBLE_JOINERS
    dst = "".join(ARABIC_TO_PERSIAN.values())
    # translate() deletes characters of ``src`` that have no counterpart in ``dst``.
    return F.translate(_col(key), src, dst)


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
