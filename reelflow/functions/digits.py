"""Digit-only checks and conversions over Unicode text.

Logs and rating files carry numbers written with any script's decimal digits (full-width digits,
Arabic-Indic digits, ...). A field is numeric when it is non-empty and made only of Unicode
decimal digits (category Nd): no sign, point, space or line break. Its value is read digit by
digit, so full-width ``１２`` is 12.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode decimal digit and its ASCII equivalent, generated from the Unicode database.
_ND = [chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) == "Nd"]
UNICODE_DIGITS = "".join(_ND)
ASCII_EQUIVALENTS = "".join(str(unicodedata.digit(c)) for c in _ND)

UNICODE_DIGITS_PATTERN = r"\A\p{Nd}+\z"
ASCII_DIGITS_PATTERN = r"\A[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_unicode_digits(c) -> Column:
    """True when the text is non-empty and only Unicode decimal digits; false for null."""
    return F.coalesce(_col(c).rlike(UNICODE_DIGITS_PATTERN), F.lit(False))


def is_ascii_digits(c) -> Column:
    """True when the text is non-empty and only ASCII digits 0-9; false for null."""
    return F.coalesce(_col(c).rlike(ASCII_DIGITS_PATTERN), F.lit(False))


def unicode_digits_to_long(c) -> Column:
    """The bigint value of an all-digit text in any script; null when not numeric or too large.

    ASCII digits (the common case) are cast directly; other scripts' digits are mapped first.
    """
    c = _col(c)
    return (F.when(is_ascii_digits(c), c.try_cast("bigint"))
            .when(is_unicode_digits(c), F.translate(c, UNICODE_DIGITS, ASCII_EQUIVALENTS).try_cast("bigint")))


def ascii_digits_to_long(c) -> Column:
    """The bigint value of an ASCII digit text; null when not numeric or too large."""
    c = _col(c)
    return F.when(is_ascii_digits(c), c.try_cast("bigint"))
