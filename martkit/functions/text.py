"""Text and number expressions: splitting comma lists, reading decimals, rounding.

Every function returns a ``Column`` built from Spark's own functions, so it stays
inside whole-stage code generation. Only :func:`nfc` runs Python, batched through
Arrow, because Spark has no Unicode normalisation function.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An optionally signed decimal number such as -2, 47.5, .5 or 3. (no exponent, no words).
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_item(c: str | Column, index: int, sep: str = ",") -> Column:
    """Element ``index`` of the text split at ``sep``; NULL when absent, extra elements ignored."""
    return F.get(F.split(_col(c), sep), index)


def split_once(c: str | Column, sep: str = ",") -> tuple[Column, Column]:
    """The text before the first ``sep`` and everything after it (NULL when there is no ``sep``)."""
    parts = F.split(_col(c), sep, 2)
    return F.get(parts, 0), F.get(parts, 1)


def first_token(c: str | Column, sep: str = ",") -> Column:
    """Text before the first ``sep``, untrimmed; the whole text when there is none."""
    return F.substring_index(_col(c), sep, 1)


def lowercase(c: str | Column) -> Column:
    """Lower-case the whole string, with no trimming or Unicode normalisation."""
    return F.lower(_col(c))


def is_decimal(c: str | Column) -> Column:
    """True when the text, trimmed of spaces, is an optionally signed decimal number."""
    return F.trim(_col(c)).rlike(DECIMAL_PATTERN)


def parse_decimal(c: str | Column) -> Column:
    """Read trimmed text as a double; NULL for NULL, words, exponents and other unreadable text."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def cast_int(c: str | Column) -> Column:
    """Truncate a number toward zero into an int."""
    return _col(c).cast("int")


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals the way pandas does: scale, round half to even, unscale."""
    scale = float(10**digits)
    return F.rint(_col(c) * scale) / scale


def is_missing(c: str | Column) -> Column:
    """NULL, or NaN for floating columns (``isnan`` of a NULL is false, of text is false)."""
    col = _col(c)
    return col.isNull() | F.isnan(col)


def is_blank(c: str | Column) -> Column:
    """Empty text or text made only of spaces, tabs and line breaks."""
    return _col(c).rlike("^[ \\t\\n\\r]*$")


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def nfc(c: str | Column) -> Column:
    """Composed Unicode form (NFC) of the text; Arrow-batched Python, so apply it to distinct values."""
    return _nfc(_col(c))
