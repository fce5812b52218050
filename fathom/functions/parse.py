"""Lenient readers that turn text into typed values without failing a job.

Inputs arrive as text that may be empty, padded or junk.  With ANSI mode on,
a plain ``cast`` throws on such values, so every reader here validates the
text with a pattern first and then uses a ``try_`` function: a bad value turns
into NULL in its own column and never stops the job.  All are native
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date-times written exactly as yyyy-MM-dd HH:mm:ss.  The end is
# \z, since $ also matches before a final line break.
_DATETIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"

# A decimal number with optional sign, fraction and exponent, surrounded by
# optional white space.
_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# A whole score: optional sign, digits, optional fraction, optional padding.
_SCORE = r"^\s*([+-]?\d+)(\.\d+)?\s*$"

# A year: an integer with optional sign and padding.
_YEAR = r"^\s*([+-]?\d+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_datetime(c: Column | str) -> Column:
    """Text written exactly ``yyyy-MM-dd HH:mm:ss`` as TIMESTAMP_NTZ, else NULL.

    Impossible dates such as ``2015-02-30 10:00:00`` are NULL too.
    """
    c = _col(c)
    return F.when(c.rlike(_DATETIME), c.try_cast("timestamp_ntz"))


def lenient_double(c: Column | str) -> Column:
    """A decimal number text (sign, fraction, exponent allowed) as DOUBLE, else NULL.

    Empty text, ``x``, ``NaN`` and ``1,5`` all give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_DECIMAL), F.trim(c).try_cast("double"))


def is_numeric_score(c: Column | str) -> Column:
    """True when the text is digits with optional sign, fraction and padding."""
    c = _col(c)
    return F.coalesce(c.rlike(_SCORE), F.lit(False))


def score_value(c: Column | str) -> Column:
    """The whole part of a score text as INT (``'45.5'`` is 45), else NULL.

    A number beyond the range of INT is NULL too, though it is numeric.
    """
    c = _col(c)
    return F.when(c.rlike(_SCORE), F.regexp_extract(c, _SCORE, 1).try_cast("int"))


def is_readable_year(c: Column | str) -> Column:
    """True when the text, trimmed, is an integer."""
    c = _col(c)
    return F.coalesce(c.rlike(_YEAR), F.lit(False))


def year_value(c: Column | str) -> Column:
    """A year text as INT, else NULL; so is a number beyond the range of INT."""
    return whole_year(c).try_cast("int")


def whole_year(c: Column | str) -> Column:
    """A year text as a number of up to 38 digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_YEAR), F.regexp_extract(c, _YEAR, 1).try_cast("decimal(38,0)"))
