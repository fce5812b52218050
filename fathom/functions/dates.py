"""Calendar fields of timestamps, as text where reports group on text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_text(c: Column | str) -> Column:
    """Four-digit year as text (``'2015'``); NULL for a NULL time."""
    return F.date_format(_col(c), "yyyy")


def month_name(c: Column | str) -> Column:
    """Full English month name with a capital (``'October'``)."""
    return F.date_format(_col(c), "MMMM")


def month_number_text(c: Column | str) -> Column:
    """Month number as text without padding (``'1'`` to ``'12'``)."""
    return F.date_format(_col(c), "M")


#: English month names in calendar order, used for pivot columns.
MONTHS = ("January", "February", "March", "April", "May", "June", "July",
          "August", "September", "October", "November", "December")
