"""Column expressions that normalise the dirty text fields of the device extracts.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_status(c: Column | str) -> Column:
    """Status code with leading and trailing blanks removed, lower-cased; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def norm_serial(c: Column | str) -> Column:
    """SIM serial with every blank removed, upper-cased, and one trailing 'F' removed."""
    return F.regexp_replace(F.upper(F.regexp_replace(_col(c), " ", "")), r"F\z", "")


def is_canonical_serial(c: Column | str) -> Column:
    """True when the serial, blanks removed, is exactly 19 ASCII digits starting with 89."""
    return F.regexp_replace(_col(c), " ", "").rlike(r"\A89[0-9]{17}\z")
