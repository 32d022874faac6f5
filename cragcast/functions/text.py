"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "no value" in the source catalogue: the scraper writes
# the word summit, capitalised or not, where a name is missing.
SENTINELS = ("Summit", "summit")

# Default sector name for routes that are not in a named sector.
DEFAULT_SECTOR_NAME = "Main Area"


def sentinel_to_null(col: Column, sentinels=SENTINELS) -> Column:
    """Null a value that is exactly one of ``sentinels``; anything else stays."""
    return F.when(col.isin(*sentinels), F.lit(None)).otherwise(col)


def normalized(col: Column) -> Column:
    """Lower-cased value without leading or trailing white space."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def normalized_set(col: Column) -> Column:
    """Distinct normalised entries of a string array, nulls removed."""
    return F.array_distinct(F.filter(F.transform(col, normalized), lambda x: x.isNotNull()))
