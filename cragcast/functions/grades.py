"""Split a climbing grade such as ``E1 5b`` into its two parts.

A trad grade carries an adjectival (safety) part and a technical (difficulty)
part separated by the first space.  Other systems have one part only, which
is taken as the difficulty.  Nothing is trimmed, so ``' 4a'`` has an empty
safety part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def difficulty_grade(grade: Column) -> Column:
    """Text after the first space, or the whole grade when it has none."""
    space = F.instr(grade, " ")
    return F.when(space > 0, F.substr(grade, space + F.lit(1))).otherwise(grade)


def safety_grade(grade: Column) -> Column:
    """Text before the first space; null when the grade has no space."""
    return F.when(F.instr(grade, " ") > 0, F.substring_index(grade, " ", 1))
