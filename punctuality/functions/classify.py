"""Departure classes.

A measured departure with variance ``v`` seconds (positive is late) is
early when ``v <= early_secs``, late when ``v >= late_secs`` and on time in
between; the three are mutually exclusive and cover every measured value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from punctuality.config import DEFAULT_RULES, Rules

VARIANCE = "DepartTimeVarianceSecs"


def is_early(rules: Rules = DEFAULT_RULES, v: str = VARIANCE) -> Column:
    return F.col(v) <= F.lit(rules.early_secs)


def is_late(rules: Rules = DEFAULT_RULES, v: str = VARIANCE) -> Column:
    return F.col(v) >= F.lit(rules.late_secs)


def is_on_time(rules: Rules = DEFAULT_RULES, v: str = VARIANCE) -> Column:
    return (F.col(v) > F.lit(rules.early_secs)) & (F.col(v) < F.lit(rules.late_secs))


def class_flags(rules: Rules = DEFAULT_RULES, v: str = VARIANCE) -> dict[str, Column]:
    """The three flags as booleans, for ``withColumns``."""
    return {
        "is_early": is_early(rules, v),
        "is_on_time": is_on_time(rules, v),
        "is_late": is_late(rules, v),
    }


def indicator(predicate: Column) -> Column:
    """A predicate as 0 or 1; null stays null."""
    return predicate.cast("int")


def class_indicators(rules: Rules = DEFAULT_RULES, v: str = VARIANCE) -> dict[str, Column]:
    """The flags as 0/1 integers named Late, Early and On_Time, as exports show them."""
    return {
        "Late": indicator(is_late(rules, v)),
        "Early": indicator(is_early(rules, v)),
        "On_Time": indicator(is_on_time(rules, v)),
    }
