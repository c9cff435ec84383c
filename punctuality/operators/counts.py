"""Class counts and shares.

Counting happens twice: first by the fact's own surrogate keys, where the
partial aggregate collapses each task's rows before the shuffle, and then,
after the small per-key result has picked up its dimension attributes, by
business identity (route number, operator label and badge). The fact is
never shuffled whole, and a hot key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTS = ("departures", "on_time", "early", "late")
RATES = {"on_time_rate": "on_time", "early_rate": "early", "late_rate": "late"}


def class_count_aggs() -> list[Column]:
    """Aggregates over classified rows: departures and the three class counts."""
    return [
        F.count(F.lit(1)).alias("departures"),
        F.count_if("is_on_time").alias("on_time"),
        F.count_if("is_early").alias("early"),
        F.count_if("is_late").alias("late"),
    ]


def resum_aggs(columns: Sequence[str] = COUNTS) -> list[Column]:
    """Re-aggregate partial counts; an empty input gives 0, not null."""
    return [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in columns]


def counts_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Class counts of classified rows per ``keys``."""
    return rows.groupBy(*keys).agg(*class_count_aggs())


def regroup(counts: DataFrame, keys: Sequence[str], columns: Sequence[str] = COUNTS) -> DataFrame:
    """Sum per-key counts up to coarser ``keys``."""
    return counts.groupBy(*keys).agg(*resum_aggs(columns))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; null when ``den`` is 0."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


def with_rates(counts: DataFrame, rates: dict[str, str] | None = None) -> DataFrame:
    """Add each class count divided by departures."""
    rates = RATES if rates is None else rates
    return counts.withColumns({name: ratio(c, "departures") for name, c in rates.items()})


def with_otp(counts: DataFrame, name: str = "otp") -> DataFrame:
    return counts.withColumn(name, ratio("on_time", "departures"))
