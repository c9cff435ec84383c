"""Restoring missing and unknown keys of fact rows from the rest of their trip.

A departure without a known day, pattern, route or operator drops out of the
reports or lands in a nameless group. The other timepoints of its trip
usually have the key. Where all that have a valid one agree, the row takes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.operators.joins import join_dimension
from punctuality.sources.star import Star

KEYS = ("DateKey", "PatternKey", "RouteKey", "UserKey")


def with_repaired_keys(star: Star) -> DataFrame:
    """All fact rows and columns with keys repaired, and ``repaired``, the names of those that changed.

    A key is valid if its dimension has it. Valid keys never change, and a trip
    with several valid values, or none, repairs nothing. Only rows with a fault are
    shuffled, to meet one row of evidence per trip.
    """
    dims = {"DateKey": star.dates, "PatternKey": star.patterns, "RouteKey": star.routes, "UserKey": star.users}
    rows = star.fact
    for key, dim in dims.items():
        known = dim.select(key, F.col(key).alias(f"valid_{key}")).where(F.col(key).isNotNull()).distinct()
        rows = join_dimension(rows, known, key, "left")
    valid = [f"valid_{key}" for key in KEYS]
    spread = [f(name).alias(f"{side}_{name}") for name in valid for side, f in (("least", F.min), ("greatest", F.max))]
    evidence = rows.select("TripKey", *valid).groupBy("TripKey").agg(*spread)

    whole = F.lit(True)
    for name in valid:
        whole &= F.col(name).isNotNull()
    others = [c for c in star.fact.columns if c not in KEYS]
    nothing = F.array().cast("array<string>").alias("repaired")
    sound = rows.where(whole).select(*others, *KEYS, nothing)

    found = {key: F.col(f"valid_{key}").isNull() & (F.col(f"least_valid_{key}") == F.col(f"greatest_valid_{key}")) for key in KEYS}
    names = F.array_compact(F.array(*(F.when(changed, F.lit(key)) for key, changed in found.items())))
    values = [F.when(changed, F.col(f"least_valid_{key}")).otherwise(F.col(key)).alias(key) for key, changed in found.items()]
    faulty = rows.where(~whole).join(evidence, "TripKey", "left").select(*others, *values, names.alias("repaired"))
    return sound.unionByName(faulty).select(*star.fact.columns, "repaired")
