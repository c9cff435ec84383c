"""Business identities of routes and operators.

Reports group routes by their public number (``RouteFareboxID``), so two
route records with one number merge, and operators by label and badge
(``UserReportLabel``, ``LogonID``) exactly as stored. Counts arrive here
already aggregated per surrogate key; the dimension join therefore touches
one row per key, never the fact itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from punctuality.operators.counts import COUNTS, regroup
from punctuality.operators.joins import join_dimension, unmatched_how
from punctuality.sources.star import Star

ROUTE = ("RouteFareboxID",)
OPERATOR = ("UserReportLabel", "LogonID")


def by_route(
    star: Star,
    per_route_key: DataFrame,
    keys: Sequence[str] = (),
    unmatched: str = "keep",
    columns: Sequence[str] = COUNTS,
) -> DataFrame:
    """Counts per ``keys`` and RouteKey, summed per ``keys`` and route number.

    With 'keep' a null or unknown RouteKey lands in the null route; with
    'drop' it is left out.
    """
    routes = star.routes.select("RouteKey", "RouteFareboxID")
    joined = join_dimension(per_route_key, routes, "RouteKey", unmatched_how(unmatched))
    return regroup(joined, [*keys, *ROUTE], columns)


def by_operator(
    star: Star,
    per_user_key: DataFrame,
    keys: Sequence[str] = (),
    unmatched: str = "keep",
    columns: Sequence[str] = COUNTS,
) -> DataFrame:
    """Counts per ``keys`` and UserKey, summed per ``keys``, label and badge.

    With 'keep' a null or unknown UserKey lands in the group whose label and
    badge are both null; with 'drop' it is left out.
    """
    users = star.users.select("UserKey", *OPERATOR)
    joined = join_dimension(per_user_key, users, "UserKey", unmatched_how(unmatched))
    return regroup(joined, [*keys, *OPERATOR], columns)


def keep_known(star: Star, per_key: DataFrame, key: str) -> DataFrame:
    """Per-key rows whose key names a row of its dimension."""
    dims = {"RouteKey": star.routes, "UserKey": star.users, "PatternKey": star.patterns}
    return join_dimension(per_key, dims[key].select(key), key, "left_semi")
