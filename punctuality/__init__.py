"""Schedule-adherence reporting on Spark.

Classes every in-service timepoint departure of a transit star schema as
early, on time or late, and turns the classified departures into monthly
punctuality reports per operator, per route and system-wide, the
"ninety percent club" of punctual operators, drill-down exports, data
quality audits and streaming counters.

Every job is a composition of DataFrame operations over the fact table
``timepoint_adherence`` and its dimensions ``dim_date``, ``dim_pattern``,
``dim_user`` and ``dim_route``.
"""

from punctuality.config import Rules

__all__ = ["Rules"]
