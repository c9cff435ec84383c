"""Starting every stream of the library against one landing folder.

Each stream keeps its table and checkpoint in a folder of its own below
``root``, so they can be stopped, restarted and upgraded one at a time.
With ``available_now`` the streams process what has arrived and stop;
otherwise they run on a processing-time trigger until stopped.
"""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from punctuality.sources.star import Star
from punctuality.streaming import counters, ingest, sinks
from punctuality.streaming.sources import fact_stream


def start_all(
    star: Star,
    landing: str,
    root: str,
    available_now: bool = False,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
    compact_every: int = 100,
) -> dict[str, StreamingQuery]:
    """Start ingestion, deduplication, both counters and the late alerts; returns them by name."""
    spark = star.spark
    root = root.rstrip("/")

    def source():
        return fact_stream(spark, landing, max_files_per_trigger)

    trigger = {"available_now": available_now, "processing_time": processing_time}

    def updates(name, rows, keys):
        return sinks.update_rows(
            rows, f"{root}/{name}/table", f"{root}/{name}/checkpoint", keys=keys, compact_every=compact_every, **trigger
        )

    return {
        "ingest": sinks.append_to_files(
            ingest.with_service_month(star, source()),
            f"{root}/ingest/table", f"{root}/ingest/checkpoint", ["ServiceMonth"], **trigger,
        ),
        "dedup": ingest.store_versions(source(), f"{root}/dedup/table", f"{root}/dedup/checkpoint", **trigger),
        "daily_route_counts": updates(
            "daily_route_counts", counters.daily_route_counts(star, source()), counters.DAY_ROUTE_KEYS
        ),
        "operator_month_counts": updates(
            "operator_month_counts", counters.operator_month_counts(star, source()), counters.MONTH_GROUP_KEYS
        ),
        "late_alerts": counters.start_late_alerts(
            star, source(), f"{root}/late_alerts", compact_every=compact_every, **trigger
        ),
    }
