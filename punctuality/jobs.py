"""Ready-to-run jobs over a folder holding the star's Parquet files.

Each function takes a SparkSession and the folder, loads the star and runs
one report. Where a report has a period, ``month`` or the run date ``as_of``
picks it. Jobs that write put their files ``into`` the folder given, where
loads, merges and streams go on from what an earlier run left; without one
they use a folder below the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from punctuality.config import STRICT_DROP_RULES, job_dir, run_dir
from punctuality.operators import base
from punctuality.plans import audits, coverage, exports, history, models, monthly, nightly, planning, repair, riders, service, shifts, slices, steps, trips
from punctuality.sources import loading
from punctuality.sources.star import Star
from punctuality.streaming import counters, ingest, sinks
from punctuality.streaming import sources as stream_sources

DEFAULT_MONTH = "2023-11"
DEFAULT_AS_OF = "2023-12-05"


def star_at(spark: SparkSession, folder: str) -> Star:
    return Star.load(spark, folder)


# Monthly reports -------------------------------------------------------------


def classified_departures(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return base.classified_departures(star_at(spark, folder), month)


def report_operator_otp(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return monthly.operator_otp(star_at(spark, folder), month)


def report_route_otp(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return monthly.route_otp(star_at(spark, folder), month)


def report_system_otp(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return monthly.system_otp(star_at(spark, folder), month)


def route_report_with_total(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return monthly.route_export(star_at(spark, folder), month)


def ninety_percent_club_strict_drop(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return monthly.club(star_at(spark, folder), month, STRICT_DROP_RULES)


# Files -------------------------------------------------------------------------


def ninety_percent_club_export(
    spark: SparkSession, folder: str, month: str = DEFAULT_MONTH, into: str | None = None
) -> DataFrame:
    out = into or job_dir(spark, "ninety_percent_club_export", folder)
    rows, _ = exports.export_club(star_at(spark, folder), month, out)
    return rows


def route_otp_export(
    spark: SparkSession, folder: str, month: str = DEFAULT_MONTH, into: str | None = None
) -> DataFrame:
    out = into or job_dir(spark, "route_otp_export", folder)
    rows, _ = exports.export_routes(star_at(spark, folder), month, out)
    return rows


def earlier_month_route_report(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, into: str | None = None
) -> DataFrame:
    out = into or job_dir(spark, "earlier_month_route_report", folder)
    rows, _ = exports.export_earlier_month_routes(star_at(spark, folder), as_of, out)
    return rows


def operator_drilldown_export(
    spark: SparkSession, folder: str, month: str = DEFAULT_MONTH, into: str | None = None
) -> DataFrame:
    out = into or job_dir(spark, "operator_drilldown_export", folder)
    return exports.export_operator_detail(star_at(spark, folder), month, out + "/detail.csv")


def operator_detail_all_operators(
    spark: SparkSession, folder: str, month: str = DEFAULT_MONTH, into: str | None = None
) -> DataFrame:
    out = into or job_dir(spark, "operator_detail_all_operators", folder)
    return exports.export_all_operator_details(star_at(spark, folder), month, out)


def monthly_otp_report_run(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, into: str | None = None
) -> DataFrame:
    out = into or job_dir(spark, "monthly_otp_report_run", folder)
    files, _ = exports.monthly_run(star_at(spark, folder), as_of, out)
    return files


# Coverage ----------------------------------------------------------------------


def report_date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.date_coverage(star_at(spark, folder), "2023-07", "2023-12")


def report_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.daily_volume(star_at(spark, folder), "2023-07-01", "2024-01-01")


def distinct_service_dates(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.distinct_service_dates(star_at(spark, folder))


# History -------------------------------------------------------------------------


def route_otp_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return history.route_otp_by_month(star_at(spark, folder))


def system_otp_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return history.system_otp_by_month(star_at(spark, folder))


def club_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.club_history(star_at(spark, folder))


def club_membership_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return history.club_membership_streaks(star_at(spark, folder))


def club_changes(spark: SparkSession, folder: str) -> DataFrame:
    return history.club_changes(star_at(spark, folder))


def operator_rank_in_month(spark: SparkSession, folder: str) -> DataFrame:
    return history.operator_rank_in_month(star_at(spark, folder))


def worst_routes_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return history.worst_routes_top_k(star_at(spark, folder), k=5, min_departures=100)


def operator_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return history.operator_monthly_trend(star_at(spark, folder))


def depot_otp_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return history.depot_otp_by_month(star_at(spark, folder))


def report_backfill_by_month(spark: SparkSession, folder: str, into: str | None = None) -> DataFrame:
    out = into or job_dir(spark, "report_backfill_by_month", folder)
    return history.write_backfill(star_at(spark, folder), out)


def approx_variance_quantiles_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return history.approx_variance_quantiles_by_route(star_at(spark, folder))


def approx_distinct_operators_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return history.approx_distinct_operators_by_route(star_at(spark, folder))


def missing_measurement_rate(spark: SparkSession, folder: str) -> DataFrame:
    return history.missing_measurement_rate(star_at(spark, folder))


# One month, other cuts -------------------------------------------------------------


def club_threshold_grid(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return slices.club_threshold_grid(star_at(spark, folder), month)


def operator_otp_by_logon(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return slices.operator_otp_by_logon(star_at(spark, folder), month)


def operator_route_matrix(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return slices.operator_route_matrix(star_at(spark, folder), month)


def otp_route_service_type_cube(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return slices.otp_route_service_type_cube(star_at(spark, folder), month)


def otp_by_hour(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return slices.otp_by_hour(star_at(spark, folder), month)


def otp_weekday_hour_grid(spark: SparkSession, folder: str) -> DataFrame:
    return slices.otp_weekday_hour_grid(star_at(spark, folder))


def otp_by_timepoint_order(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return slices.otp_by_timepoint_order(star_at(spark, folder), month)


def route_direction_otp(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return slices.route_direction_otp(star_at(spark, folder), month)


def rolling_7day_system_otp(spark: SparkSession, folder: str) -> DataFrame:
    return slices.rolling_7day_system_otp(star_at(spark, folder), "2023-07-01", "2024-01-01")


def variance_histogram_by_route(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return slices.variance_histogram_by_route(star_at(spark, folder), month)


def exact_variance_quantiles_by_route(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return slices.exact_variance_quantiles_by_route(star_at(spark, folder), month)


def timepoint_hotspots(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return slices.timepoint_hotspots(star_at(spark, folder), month)


def deadhead_share_by_route(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return slices.deadhead_share_by_route(star_at(spark, folder), month)


def extreme_variance_outliers(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return slices.extreme_variance_outliers(star_at(spark, folder), month)


# Audits --------------------------------------------------------------------------


def report_periods(spark: SparkSession, folder: str) -> DataFrame:
    return audits.report_periods(star_at(spark, folder))


def star_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.star_integrity_report(star_at(spark, folder))


def duplicate_departure_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_departure_audit(star_at(spark, folder))


def late_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_load_audit(star_at(spark, folder), due_day=5)


def route_otp_restatement(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return audits.route_otp_restatement(star_at(spark, folder), month, due_day=5)


def operator_identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.operator_identity_conflicts(star_at(spark, folder))


def route_key_versions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.route_key_versions(star_at(spark, folder))


def pattern_route_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return audits.pattern_route_mismatch(star_at(spark, folder))


def observed_time_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return audits.observed_time_consistency(star_at(spark, folder))


def daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return audits.daily_volume_anomalies(star_at(spark, folder), "2023-07-01", "2024-01-01")


def operator_double_logon(spark: SparkSession, folder: str) -> DataFrame:
    return audits.operator_double_logon(star_at(spark, folder))


def timepoint_location_check(spark: SparkSession, folder: str) -> DataFrame:
    return audits.timepoint_location_check(star_at(spark, folder))


# Trips and versions ---------------------------------------------------------------


def trip_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return trips.trip_completeness(star_at(spark, folder))


def delay_change_along_trip(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return trips.delay_change_along_trip(star_at(spark, folder), month)


def trip_end_to_end_delay(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return trips.trip_end_to_end_delay(star_at(spark, folder), month)


def latest_version_route_report(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return trips.latest_version_route_report(star_at(spark, folder), month)


# Loading and merging ---------------------------------------------------------------


def fact_files(folder: str) -> str:
    """The fact's files in a star folder, as a path or glob a file source accepts."""
    return f"{folder.rstrip('/')}/timepoint_adherence*.parquet"


def adherence_batch_load(spark: SparkSession, folder: str, into: str | None = None) -> DataFrame:
    root = into or run_dir(spark, "adherence_batch_load", folder)
    star = star_at(spark, folder)
    return loading.batch_load(spark, fact_files(folder), star.dates, f"{root}/table")


def adherence_latest_merge(spark: SparkSession, folder: str, into: str | None = None) -> DataFrame:
    root = into or run_dir(spark, "adherence_latest_merge", folder)
    table = loading.LatestTable(spark, f"{root}/table")
    return table.merge(loading.read_fact_files(spark, fact_files(folder)))


def adherence_key_repair(spark: SparkSession, folder: str, into: str | None = None) -> DataFrame:
    root = into or run_dir(spark, "adherence_key_repair", folder)
    repaired = repair.with_repaired_keys(star_at(spark, folder))
    repaired.write.mode("errorifexists").parquet(f"{root}/repaired")
    written = spark.read.schema(repaired.schema).parquet(f"{root}/repaired")
    return written.select("DepartureId", "LoadedAt", *repair.KEYS, "repaired")


def nightly_load_report_refresh(spark: SparkSession, folder: str, into: str | None = None) -> DataFrame:
    root = into or run_dir(spark, "nightly_load_report_refresh", folder)
    figures = nightly.NightlyFigures(spark, root)
    figures.take_in(star_at(spark, folder))
    return figures.figures()


# Streams ---------------------------------------------------------------------------


def adherence_stream_ingest(spark: SparkSession, folder: str, into: str | None = None) -> DataFrame:
    root = into or run_dir(spark, "adherence_stream_ingest", folder)
    star = star_at(spark, folder)
    rows = ingest.with_service_month(star, stream_sources.fact_stream(spark, fact_files(folder)))
    sinks.run_to_end(sinks.append_to_files(rows, f"{root}/table", f"{root}/checkpoint", ["ServiceMonth"]))
    return ingest.read_ingested(spark, f"{root}/table")


def stream_dedup_departures(spark: SparkSession, folder: str, into: str | None = None) -> DataFrame:
    root = into or run_dir(spark, "stream_dedup_departures", folder)
    stream = stream_sources.fact_stream(spark, fact_files(folder))
    sinks.run_to_end(ingest.store_versions(stream, f"{root}/table", f"{root}/checkpoint"))
    return ingest.read_versions(spark, f"{root}/table")


def stream_daily_route_counts(spark: SparkSession, folder: str, into: str | None = None) -> DataFrame:
    root = into or run_dir(spark, "stream_daily_route_counts", folder)
    star = star_at(spark, folder)
    counts = counters.daily_route_counts(star, stream_sources.fact_stream(spark, fact_files(folder)))
    sinks.run_to_end(sinks.update_rows(counts, f"{root}/table", f"{root}/checkpoint"))
    return counters.read_daily_route_counts(spark, f"{root}/table")


def stream_late_alerts(spark: SparkSession, folder: str, into: str | None = None) -> DataFrame:
    root = into or run_dir(spark, "stream_late_alerts", folder)
    star = star_at(spark, folder)
    stream = stream_sources.fact_stream(spark, fact_files(folder))
    sinks.run_to_end(counters.start_late_alerts(star, stream, root, compact_every=10))
    return counters.read_late_alerts(spark, root)


def stream_operator_month_counts(spark: SparkSession, folder: str, into: str | None = None) -> DataFrame:
    root = into or run_dir(spark, "stream_operator_month_counts", folder)
    star = star_at(spark, folder)
    counts = counters.operator_month_counts(star, stream_sources.fact_stream(spark, fact_files(folder)))
    sinks.run_to_end(sinks.update_rows(counts, f"{root}/table", f"{root}/checkpoint"))
    return counters.read_month_counts(spark, f"{root}/table")


def club_month_to_date_projection(
    spark: SparkSession, folder: str, through: str = "2023-11-15", into: str | None = None
) -> DataFrame:
    root = into or run_dir(spark, "club_month_to_date_projection", folder)
    counts = counters.operator_day_counts(star_at(spark, folder), stream_sources.fact_stream(spark, fact_files(folder)))
    sinks.run_to_end(sinks.update_rows(counts, f"{root}/table", f"{root}/checkpoint"))
    return counters.read_club_projection(spark, f"{root}/table", dt.date.fromisoformat(through))


# Models ----------------------------------------------------------------------------


def operator_effect_adjusted_otp(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return models.operator_effect_adjusted_otp(star_at(spark, folder), month)


def late_departure_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.late_departure_model(
        star_at(spark, folder), ("2023-07-01", "2023-11-01"), ("2023-11-01", "2024-01-01")
    )


def variance_forecast_route_hour(spark: SparkSession, folder: str) -> DataFrame:
    return models.variance_forecast_route_hour(star_at(spark, folder), ("2023-07-01", "2023-12-01"), "2023-12")


def route_cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return models.route_cluster_profiles(star_at(spark, folder), k=4)


# Single steps ----------------------------------------------------------------------


def scan_star_tables(spark: SparkSession, folder: str) -> DataFrame:
    return steps.star_overview(star_at(spark, folder))


def sink_csv_minimal(
    spark: SparkSession, folder: str, month: str = DEFAULT_MONTH, into: str | None = None
) -> DataFrame:
    rows = base.classified_departures(star_at(spark, folder), month)
    return exports.csv_round_trip(rows, into or run_dir(spark, "sink_csv_minimal", folder), "minimal")


def sink_csv_quoted(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH, into: str | None = None) -> DataFrame:
    rows = monthly.operator_otp(star_at(spark, folder), month)
    return exports.csv_round_trip(rows, into or run_dir(spark, "sink_csv_quoted", folder), "quoted")


def sink_period_stamped(spark: SparkSession, folder: str, into: str | None = None) -> DataFrame:
    out = into or job_dir(spark, "sink_period_stamped", folder)
    return exports.export_route_reports_by_month(star_at(spark, folder), out)


def filter_date_range(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return steps.days_of_month(star_at(spark, folder), month)


def filter_in_service(spark: SparkSession, folder: str) -> DataFrame:
    return steps.in_service_facts(star_at(spark, folder))


def filter_measured(spark: SparkSession, folder: str) -> DataFrame:
    return steps.measured_facts(star_at(spark, folder))


def filter_group_thresholds(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return steps.club_groups(star_at(spark, folder), month)


def project_exclude_columns(spark: SparkSession, folder: str) -> DataFrame:
    return steps.without_geometry(star_at(spark, folder).fact)


def project_dimension_columns(spark: SparkSession, folder: str) -> DataFrame:
    return star_at(spark, folder).users.select("UserKey", "LogonID", "UserReportLabel")


def project_rename_reorder(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return steps.club_as_shown(star_at(spark, folder), month)


def classify_departures(spark: SparkSession, folder: str) -> DataFrame:
    return steps.classify_all(star_at(spark, folder))


def project_total_label(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return steps.total_row(star_at(spark, folder), month)


def semi_join_two_periods(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return steps.without_geometry(steps.facts_of_months(star_at(spark, folder), month, months_back=1))


def semi_join_period(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return steps.facts_of_months(star_at(spark, folder), month)


def left_join_pattern(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return steps.facts_with_pattern(star_at(spark, folder), month)


def inner_join_dimensions(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return steps.classified_known(star_at(spark, folder), month)


def agg_all_dates_present(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return steps.all_dates_present(star_at(spark, folder), month)


def sort_operators(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return steps.operators_sorted(star_at(spark, folder), month)


def sort_routes(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return steps.routes_sorted(star_at(spark, folder), month)


def union_routes_total(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return monthly.routes_with_total(star_at(spark, folder), month)


def date_calendar_spine(spark: SparkSession, folder: str) -> DataFrame:
    return steps.calendar_spine(star_at(spark, folder), "2023-07", "2023-12")


def string_period_label(spark: SparkSession, folder: str) -> DataFrame:
    return steps.period_labels(star_at(spark, folder))


def report_by_period(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return steps.operator_report_by_period(star_at(spark, folder), month)


# Planning --------------------------------------------------------------------------


def otp_change_decomposition(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return planning.otp_change_decomposition(star_at(spark, folder), month)


def service_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    return planning.service_change_impact(star_at(spark, folder))


def schedule_retiming_advice(spark: SparkSession, folder: str) -> DataFrame:
    return planning.schedule_retiming_advice(star_at(spark, folder))


def delay_carryover_between_trips(spark: SparkSession, folder: str) -> DataFrame:
    return planning.delay_carryover_between_trips(star_at(spark, folder))


def route_otp_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return shifts.route_otp_shifts(star_at(spark, folder))


# Riders ----------------------------------------------------------------------------


def timepoint_registry(spark: SparkSession, folder: str) -> DataFrame:
    return riders.timepoint_registry(star_at(spark, folder))


def missed_connections(spark: SparkSession, folder: str) -> DataFrame:
    return riders.missed_connections(star_at(spark, folder))


def downstream_delay_prediction(spark: SparkSession, folder: str) -> DataFrame:
    return riders.downstream_delay_prediction(star_at(spark, folder))


# Service quality -------------------------------------------------------------------


def club_near_misses(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return service.club_near_misses(star_at(spark, folder), month)


def segment_running_time(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return service.segment_running_time(star_at(spark, folder), month)


def headway_regularity(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return service.headway_regularity(star_at(spark, folder), month)


def terminal_departure_otp(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return service.terminal_departure_otp(star_at(spark, folder), month)
