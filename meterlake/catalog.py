"""Registry of built-in queries by name. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from meterlake.analytics import (
    demand,
    episodes,
    fleet,
    listings,
    peers,
    quality,
    requests,
    trends,
    usage,
)
from meterlake.models import faults, forecast, heater, load_shapes
from meterlake.plans import (
    consumption,
    datasets,
    end_to_end,
    hourly_energy,
    publishing,
    readings,
    registry,
    retention,
    rollup,
    topic_audit,
)
from meterlake.streaming import ingest, meters, monitoring, rollups

_QUERY_FUNCTIONS = (
    datasets.dataset_load,
    datasets.dataset_file_check,
    datasets.dataset_bad_lines,
    consumption.consumption_change_merge,
    consumption.consumption_change_outcomes,
    publishing.replay_publish,
    publishing.replay_report,
    publishing.replay_corrections,
    publishing.upload_publish,
    publishing.upload_report,
    publishing.readings_republish,
    topic_audit.message_rejects,
    topic_audit.topic_store_reconcile,
    rollup.rollup_nightly,
    rollup.rollup_incremental,
    rollup.rollup_repair_after_deletes,
    rollup.rollup_verify,
    rollup.rollup_drift_audit,
    rollup.quarter_hour_resample,
    readings.readings_delete,
    readings.readings_purge_all,
    readings.readings_dedup,
    readings.readings_range_export,
    retention.readings_retention,
    hourly_energy.validated_hourly_energy,
    registry.meter_register,
    registry.meter_rename,
    registry.meter_registry_apply,
    registry.meter_request_outcomes,
    registry.meter_delete_cascade,
    end_to_end.files_to_daily_rollup,
    ingest.stream_ingest,
    ingest.ingest_with_meter_deletes,
    ingest.stream_dedup,
    rollups.stream_daily_rollup,
    rollups.stream_hourly_close,
    rollups.stream_sliding_load,
    meters.stream_meter_state,
    meters.stream_peak_alerts,
    meters.stream_reporting_sessions,
    monitoring.stream_topic_health,
    monitoring.stream_lateness,
    usage.daily_averages,
    usage.peak_hour,
    usage.category_totals,
    usage.hourly_profile,
    usage.category_shares,
    requests.rollup_serve,
    requests.request_daily_averages,
    requests.request_peaks_and_categories,
    requests.readings_page_requests,
    requests.request_batch_serve,
    listings.reading_lookup,
    listings.consumption_lookup,
    listings.meter_lookup,
    listings.readings_page,
    listings.consumption_page,
    listings.consumption_range_pages,
    listings.rollup_listing,
    listings.meter_directory,
    listings.unregistered_meters,
    quality.readings_quality_report,
    quality.reading_gaps,
    quality.daily_completeness,
    quality.zero_fill_bias,
    quality.consumption_profile,
    quality.consumption_gap_fill,
    quality.request_window_check,
    episodes.stuck_meter_runs,
    episodes.voltage_excursions,
    episodes.appliance_runs,
    demand.rolling_demand_peak,
    demand.load_duration_profile,
    demand.voltage_load_fit,
    demand.power_factor_daily,
    fleet.fleet_load_curve,
    fleet.coincident_peak_shares,
    fleet.top_consumers_monthly,
    fleet.approx_power_quantiles,
    fleet.approx_active_meters,
    fleet.heavy_hitter_keys,
    trends.rollup_period_totals,
    trends.week_over_week,
    trends.unusual_days,
    trends.load_level_shifts,
    trends.smoothed_daily_load,
    peers.similar_meters,
    peers.meter_copy_groups,
    load_shapes.load_shape_clusters,
    forecast.next_day_forecast,
    heater.heater_disaggregation,
    faults.faulty_meter_scores,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query for query in _QUERY_FUNCTIONS
}
