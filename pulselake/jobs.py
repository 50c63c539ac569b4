"""Job registry. Each job takes ``(spark, data_dir)`` plus optional parameters and returns a DataFrame."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from pulselake.plans.collector import search
from pulselake.plans.governance import (
    exposure,
    lineage,
    message_audits,
    profiles,
    provenance,
    quality,
    table_audits,
)
from pulselake.plans.learning import forecast, imputation
from pulselake.plans.models import (
    daily,
    facts,
    hot,
    issues,
    languages,
    repositories,
    snapshots,
    staging,
    stars,
    trends,
)
from pulselake.plans.operations import (
    bootstrap,
    housekeeping,
    marts,
    next_load,
    nightly,
)
from pulselake.plans.serving import dashboard, history, rankings
from pulselake.streaming import (
    alarms,
    boards,
    dedup,
    enrich,
    feed,
    ingest,
    layers,
    matching,
    serving,
    sql_delivery,
    star_log,
    windows,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        search.collect_search_responses,
        search.detail_fetch_targets,
        search.search_poll_health,
        lineage.lineage_latest_edges,
        lineage.lineage_impact_closure,
        lineage.lineage_rebuild_order,
        lineage.lineage_stale_tables,
        exposure.failing_check_exposure,
        message_audits.late_message_audit,
        message_audits.message_decode_audit,
        message_audits.consumer_lag_check,
        profiles.approx_distinct_repos,
        profiles.approx_latency_percentiles,
        profiles.approx_column_profile,
        provenance.derived_row_provenance,
        quality.staging_quality_checks,
        quality.freshness_check,
        quality.quality_log_summary,
        quality.hot_quality_checks,
        table_audits.record_id_audit,
        table_audits.crawl_batch_audit,
        table_audits.hot_cold_reconciliation,
        table_audits.trace_source_batches,
        forecast.star_count_forecast,
        imputation.language_imputation,
        daily.daily_agg_late_backfill,
        facts.fact_repo_hourly,
        facts.fact_repo_intraday,
        hot.hot_load_constraints,
        hot.hot_bucketed_layout,
        issues.issue_latest_state,
        issues.daily_agg_issue_metrics,
        languages.dim_language,
        languages.dim_language_incremental,
        repositories.dim_repo,
        repositories.dim_repo_scd1,
        repositories.upsert_url_only,
        snapshots.dwd_snapshot_merge,
        snapshots.snapshot_diff,
        snapshots.snapshot_write_changelog,
        staging.stg_repo_daily,
        staging.daily_peak_observation,
        stars.stars_changelog,
        stars.star_increments,
        trends.ads_language_trend,
        trends.ads_global_metrics,
        trends.topic_daily_trend,
        bootstrap.warehouse_bootstrap,
        housekeeping.hot_partition_expiry,
        housekeeping.layer_retention,
        housekeeping.ods_compaction,
        housekeeping.storage_reclaim_run,
        marts.marts_batch_run,
        next_load.load_after_retention_run,
        nightly.nightly_batch_run,
        dashboard.dash_star_trend,
        dashboard.dash_language_distribution,
        dashboard.dash_top_repos,
        dashboard.dash_global_totals,
        history.cold_history_monthly,
        history.category_owner_rollup,
        history.tiered_star_history,
        rankings.top_gainers_global,
        rankings.top_gainers_per_language,
        rankings.top_gainers_five_minutes,
        rankings.repo_detail_latest,
        rankings.search_candidates,
        rankings.daily_rank_movers,
        alarms.stream_latency_alarms,
        boards.stream_gain_leaderboard,
        boards.stream_language_totals,
        dedup.stream_dedup_records,
        dedup.stream_dedup_within_watermark,
        enrich.stream_enrich_dimensions,
        feed.snapshot_feed_run,
        ingest.ods_ingest_stream,
        ingest.ods_detail_ingest_stream,
        layers.dwd_snapshot_stream,
        layers.dws_daily_agg_stream,
        layers.hot_hourly_stream,
        layers.realtime_layers_run,
        matching.stream_detail_match,
        serving.live_dashboard_run,
        serving.serving_refresh_run,
        sql_delivery.hot_sql_store_upsert,
        star_log.stream_stars_changelog,
        windows.stream_hourly_windows,
        windows.stream_five_minute_windows,
    )
}

# Streaming jobs that produce exactly the same table as a batch job and therefore share its SQL.
_BATCH_EQUIVALENTS = {star_log.stream_stars_changelog: stars.stars_changelog}


def equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of a job with default parameters, or None if it can't be expressed in SQL.

    The queries are stored next to each job's module and rely on DuckDB's default of NULLS LAST in both sort directions.
    """
    job = _BATCH_EQUIVALENTS.get(job, job)
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
