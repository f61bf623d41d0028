"""Catalogue of the named jobs and of the reference SQL that states what a
job returns (DuckDB dialect, tables registered as views by name).

Used by the command line (``python -m wharf``) and the tests."""

from __future__ import annotations

from wharf.plans import changefeed_jobs as cj
from wharf.plans import deploy_jobs as dj
from wharf.plans import graph_jobs as gj
from wharf.plans import replay_jobs as rp
from wharf.plans import runs_jobs as rj
from wharf.plans import snapshot_jobs as sj
from wharf.streaming import jobs as st

JOBS = {
    "resolve_environment_settings": dj.resolve_environment_settings_job,
    "deploy_validation_report": dj.deploy_validation_report,
    "missing_source_directories": dj.missing_source_directories,
    "shared_workspace_conflicts": dj.shared_workspace_conflicts,
    "scope_coverage": dj.scope_coverage,
    "deploy_environment_actions": dj.deploy_environment_actions,
    "deploy_environment_summary": dj.deploy_environment_summary,
    "deploy_environment_release": dj.deploy_environment_release,
    "deploy_all_environments": dj.deploy_all_environments,
    "deploy_all_environment_actions": dj.deploy_all_environment_actions,
    "deploy_all_environment_summaries": dj.deploy_all_environment_summaries,
    "deploy_mode_matrix": dj.deploy_mode_matrix,
    "definition_drift": dj.definition_drift,
    "revision_regressions": dj.revision_regressions,
    "unbound_reports": dj.unbound_reports,
    "release_payload_diff": dj.release_payload_diff,
    "workspace_history_merge": dj.workspace_history_merge,
    "upsert_published_table": dj.upsert_published_table,
    "environment_promotion_gap": dj.environment_promotion_gap,
    "dedupe_commit_events": cj.dedupe_commit_events,
    "late_commit_events": cj.late_commit_events,
    "latest_definitions_from_commits": cj.latest_definitions_from_commits,
    "snapshot_as_of_time": cj.snapshot_as_of_time,
    "refresh_source_snapshot": cj.refresh_source_snapshot,
    "item_version_history": cj.item_version_history,
    "change_activity_daily": cj.change_activity_daily,
    "change_activity_cube": cj.change_activity_cube,
    "item_change_intervals": cj.item_change_intervals,
    "running_item_count": cj.running_item_count,
    "top_changed_items": cj.top_changed_items,
    "author_sessions": cj.author_sessions,
    "change_volume_outliers": cj.change_volume_outliers,
    "approx_distinct_authors": cj.approx_distinct_authors,
    "approx_top_changed_items": cj.approx_top_changed_items,
    "run_duration_stats": rj.run_duration_stats,
    "run_failure_rate_weekly": rj.run_failure_rate_weekly,
    "agent_failure_rates": rj.agent_failure_rates,
    "runs_per_weekday_hour": rj.runs_per_weekday_hour,
    "unknown_environment_runs": rj.unknown_environment_runs,
    "runs_without_known_commit": rj.runs_without_known_commit,
    "approx_run_duration_percentiles": rj.approx_run_duration_percentiles,
    "failure_streaks": rj.failure_streaks,
    "failure_suspect_commits": rj.failure_suspect_commits,
    "overlapping_runs": rj.overlapping_runs,
    "commit_to_deploy_latency": rj.commit_to_deploy_latency,
    "commit_wait_curve": rj.commit_wait_curve,
    "stale_environments": rj.stale_environments,
    "incremental_changes_since_last_deploy": rj.incremental_changes_since_last_deploy,
    "latest_source_revision": sj.latest_source_revision,
    "source_duplicate_identities": sj.source_duplicate_identities,
    "current_duplicate_identities": sj.current_duplicate_identities,
    "definition_size_by_type": sj.definition_size_by_type,
    "approx_definition_size_percentiles": sj.approx_definition_size_percentiles,
    "item_environment_spread": sj.item_environment_spread,
    "workspace_inventory_rollup": sj.workspace_inventory_rollup,
    "unmanaged_workspace_items": sj.unmanaged_workspace_items,
    "items_unknown_to_source_control": sj.items_unknown_to_source_control,
    "display_name_conflicts": sj.display_name_conflicts,
    "malformed_definitions": sj.malformed_definitions,
    "definition_parts": sj.definition_parts,
    "definition_field_mismatch": sj.definition_field_mismatch,
    "embedded_secret_scan": sj.embedded_secret_scan,
    "quarantine_bad_source_rows": sj.quarantine_bad_source_rows,
    "dependency_levels": gj.dependency_levels,
    "dependency_cycles": gj.dependency_cycles,
    "transitive_dependents": gj.transitive_dependents,
    "near_duplicate_definitions": sj.near_duplicate_definitions,
    "predict_run_failure": rj.predict_run_failure,
    "stream_latest_definitions": st.stream_latest_definitions,
    "stream_hourly_change_counts": st.stream_hourly_change_counts,
    "stream_run_status_latest": st.stream_run_status_latest,
    "stream_commit_run_matches": st.stream_commit_run_matches,
    "deploy_on_run_stream": st.deploy_on_run_stream,
    "replay_successful_runs": rp.replay_successful_runs,
    "deploy_release_history": rp.deploy_release_history,
    "renamed_items": dj.renamed_items,
    "merge_workspace_edits": dj.merge_workspace_edits,
    "pending_change_impact": gj.pending_change_impact,
    "publish_waves": gj.publish_waves,
}

REFERENCE_SQL = {
    "resolve_environment_settings": dj.RESOLVED_SETTINGS_SQL,
    "deploy_validation_report": dj.DEPLOY_VALIDATION_REPORT_SQL,
    "missing_source_directories": dj.MISSING_SOURCE_DIRECTORIES_SQL,
    "shared_workspace_conflicts": dj.SHARED_WORKSPACE_CONFLICTS_SQL,
    "scope_coverage": dj.SCOPE_COVERAGE_SQL,
    "deploy_environment_actions": dj.DEPLOY_ENVIRONMENT_ACTIONS_SQL,
    "deploy_environment_summary": dj.DEPLOY_ENVIRONMENT_SUMMARY_SQL,
    "deploy_environment_release": dj.DEPLOY_ENVIRONMENT_RELEASE_SQL,
    "deploy_all_environments": dj.DEPLOY_ALL_ENVIRONMENTS_SQL,
    "deploy_all_environment_actions": dj.DEPLOY_ALL_ENVIRONMENT_ACTIONS_SQL,
    "deploy_all_environment_summaries": dj.DEPLOY_ALL_ENVIRONMENT_SUMMARIES_SQL,
    "deploy_mode_matrix": dj.DEPLOY_MODE_MATRIX_SQL,
    "definition_drift": dj.DEFINITION_DRIFT_SQL,
    "revision_regressions": dj.REVISION_REGRESSIONS_SQL,
    "unbound_reports": dj.UNBOUND_REPORTS_SQL,
    "release_payload_diff": dj.RELEASE_PAYLOAD_DIFF_SQL,
    "workspace_history_merge": dj.WORKSPACE_HISTORY_MERGE_SQL,
    "upsert_published_table": dj.UPSERT_PUBLISHED_TABLE_SQL,
    "dedupe_commit_events": cj.DEDUPE_COMMIT_EVENTS_SQL,
    "late_commit_events": cj.LATE_COMMIT_EVENTS_SQL,
    "latest_definitions_from_commits": cj.LATEST_DEFINITIONS_FROM_COMMITS_SQL,
    "snapshot_as_of_time": cj.SNAPSHOT_AS_OF_TIME_SQL,
    "refresh_source_snapshot": cj.REFRESH_SOURCE_SNAPSHOT_SQL,
    "item_version_history": cj.ITEM_VERSION_HISTORY_SQL,
    "change_activity_daily": cj.CHANGE_ACTIVITY_DAILY_SQL,
    "change_activity_cube": cj.CHANGE_ACTIVITY_CUBE_SQL,
    "item_change_intervals": cj.ITEM_CHANGE_INTERVALS_SQL,
    "running_item_count": cj.RUNNING_ITEM_COUNT_SQL,
    "top_changed_items": cj.TOP_CHANGED_ITEMS_SQL,
    "author_sessions": cj.AUTHOR_SESSIONS_SQL,
    "change_volume_outliers": cj.CHANGE_VOLUME_OUTLIERS_SQL,
    "run_duration_stats": rj.RUN_DURATION_STATS_SQL,
    "run_failure_rate_weekly": rj.RUN_FAILURE_RATE_WEEKLY_SQL,
    "agent_failure_rates": rj.AGENT_FAILURE_RATES_SQL,
    "runs_per_weekday_hour": rj.RUNS_PER_WEEKDAY_HOUR_SQL,
    "unknown_environment_runs": rj.UNKNOWN_ENVIRONMENT_RUNS_SQL,
    "runs_without_known_commit": rj.RUNS_WITHOUT_KNOWN_COMMIT_SQL,
    "failure_streaks": rj.FAILURE_STREAKS_SQL,
    "failure_suspect_commits": rj.FAILURE_SUSPECT_COMMITS_SQL,
    "overlapping_runs": rj.OVERLAPPING_RUNS_SQL,
    "commit_to_deploy_latency": rj.COMMIT_TO_DEPLOY_LATENCY_SQL,
    "commit_wait_curve": rj.COMMIT_WAIT_CURVE_SQL,
    "stale_environments": rj.STALE_ENVIRONMENTS_SQL,
    "incremental_changes_since_last_deploy": rj.INCREMENTAL_CHANGES_SINCE_LAST_DEPLOY_SQL,
    "latest_source_revision": sj.LATEST_SOURCE_REVISION_SQL,
    "source_duplicate_identities": sj.SOURCE_DUPLICATE_IDENTITIES_SQL,
    "current_duplicate_identities": sj.CURRENT_DUPLICATE_IDENTITIES_SQL,
    "definition_size_by_type": sj.DEFINITION_SIZE_BY_TYPE_SQL,
    "item_environment_spread": sj.ITEM_ENVIRONMENT_SPREAD_SQL,
    "workspace_inventory_rollup": sj.WORKSPACE_INVENTORY_ROLLUP_SQL,
    "unmanaged_workspace_items": sj.UNMANAGED_WORKSPACE_ITEMS_SQL,
    "items_unknown_to_source_control": sj.ITEMS_UNKNOWN_TO_SOURCE_CONTROL_SQL,
    "display_name_conflicts": sj.DISPLAY_NAME_CONFLICTS_SQL,
    "malformed_definitions": sj.MALFORMED_DEFINITIONS_SQL,
    "embedded_secret_scan": sj.EMBEDDED_SECRET_SCAN_SQL,
    "definition_parts": sj.DEFINITION_PARTS_SQL,
    "definition_field_mismatch": sj.DEFINITION_FIELD_MISMATCH_SQL,
    "quarantine_bad_source_rows": sj.QUARANTINE_BAD_SOURCE_ROWS_SQL,
    "stream_latest_definitions": cj.LATEST_DEFINITIONS_FROM_COMMITS_SQL,
    "stream_hourly_change_counts": st.STREAM_HOURLY_CHANGE_COUNTS_SQL,
    "stream_run_status_latest": st.STREAM_RUN_STATUS_LATEST_SQL,
    "stream_commit_run_matches": st.STREAM_COMMIT_RUN_MATCHES_SQL,
    "deploy_on_run_stream": st.DEPLOY_ON_RUN_STREAM_SQL,
    "environment_promotion_gap": dj.ENVIRONMENT_PROMOTION_GAP_SQL,
}
