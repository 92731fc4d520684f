"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named for what it computes and reads the input tables by name
(views ``raw_events``, ``landing_files``, ``landing_lines``, ``refresh_runs``,
``quality_rules``).  Tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql`` from this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def _with_flags(select: str) -> str:
    return f"WITH flags AS ({load('rule_pass_flags')}\n)\n{select}"


def quality_reports() -> dict[str, str]:
    """Rule reports stated over the per-row rule flags."""
    return {
        "apply_quality_rules": _with_flags(
            "SELECT rule_name, layer, action, COUNT(*) AS rows_checked, COUNT(*) FILTER (WHERE ok) AS rows_passed, "
            "COUNT(*) FILTER (WHERE NOT ok) AS rows_failed FROM flags GROUP BY 1, 2, 3"),
        "quality_rule_violations": _with_flags(
            "SELECT rule_name, action, event_id, id, ingested_at, _metadata.file_path AS source_file "
            "FROM flags WHERE NOT ok"),
        "rule_failure_rate_by_day": _with_flags(
            "SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS event_date, rule_name, COUNT(*) AS rows_checked, "
            "COUNT(*) FILTER (WHERE NOT ok) AS rows_failed, "
            "CAST(COUNT(*) FILTER (WHERE NOT ok) AS DOUBLE) / COUNT(*) AS failure_rate FROM flags GROUP BY 1, 2"),
        "source_quality_scorecard": _with_flags(
            "SELECT payload.source AS source, COUNT(DISTINCT rid) AS rows, "
            "COUNT(DISTINCT rid) FILTER (WHERE event_id IS NULL AND id IS NULL) AS keyless_rows, "
            "COUNT(DISTINCT rid) FILTER (WHERE _rescued_data IS NOT NULL) AS rescued_rows, "
            "COUNT(DISTINCT rid) FILTER (WHERE layer = 'bronze' AND NOT ok) AS failing_rows FROM flags GROUP BY 1"),
        "raw_events_drop_rules": _with_flags(
            "SELECT event_id, id, payload, ts, _rescued_data, _metadata, ingested_at FROM flags "
            "GROUP BY ALL HAVING bool_and(ok OR NOT (layer = 'bronze' AND action = 'drop'))".replace(
                "GROUP BY ALL", "GROUP BY rid, event_id, id, payload, ts, _rescued_data, _metadata, ingested_at")),
    }


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL for every job whose result SQL states exactly."""
    same = ["daily_event_count", "daily_unique_events", "daily_counts_in_zone", "gold_daily_event_counts",
            "gold_from_latest_wins", "counts_by_source_daily", "key_growth_daily", "top_redelivered_keys",
            "file_redelivery_profile", "value_stats_by_source", "daily_volume_anomalies", "key_format_profile",
            "field_completeness_daily", "resolve_event_key", "event_version_history", "redelivery_changes",
            "fallback_key_collisions", "key_alias_groups", "drop_exact_repeats", "late_event_monitor",
            "hourly_event_windows", "sliding_event_windows", "source_activity_sessions", "stale_mtime_files",
            "overwritten_files_ignored", "duplicate_file_content", "refresh_freshness_by_run", "event_day_count_changes"]
    out = {n: load(n) for n in same}
    out["gold_daily_counts_ordered"] = load("gold_daily_event_counts")
    out["streaming_gold_counts"] = load("gold_daily_event_counts")
    out["ingest_json_lines"] = load("frozen_landing_rows")
    out["rescue_misfit_fields"] = load("misfit_paths_per_line")
    out["ingest_multiline_objects"] = load("multiline_object_rows")
    out["ingest_all_roots"] = (
        f"SELECT *, 'events' AS landing_root FROM ({load('frozen_landing_rows')})\nUNION ALL\n"
        f"SELECT *, 'objects' AS landing_root FROM ({load('multiline_object_rows')})")
    out["schema_drift_by_run"] = load("field_first_run_two_levels")
    out["infer_event_schema"] = load("inferred_leaf_types_two_levels")
    out["infer_schema_with_hints"] = load("inferred_leaf_types_with_hints")
    out.update(quality_reports())
    return out
