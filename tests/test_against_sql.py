"""Each report equals its expected SQL, run by DuckDB over the same tables."""

import pytest

from support import as_bag, duck, tables
from logsift.operators import brief, detections, digest, incidents, ingest, labels, reports
from logsift.operators import tables as table_ops
from logsift.operators import curate
from logsift.plans import flows, jobs

CASES = {
    "stage_file_manifest": (jobs.stage_file_manifest, ingest.STAGE_FILE_MANIFEST_SQL),
    "load_reconciliation": (jobs.load_reconciliation, reports.LOAD_RECONCILIATION_SQL),
    "raw_duplicate_loads": (jobs.raw_duplicate_loads, reports.RAW_DUPLICATE_LOADS_SQL),
    "epoch_to_event_time": (jobs.epoch_to_event_time, reports.EPOCH_TO_EVENT_TIME_SQL),
    "raw_row_count": (jobs.raw_row_count, reports.RAW_ROW_COUNT_SQL),
    "raw_sourcetype_counts": (jobs.raw_sourcetype_counts, reports.RAW_SOURCETYPE_COUNTS_SQL),
    "latest_raw_events": (jobs.latest_raw_events, reports.LATEST_RAW_EVENTS_SQL),
    "curated_row_count": (jobs.curated_row_count, reports.CURATED_ROW_COUNT_SQL),
    "suspicious_status_trend": (jobs.suspicious_status_trend, reports.SUSPICIOUS_STATUS_TREND_SQL),
    "status_trend_for_days": (jobs.status_trend_for_days, reports.STATUS_TREND_FOR_DAYS_SQL),
    "top_source_ips": (jobs.top_source_ips, reports.TOP_SOURCE_IPS_SQL),
    "latency_p95_by_sourcetype": (jobs.latency_p95_by_sourcetype, reports.LATENCY_P95_BY_SOURCETYPE_SQL),
    "latest_events_per_host": (jobs.latest_events_per_host, reports.LATEST_EVENTS_PER_HOST_SQL),
    "hourly_counts_by_sourcetype": (jobs.hourly_counts_by_sourcetype, reports.HOURLY_COUNTS_BY_SOURCETYPE_SQL),
    "render_event_text": (jobs.render_event_text, digest.RENDER_EVENT_TEXT_SQL),
    "incident_summary_digest": (jobs.incident_summary_digest, digest.INCIDENT_SUMMARY_DIGEST_SQL),
    "summary_by_sourcetype_digest": (jobs.summary_by_sourcetype_digest, digest.SUMMARY_BY_SOURCETYPE_DIGEST_SQL),
    "classify_events_rules": (jobs.classify_events_rules, labels.CLASSIFY_EVENTS_RULES_SQL),
    "latest_classified_events": (jobs.latest_classified_events, labels.LATEST_CLASSIFIED_EVENTS_SQL),
    "threat_mix": (jobs.threat_mix, labels.THREAT_MIX_SQL),
    "threat_mix_hourly": (jobs.threat_mix_hourly, labels.THREAT_MIX_HOURLY_SQL),
    "event_template_counts": (jobs.event_template_counts, digest.EVENT_TEMPLATE_COUNTS_SQL),
    "failed_logins_by_user": (jobs.failed_logins_by_user, detections.FAILED_LOGINS_BY_USER_SQL),
    "brute_force_windows": (jobs.brute_force_windows, detections.BRUTE_FORCE_WINDOWS_SQL),
    "rate_abuse_hours": (jobs.rate_abuse_hours, detections.RATE_ABUSE_HOURS_SQL),
    "new_ip_for_user": (jobs.new_ip_for_user, detections.NEW_IP_FOR_USER_SQL),
    "user_sessions": (jobs.user_sessions, detections.USER_SESSIONS_SQL),
    "silent_hosts": (jobs.silent_hosts, detections.SILENT_HOSTS_SQL),
    "spray_then_signin": (jobs.spray_then_signin, incidents.SPRAY_THEN_SIGNIN_SQL),
    "incident_cases": (jobs.incident_cases, incidents.INCIDENT_CASES_SQL),
    "daily_security_brief": (jobs.daily_security_brief, brief.DAILY_SECURITY_BRIEF_SQL),
    "exfiltration_outliers": (jobs.exfiltration_outliers, detections.EXFILTRATION_OUTLIERS_SQL),
    "hourly_volume_anomalies": (jobs.hourly_volume_anomalies, detections.HOURLY_VOLUME_ANOMALIES_SQL),
    "ip_first_last_seen": (jobs.ip_first_last_seen, reports.IP_FIRST_LAST_SEEN_SQL),
    "error_rate_by_uri": (jobs.error_rate_by_uri, reports.ERROR_RATE_BY_URI_SQL),
    "distinct_users_per_ip": (jobs.distinct_users_per_ip, reports.DISTINCT_USERS_PER_IP_SQL),
    "latency_quantiles_by_host": (jobs.latency_quantiles_by_host, reports.LATENCY_QUANTILES_BY_HOST_SQL),
    "bytes_out_daily_by_user": (jobs.bytes_out_daily_by_user, reports.BYTES_OUT_DAILY_BY_USER_SQL),
    "dedupe_curated_events": (jobs.dedupe_curated_events, table_ops.DEDUPE_CURATED_EVENTS_SQL),
    "event_counts_rollup": (jobs.event_counts_rollup, reports.EVENT_COUNTS_ROLLUP_SQL),
    "severity_mix_by_index": (jobs.severity_mix_by_index, reports.SEVERITY_MIX_BY_INDEX_SQL),
    "top_talkers_bytes": (jobs.top_talkers_bytes, reports.TOP_TALKERS_BYTES_SQL),
    "ingest_lag_report": (jobs.ingest_lag_report, reports.INGEST_LAG_REPORT_SQL),
    "rule_label_agreement": (jobs.rule_label_agreement, labels.RULE_LABEL_AGREEMENT_SQL),
    "analyst_label_conflicts": (jobs.analyst_label_conflicts, labels.ANALYST_LABEL_CONFLICTS_SQL),
    "late_arrivals_by_hour": (jobs.late_arrivals_by_hour, reports.LATE_ARRIVALS_BY_HOUR_SQL),
    "end_to_end_status_trend": (jobs.end_to_end_status_trend, reports.END_TO_END_STATUS_TREND_SQL),
    "curate_raw_events": (jobs.curate_raw_events, curate.CURATE_RAW_EVENTS_SQL),
    "variant_path_extract": (jobs.variant_path_extract, curate.VARIANT_PATH_EXTRACT_SQL),
    "replace_and_append_curated": (jobs.replace_and_append_curated, flows.REPLACE_AND_APPEND_CURATED_SQL),
    "curated_daily_partitions": (jobs.curated_daily_partitions, flows.CURATED_DAILY_PARTITIONS_SQL),
    "envelope_round_trip_check": (jobs.envelope_round_trip_check, flows.ENVELOPE_ROUND_TRIP_CHECK_SQL),
}


_DUCK_TYPES = {
    "BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz", "DATE": "date",
    "DOUBLE": "double", "BOOLEAN": "boolean",
}


def _duck_type(t: str) -> str:
    t = str(t)
    if t.startswith("DECIMAL"):
        return t.lower().replace(" ", "")
    if t.endswith("[]"):
        return f"array<{_duck_type(t[:-2])}>"
    if t.startswith("STRUCT("):
        inner = t[len("STRUCT("):-1]
        fields = []
        for part in inner.split(", "):
            name, typ = part.split(" ", 1)
            fields.append(f"{name.strip(chr(34))}:{_duck_type(typ)}")
        return "struct<" + ",".join(fields) + ">"
    return _DUCK_TYPES.get(t, t)


@pytest.mark.parametrize("name", sorted(CASES))
def test_column_types_match_sql(spark, name):
    job, sql = CASES[name]
    path = tables("sf0.001")
    got = [f.dataType.simpleString() for f in job(spark, path).schema.fields]
    relation = duck(path).sql(sql)
    assert got == [_duck_type(t) for t in relation.types]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    path = tables(folder)
    got = job(spark, path)
    expected = duck(path).execute(sql)
    expected_cols = [d[0] for d in expected.description]
    assert got.columns == expected_cols
    assert as_bag(got.collect()) == as_bag(expected.fetchall())


def test_ordered_reports_keep_their_order(spark):
    path = tables("odd")
    for job, sql in [CASES["suspicious_status_trend"], CASES["top_source_ips"], CASES["threat_mix"],
                     CASES["raw_sourcetype_counts"], CASES["latency_p95_by_sourcetype"]]:
        got = [tuple(r) for r in job(spark, path).collect()]
        expected = duck(path).execute(sql).fetchall()
        assert [tuple(map(str, r)) for r in got] == [tuple(map(str, r)) for r in expected]
