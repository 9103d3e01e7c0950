"""Jobs: one function per report or flow, taking ``(spark, tables_dir)``.

``tables_dir`` holds ``<table>.parquet`` for the tables a job reads:
``source_events``, ``raw_events``, ``curated_events``, ``stage_lines``,
``analyst_labels`` and ``threat_rules``.  Jobs that write put their output in a
fresh folder under ``config.work_root`` and return DataFrames read back from
it, so what they return is what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.config import new_run_dir
from logsift.functions import jsonpath
from logsift.functions.timefn import ntz_value
from logsift.operators import brief, classify, detections, digest, graph, incidents, ingest, labels, learn, profile, reports, sketches, standardize
from logsift.operators import tables as table_ops
from logsift.plans import flows
from logsift.sources.rawtable import FILE_BYTES, RawTable
from logsift.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---- export, staging and ingest ------------------------------------------------

def export_envelopes_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every source row as a JSON envelope line; return the lines read back from the files."""
    from logsift.sources.staging import list_files

    work = new_run_dir(spark, "export_envelopes_json")
    source = _t(spark, tables_dir, "source_events")
    flows.export_envelopes(source, f"{work}/envelopes")
    listing = list_files(spark, f"{work}/envelopes").agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes")).first()
    if listing["files"] == 0 and source.limit(1).count() > 0:
        raise RuntimeError("export wrote no files")
    return spark.read.text(f"{work}/envelopes").select(F.col("value").alias("envelope"))


def stage_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.stage_file_manifest(_t(spark, tables_dir, "stage_lines"))


def _ingest_staged(spark: SparkSession, tables_dir: str, job: str) -> RawTable:
    table = RawTable(spark, new_run_dir(spark, job) + "/raw")
    flows.load_lines(table, _t(spark, tables_dir, "stage_lines"))
    return table


def ingest_staged_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged files into a raw table with lineage; return its records."""
    return _ingest_staged(spark, tables_dir, "ingest_staged_json").records()


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged files; return the rejects written beside the raw table."""
    return _ingest_staged(spark, tables_dir, "quarantine_bad_records").rejects()


def ingest_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_status_report(_t(spark, tables_dir, "stage_lines"))


def unwrap_outer_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.unwrap_outer_arrays(_t(spark, tables_dir, "stage_lines"))


def staged_json_to_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files -> raw table (with rejects) -> curated table."""
    work = new_run_dir(spark, "staged_json_to_curated")
    table = RawTable(spark, f"{work}/raw")
    flows.load_lines(table, _t(spark, tables_dir, "stage_lines"))
    curated = flows.write_curated(table.records(), f"{work}/curated")
    flows.check_same_count(table.records(), curated, "curated table")
    return curated


def generate_events(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Synthetic source rows as many as ``source_events`` holds, over the day before its latest event."""
    from logsift.operators.generate import generate_events as generate

    stats = _t(spark, tables_dir, "source_events").agg(F.count(F.lit(1)).alias("n"), F.max("time_epoch").alias("t")).first()
    import datetime as dt

    latest = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(stats["t"] or 0))
    return generate(spark, int(stats["n"]), seed, latest)


# ---- raw table reports ----------------------------------------------------------

def raw_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.raw_row_count(_t(spark, tables_dir, "raw_events"))


def raw_sourcetype_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.raw_sourcetype_counts(_t(spark, tables_dir, "raw_events"))


def latest_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_raw_events(_t(spark, tables_dir, "raw_events"))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.load_reconciliation(_t(spark, tables_dir, "raw_events"))


def raw_duplicate_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.raw_duplicate_loads(_t(spark, tables_dir, "raw_events"))


def late_arrivals_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_arrivals_by_hour(_t(spark, tables_dir, "raw_events"))


def ingest_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ingest_lag_report(_t(spark, tables_dir, "raw_events"))


def raw_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.raw_schema_profile(_t(spark, tables_dir, "raw_events"))


def variant_path_extract(spark: SparkSession, tables_dir: str, path: str = "$.fields.http_status",
                         type_name: str = "bigint") -> DataFrame:
    """One typed value at a JSON path from every raw record, with its lineage."""
    raw = _t(spark, tables_dir, "raw_events")
    return raw.select("filename", "row_number",
                      jsonpath.typed_at(jsonpath.parse(F.col("raw")), path, type_name).alias("value"))


# ---- curation and table writes ------------------------------------------------------

def curate_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a curated table with the typed rows of every raw record."""
    raw = _t(spark, tables_dir, "raw_events")
    curated = flows.write_curated(raw, new_run_dir(spark, "curate_raw_events") + "/curated")
    flows.check_same_count(raw, curated, "curated table")
    return curated


def envelope_round_trip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_run_dir(spark, "envelope_round_trip_check")
    return flows.envelope_round_trip(_t(spark, tables_dir, "source_events"), work)


def epoch_to_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.epoch_to_event_time(_t(spark, tables_dir, "source_events"))


def replace_and_append_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_run_dir(spark, "replace_and_append_curated") + "/curated"
    return flows.replace_then_append(
        spark, _t(spark, tables_dir, "curated_events"), _t(spark, tables_dir, "source_events"), path
    )


def curated_daily_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_run_dir(spark, "curated_daily_partitions") + "/curated_by_day"
    flows.write_daily_partitions(_t(spark, tables_dir, "curated_events"), path)
    written = flows.read_daily_partitions(spark, path)
    return written.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def status_trend_for_days(spark: SparkSession, tables_dir: str, first_day: str = "2026-03-08",
                          last_day: str = "2026-03-14") -> DataFrame:
    """Store curated events by day; report the suspicious statuses of some days from those days alone."""
    path = new_run_dir(spark, "status_trend_for_days") + "/curated_by_day"
    flows.write_daily_partitions(_t(spark, tables_dir, "curated_events"), path)
    return reports.status_trend_for_days(flows.read_daily_partitions(spark, path), first_day, last_day)


def raw_table_compaction(spark: SparkSession, tables_dir: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite a raw table of many load batches into fewer, larger files; return its records afterwards."""
    table = RawTable(spark, new_run_dir(spark, "raw_table_compaction") + "/raw")
    table.take_over(_t(spark, tables_dir, "raw_events"))
    before = table.data_files()
    if table.compact(file_bytes) and table.data_files() > before:
        raise RuntimeError("compaction left more files than before")
    table.drop_superseded()
    return table.records()


def dedupe_curated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the curated table by its de-duplicated rows, only once they are completely written."""
    from logsift.sources.versioned import VersionedTable

    table = VersionedTable(spark, new_run_dir(spark, "dedupe_curated_events") + "/curated")
    table.adopt(f"{tables_dir.rstrip('/')}/curated_events.parquet")
    table.replace(table_ops.dedupe_events(table.read()))
    return table.read()


def end_to_end_status_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows -> JSON envelope files -> raw table -> curated table -> hourly suspicious statuses."""
    source = _t(spark, tables_dir, "source_events")
    curated, _ = flows.source_to_curated_via_json(source, new_run_dir(spark, "end_to_end_status_trend"))
    flows.check_same_count(source, curated, "curated table")
    return reports.suspicious_status_trend(curated)


# ---- curated reports -----------------------------------------------------------------

def _curated_report(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(_t(spark, tables_dir, "curated_events"))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


curated_row_count = _curated_report(reports.curated_row_count)
suspicious_status_trend = _curated_report(reports.suspicious_status_trend)
top_source_ips = _curated_report(reports.top_source_ips)
latency_p95_by_sourcetype = _curated_report(reports.latency_p95_by_sourcetype)
latency_p95_approx = _curated_report(reports.latency_p95_approx)
latest_events_per_host = _curated_report(reports.latest_events_per_host)
hourly_counts_by_sourcetype = _curated_report(reports.hourly_counts_by_sourcetype)
error_rate_by_uri = _curated_report(reports.error_rate_by_uri)
distinct_users_per_ip = _curated_report(reports.distinct_users_per_ip)
latency_quantiles_by_host = _curated_report(reports.latency_quantiles_by_host)
bytes_out_daily_by_user = _curated_report(reports.bytes_out_daily_by_user)
ip_first_last_seen = _curated_report(reports.ip_first_last_seen)
event_counts_rollup = _curated_report(reports.event_counts_rollup)
severity_mix_by_index = _curated_report(reports.severity_mix_by_index)
top_talkers_bytes = _curated_report(reports.top_talkers_bytes)
render_event_text = _curated_report(digest.render_event_text)
incident_summary_digest = _curated_report(digest.incident_summary_digest)
summary_by_sourcetype_digest = _curated_report(digest.summary_by_sourcetype_digest)
event_template_counts = _curated_report(digest.event_template_counts)
failed_logins_by_user = _curated_report(detections.failed_logins_by_user)
brute_force_windows = _curated_report(detections.brute_force_windows)
rate_abuse_hours = _curated_report(detections.rate_abuse_hours)
new_ip_for_user = _curated_report(detections.new_ip_for_user)
user_sessions = _curated_report(detections.user_sessions)
silent_hosts = _curated_report(detections.silent_hosts)
suspicious_uri_requests = _curated_report(detections.suspicious_uri_requests)
spray_then_signin = _curated_report(incidents.spray_then_signin)
incident_cases = _curated_report(incidents.incident_cases)
exfiltration_outliers = _curated_report(detections.exfiltration_outliers)
hourly_volume_anomalies = _curated_report(detections.hourly_volume_anomalies)
stratified_event_sample = _curated_report(table_ops.stratified_sample)
user_ip_components = _curated_report(graph.user_ip_components)


def approx_distinct_users_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep daily account sketches as a table partitioned by day, then merge them per address."""
    path = new_run_dir(spark, "approx_distinct_users_per_ip") + "/user_sketches"
    sketches = reports.daily_user_sketches(_t(spark, tables_dir, "curated_events"))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return reports.users_from_sketches(
        spark.read.schema("src_ip string, users_sketch binary, events bigint, day date").parquet(path)
    )


def daily_security_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What happened on each day, with threats as the rules see them."""
    return brief.daily_security_brief(_t(spark, tables_dir, "curated_events"), classify.rule_label(_rules(spark, tables_dir)))


def curation_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardize.curation_loss_report(_t(spark, tables_dir, "raw_events"))


def standardized_event_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the analysis-ready event table beside its quarantine; return its events."""
    table = flows.replace_standard_events(_t(spark, tables_dir, "raw_events"), new_run_dir(spark, "standardized_event_table"))
    return table.read().where("usable").select(*standardize.STANDARD_COLUMNS)


def indicator_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the raw archive mentions addresses that sent attack URIs."""
    attackers = detections.suspicious_uri_requests(_t(spark, tables_dir, "curated_events"))
    return incidents.indicator_sweep(_t(spark, tables_dir, "raw_events"), attackers.select(F.col("src_ip").alias("indicator")))


def heavy_hitter_ips_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_hitters(_t(spark, tables_dir, "curated_events"), "src_ip")


# ---- classification ------------------------------------------------------------------

def _rules(spark: SparkSession, tables_dir: str) -> list[tuple]:
    return classify.load_rules(_t(spark, tables_dir, "threat_rules"))


def _labelled_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    curated = _t(spark, tables_dir, "curated_events")
    return curated.withColumn("label", classify.rule_label(_rules(spark, tables_dir)))


def classify_events_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _labelled_events(spark, tables_dir).select(*classify.CLASSIFY_COLUMNS, "label")


def threat_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        _labelled_events(spark, tables_dir)
        .groupBy("label").agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc_nulls_last("label"))
    )


def threat_mix_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    from logsift.functions.timefn import hour_bucket

    return _labelled_events(spark, tables_dir).groupBy(hour_bucket(F.col("event_ts")).alias("hr"), "label").agg(
        F.count(F.lit(1)).alias("cnt")
    )


def latest_classified_events(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` newest events with their labels; only events as new as the k-th are labelled."""
    cols = ["event_ts", "sourcetype", "host", "http_status", "uri", "event", "top_label"]
    times = _t(spark, tables_dir, "curated_events").select("event_ts")
    newest = times.orderBy(F.desc_nulls_last("event_ts")).limit(k).agg(F.count("event_ts").alias("timed"), F.min("event_ts").alias("oldest")).first()
    labelled = _labelled_events(spark, tables_dir).withColumnRenamed("label", "top_label")
    if newest["timed"] == k:  # otherwise events without a time are among them
        labelled = labelled.where(F.col("event_ts") >= ntz_value(newest["oldest"]))
    return labelled.orderBy(
        F.desc_nulls_last("event_ts"), *[F.asc_nulls_last(c) for c in cols[1:]]
    ).limit(k).select(*cols)


def rule_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.rule_label_agreement(_t(spark, tables_dir, "analyst_labels"), _t(spark, tables_dir, "threat_rules"))


def analyst_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.analyst_label_conflicts(_t(spark, tables_dir, "analyst_labels"))


def classify_events_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-shot model path, wired with the keyword stand-in model (a real model plugs in the same way)."""
    model = classify.keyword_model(_rules(spark, tables_dir))
    curated = _t(spark, tables_dir, "curated_events")
    return classify.classify_with_model(curated, model).select(*classify.CLASSIFY_COLUMNS, "label")


def threat_classifier_train_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on analyst labels (case_id mod 5 <> 0), save the model, predict the held-out cases."""
    train, test = learn.train_eval_split(_t(spark, tables_dir, "analyst_labels"))
    if train.limit(1).count() == 0:
        return test.select("case_id", "label", F.lit(None).cast("string").alias("predicted")).limit(0)
    model = learn.train_classifier(train)
    path = new_run_dir(spark, "threat_classifier_train_eval") + "/model"
    model.write().overwrite().save(path)
    from pyspark.ml import PipelineModel

    return learn.predict(PipelineModel.load(path), test).select("case_id", "label", "predicted")


def classify_events_trained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every curated event with a classifier trained on all analyst labels."""
    labelled = _t(spark, tables_dir, "analyst_labels").where(F.col("label").isNotNull())
    curated = _t(spark, tables_dir, "curated_events")
    if labelled.limit(1).count() == 0:
        # nothing to learn from: every event stays unlabelled
        return curated.select(*classify.CLASSIFY_COLUMNS, F.lit(None).cast("string").alias("label"))
    model = learn.train_classifier(labelled)
    return learn.predict(model, curated).select(*classify.CLASSIFY_COLUMNS, F.col("predicted").alias("label"))


# ---- model-written summaries --------------------------------------------------------

def _digest_model(lines: list[str]) -> str:
    """Stand-in summariser: keeps the ten heaviest lines, for wiring and tests."""
    def weight(line: str) -> int:
        head = line.split("x ", 1)[0]
        return int(head) if head.isdigit() else 1

    ranked = sorted(lines, key=lambda s: (-weight(s), s))[:10]
    total = sum(weight(s) for s in lines)
    return f"{total}x " + " | ".join(ranked)


def incident_summary_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    curated = _t(spark, tables_dir, "curated_events")
    out = digest.summarize_with_model(curated, [], digest.incident_template(), _digest_model)
    return out.select(F.col("summary").alias("incident_summary"))


def summary_by_sourcetype_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from logsift.functions.text import mask_digits

    curated = _t(spark, tables_dir, "curated_events")
    return digest.summarize_with_model(curated, ["sourcetype"], mask_digits(F.col("event")), _digest_model)
