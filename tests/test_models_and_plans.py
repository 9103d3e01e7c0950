"""Model hooks, stream-free flows and the physical plans of hot reports."""

from pyspark.sql import functions as F

from support import tables
from logsift.operators import classify, digest, reports
from logsift.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_answers_outside_the_label_list_are_dropped(spark):
    df = spark.createDataFrame(
        [("Login failed", 401, "/login", "idp", "signin", "high"), ("x", 200, None, "idp", "signin", "low")],
        "event string, http_status bigint, uri string, sourcetype string, action string, severity string",
    )

    def model(texts, labels):
        return ["credential_attack" if "failed" in t.lower() else "not-a-label" for t in texts]

    got = {r.event: r.label for r in classify.classify_with_model(df, model).collect()}
    assert got == {"Login failed": "credential_attack", "x": None}


def test_model_summary_reduces_in_levels(spark):
    df = spark.createDataFrame([(f"st{i % 2}", f"message {i % 50}") for i in range(1000)], "sourcetype string, event string")
    calls = spark.sparkContext.accumulator(0)

    def model(lines):
        calls.add(1)
        return f"{len(lines)} lines"

    out = {r.sourcetype: r.summary for r in
           digest.summarize_with_model(df, ["sourcetype"], F.col("event"), model, chunk_lines=10).collect()}
    assert set(out) == {"st0", "st1"} and calls.value >= 6


def test_empty_tables_give_zero_counts_and_null_digest(spark):
    empty = spark.read.parquet(f"{tables('sf0.001')}/curated_events.parquet").limit(0)
    assert reports.curated_row_count(empty).first()[0] == 0
    assert reports.suspicious_status_trend(empty).count() == 0
    row = digest.incident_summary_digest(empty).first()
    assert (row.events, row.distinct_templates, row.top_templates) == (0, 0, None)


def test_quantiles_and_digests_read_each_row_once(spark):
    rows = spark.read.parquet(f"{tables('odd')}/curated_events.parquet")
    total = rows.count()
    for report, column in [
        (reports.latency_p95_by_sourcetype, "latency_ms"), (reports.latency_quantiles_by_host, "latency_ms"),
        (digest.summary_by_sourcetype_digest, "event"), (digest.incident_summary_digest, "event"),
    ]:
        reads = spark.sparkContext.accumulator(0)

        def counted(value, reads=reads):
            reads.add(1)
            return value

        watch = F.udf(counted, rows.schema[column].dataType).asNondeterministic()
        found = report(rows.withColumn(column, watch(column))).collect()
        assert reads.value == total, report.__name__
        assert found == report(rows).collect() or set(found) == set(report(rows).collect())


def test_latest_classified_events_label_only_the_newest(spark):
    path = tables("odd")
    rows = jobs.classify_events_rules(spark, path)
    for k in (50, 5, 10**6):
        latest = jobs.latest_classified_events(spark, path, k)
        assert latest.count() == min(k, rows.count())
    assert "PushedFilters: [IsNotNull(event_ts), GreaterThanOrEqual(event_ts" in _plan(jobs.latest_classified_events(spark, path))


def test_top_k_ties_break_by_address(spark):
    df = spark.createDataFrame([(f"10.0.0.{i:02d}",) for i in range(25)] + [(None,)], "src_ip string")
    got = [r.src_ip for r in reports.top_source_ips(df).collect()]
    assert got == [f"10.0.0.{i:02d}" for i in range(20)]


def test_filters_reach_the_scan_and_top_k_avoids_a_full_sort(spark):
    trend = jobs.suspicious_status_trend(spark, tables("sf0.001"))
    plan = _plan(trend)
    assert "PushedFilters: [In(http_status" in plan or "PushedFilters: [IsNotNull(http_status), In(http_status" in plan
    top = _plan(jobs.top_source_ips(spark, tables("sf0.001")))
    assert "TakeOrderedAndProject" in top and "ReadSchema: struct<src_ip:string>" in top


def test_default_paths_run_without_python(spark):
    for job in [jobs.classify_events_rules, jobs.threat_mix, jobs.incident_summary_digest, jobs.user_sessions]:
        plan = _plan(job(spark, tables("sf0.001")))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_round_trip_has_no_mismatches(spark):
    rows = jobs.envelope_round_trip_check(spark, tables("odd")).collect()
    src = spark.read.parquet(f"{tables('odd')}/source_events.parquet").count()
    assert len(rows) == 14
    assert all(r.compared == src and r.mismatches == 0 for r in rows)


def test_table_writes(spark):
    path = tables("odd")
    curated = spark.read.parquet(f"{path}/curated_events.parquet")
    source = spark.read.parquet(f"{path}/source_events.parquet")
    table = jobs.replace_and_append_curated(spark, path)
    assert table.count() == curated.count() + source.count()
    daily = {r.event_date: r.rows for r in jobs.curated_daily_partitions(spark, path).collect()}
    expected = {r[0]: r[1] for r in curated.groupBy(F.col("event_ts").cast("date")).count().collect()}
    assert daily == expected
    raw = spark.read.parquet(f"{path}/raw_events.parquet")
    assert jobs.curate_raw_events(spark, path).count() == raw.count()


def test_daily_partitions_replace_only_their_dates(spark, tmp_path):
    from logsift.plans import flows

    curated = spark.read.parquet(f"{tables('sf0.001')}/curated_events.parquet")
    target = str(tmp_path / "by_day")
    flows.write_daily_partitions(curated, target)
    one_day = curated.where(F.col("event_ts").cast("date") == F.lit("2026-03-05").cast("date")).limit(3)
    flows.write_daily_partitions(one_day, target)
    after = flows.read_daily_partitions(spark, target)
    counts = {r[0]: r[1] for r in after.groupBy("event_date").count().collect()}
    before = {r[0]: r[1] for r in curated.groupBy(F.col("event_ts").cast("date")).count().collect()}
    for day, n in before.items():
        assert counts[day] == (3 if str(day) == "2026-03-05" else n)


def test_file_listing_shows_sizes(spark, tmp_path):
    from logsift.sources.staging import list_files

    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "x.json").write_text('{"k":1}\n', encoding="utf-8")
    (tmp_path / "y.json").write_text("", encoding="utf-8")
    (tmp_path / "_SUCCESS").write_text("", encoding="utf-8")
    got = sorted((r.file_path, r.size_bytes) for r in list_files(spark, str(tmp_path)).collect())
    assert got == [("a/x.json", 8), ("y.json", 0)]


def test_record_numbering_windows_are_per_chunk(spark):
    from logsift.operators import ingest

    lines = spark.read.parquet(f"{tables('sf0.001')}/stage_lines.parquet")
    plan = _plan(ingest.number_items(lines))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_chunk" in line for line in windows if "_w" in line and "file_path" in line)


def test_distinct_counts_spread_a_hot_key_by_value(spark):
    import re

    plan = _plan(jobs.brute_force_windows(spark, tables("sf0.001")))
    assert re.search(r"hashpartitioning\(src_ip#\d+, [^)]*user_name#\d+", plan)


def test_default_reports_stay_in_the_jvm(spark):
    for job in [jobs.stratified_event_sample, jobs.dedupe_curated_events, jobs.approx_distinct_users_per_ip,
                jobs.latency_p95_by_sourcetype, jobs.hourly_volume_anomalies]:
        plan = _plan(job(spark, tables("sf0.001")))
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_versioned_table_keeps_the_old_version_when_a_write_fails(spark, tmp_path):
    from logsift.sources.versioned import VersionedTable

    table = VersionedTable(spark, str(tmp_path / "t"))
    table.replace(spark.range(5).toDF("x"))
    failing = spark.range(10).toDF("x").select(
        F.when(F.col("x") == 7, F.raise_error(F.lit("made-up failure in the middle of a write"))).otherwise(F.col("x")).alias("x"))
    try:
        table.replace(failing)
    except Exception:
        pass
    assert sorted(r.x for r in table.read().collect()) == [0, 1, 2, 3, 4]
    table.replace(spark.range(3).toDF("x"))
    assert table.read().count() == 3 and table.current()["version"] == 1


def test_every_job_runs_on_empty_tables(spark, tmp_path):
    import inspect

    for name in ["curated_events", "source_events", "raw_events", "stage_lines", "analyst_labels", "threat_rules"]:
        df = spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet")
        (df if name == "threat_rules" else df.limit(0)).write.parquet(str(tmp_path / f"{name}.parquet"))
    always = {"raw_row_count": 1, "curated_row_count": 1, "incident_summary_digest": 1, "envelope_round_trip_check": 14, "curation_loss_report": 14}
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or job.__module__ != jobs.__name__:
            continue
        rows = job(spark, str(tmp_path)).collect()
        assert len(rows) == always.get(name, 0), name


def test_day_partitions_are_pruned_for_a_date_range(spark, tmp_path):
    from logsift.plans import flows

    curated = spark.read.parquet(f"{tables('sf0.001')}/curated_events.parquet")
    target = str(tmp_path / "by_day")
    flows.write_daily_partitions(curated, target)
    week = flows.read_daily_partitions(spark, target).where(
        (F.col("event_date") >= F.lit("2026-03-01").cast("date")) & (F.col("event_date") < F.lit("2026-03-08").cast("date"))
    )
    plan = _plan(reports.suspicious_status_trend(week))
    assert "PartitionFilters: [isnotnull(event_date" in plan
    expected = curated.where(F.col("event_ts").cast("date").between(F.lit("2026-03-01").cast("date"), F.lit("2026-03-07").cast("date")))
    assert sorted(map(tuple, reports.suspicious_status_trend(week).collect())) == sorted(
        map(tuple, reports.suspicious_status_trend(expected).collect()))
