"""Streaming jobs over raw and curated rows arriving as parquet files.

* ``curate_stream``: raw rows -> curated rows appended per batch.
* ``status_window_stream``: five-minute counts per HTTP status, updated as
  late rows arrive (no watermark drops anything).
* ``threat_mix_stream``: running counts per threat label.
* ``brute_force_stream``: ten-minute failed-authentication counts per address
  with exact distinct accounts; alerts are published once a window reaches the
  threshold and re-published as it grows.

Aggregating streams run in update mode and publish each batch's changed
rows to ``updates/batch_id=N``; the current table is the latest row per key.
State lives in the checkpoint, so a restart neither loses nor double counts.
Without a watermark, state grows with the number of keys; on a cluster use
the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import timefn
from logsift.operators.classify import rule_label
from logsift.operators.curate import curate_records
from logsift.schema import CURATED_SCHEMA, RAW_SCHEMA
from logsift.streaming.common import ddl, latest_per_key, read_batches, run_available, write_batch


def _source(spark: SparkSession, path: str, schema, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


def curate_stream(spark: SparkSession, raw_path: str, out_root: str, max_files: int = 1) -> DataFrame:
    """Curate raw rows as they land; returns the curated table."""
    rows_root = f"{out_root}/rows"

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(curate_records(batch).to(CURATED_SCHEMA), rows_root, batch_id)

    run_available(_source(spark, raw_path, RAW_SCHEMA, max_files).writeStream.foreachBatch(each),
                  f"{out_root}/_checkpoint")
    return read_batches(spark, rows_root, ddl(CURATED_SCHEMA)).drop("batch_id")


def _publish_updates(aggregated: DataFrame, out_root: str, state_partitions: int | None) -> None:
    updates_root = f"{out_root}/updates"

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates_root, batch_id)

    run_available(aggregated.writeStream.outputMode("update").foreachBatch(each), f"{out_root}/_checkpoint",
                  aggregated.sparkSession, state_partitions)


def status_window_stream(spark: SparkSession, curated_path: str, out_root: str, window_seconds: int = 300,
                         max_files: int = 1, state_partitions: int | None = None) -> DataFrame:
    rows = _source(spark, curated_path, CURATED_SCHEMA, max_files).where(F.col("event_ts").isNotNull())
    counts = rows.groupBy(timefn.floor_ntz(F.col("event_ts"), window_seconds).alias("window_start"), "http_status").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    _publish_updates(counts, out_root, state_partitions)
    updates = read_batches(spark, f"{out_root}/updates", "window_start timestamp_ntz, http_status bigint, cnt bigint")
    current = latest_per_key(updates, ["window_start", "http_status"], ["cnt"])
    return current.select(
        "window_start", timefn.add_seconds(F.col("window_start"), window_seconds).alias("window_end"), "http_status", "cnt"
    )


def threat_mix_stream(spark: SparkSession, curated_path: str, rules: list[tuple], out_root: str,
                      max_files: int = 1, state_partitions: int | None = 4) -> DataFrame:
    """Running counts per label; a handful of labels needs only a few state partitions."""
    rows = _source(spark, curated_path, CURATED_SCHEMA, max_files)
    counts = rows.groupBy(rule_label(rules).alias("label")).agg(F.count(F.lit(1)).alias("cnt"))
    _publish_updates(counts, out_root, state_partitions)
    updates = read_batches(spark, f"{out_root}/updates", "label string, cnt bigint")
    return latest_per_key(updates, ["label"], ["cnt"])


def brute_force_stream(spark: SparkSession, curated_path: str, out_root: str, window_seconds: int = 600,
                       threshold: int = 20, max_files: int = 1, state_partitions: int | None = None) -> DataFrame:
    """Alerts for addresses with ``threshold`` failed authentications (401) in a window.

    State is kept per (address, window, account), so even a window with a
    very large number of accounts is spread over many tasks.  Each batch
    publishes the changed per-account counts, then recomputes the alert rows
    of the windows it touched from all published counts.
    """
    rows = _source(spark, curated_path, CURATED_SCHEMA, max_files).where(
        (F.col("http_status") == 401) & F.col("src_ip").isNotNull() & F.col("event_ts").isNotNull()
    )
    per_user = rows.groupBy(
        "src_ip", timefn.floor_ntz(F.col("event_ts"), window_seconds).alias("window_start"), "user_name"
    ).agg(F.count(F.lit(1)).alias("cnt"))
    counts_root, alerts_root = f"{out_root}/counts", f"{out_root}/alerts"
    counts_schema = "src_ip string, window_start timestamp_ntz, user_name string, cnt bigint, day date"

    def each(batch: DataFrame, batch_id: int) -> None:
        # counts are kept by window day, so re-reading a touched window only scans its day
        batch = batch.withColumn("day", F.col("window_start").cast("date"))
        write_batch(batch, counts_root, batch_id, partition_by=["day"])
        written = spark.read.schema(counts_schema).parquet(f"{counts_root}/batch_id={batch_id}")
        touched = written.select("day", "src_ip", "window_start").distinct()
        published = read_batches(spark, counts_root, counts_schema).join(
            touched, ["day", "src_ip", "window_start"], "left_semi")
        current = latest_per_key(published, ["src_ip", "window_start", "user_name"], ["cnt"])
        alerts = current.groupBy("src_ip", "window_start").agg(
            F.sum("cnt").alias("failures"), F.count("user_name").alias("distinct_users")
        ).where(F.col("failures") >= threshold)
        write_batch(alerts, alerts_root, batch_id)

    run_available(per_user.writeStream.outputMode("update").foreachBatch(each), f"{out_root}/_checkpoint",
                  spark, state_partitions)
    alerts = read_batches(spark, alerts_root,
                          "src_ip string, window_start timestamp_ntz, failures bigint, distinct_users bigint")
    current = latest_per_key(alerts, ["src_ip", "window_start"], ["failures", "distinct_users"])
    return current.select(
        "src_ip", "window_start", timefn.add_seconds(F.col("window_start"), window_seconds).alias("window_end"),
        "failures", "distinct_users",
    )


STATUS_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, event_ts, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_ts, TIMESTAMP '1970-01-01') + INTERVAL 5 MINUTE AS window_end,
       http_status, count(*) AS cnt
FROM curated_events WHERE event_ts IS NOT NULL GROUP BY 1, 2, 3
"""
