"""Security reports over the raw and curated tables.

Each report is a function from DataFrame(s) to a DataFrame.  Grouped reports
use exact values (case, white space and Unicode matter) and keep NULL as a
group of its own.  Counting aggregates combine map-side before the shuffle,
so a hot key such as a scanner address costs one partial row per task.
Top-k reports plan as ``TakeOrderedAndProject`` without a full sort.

Each report's ``*_SQL`` constant states the same result in DuckDB SQL over
tables registered under their own names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions import jsonpath, timefn
from logsift.operators.quantiles import exact_quantiles

SUSPICIOUS_STATUSES = (401, 403, 429)


# ---- raw table -------------------------------------------------------------

def raw_row_count(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("raw_rows"))


RAW_ROW_COUNT_SQL = "SELECT count(*) AS raw_rows FROM raw_events"


def raw_sourcetype_counts(raw: DataFrame) -> DataFrame:
    st = jsonpath.text_at(jsonpath.parse(F.col("raw")), "$.sourcetype")
    return (
        raw.select(st.alias("sourcetype"))
        .groupBy("sourcetype")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc_nulls_last("sourcetype"))
    )


RAW_SOURCETYPE_COUNTS_SQL = """
SELECT CASE WHEN json_valid(raw) THEN json_extract_string(raw, '$.sourcetype') END AS sourcetype, count(*) AS cnt
FROM raw_events GROUP BY 1 ORDER BY cnt DESC, sourcetype NULLS LAST
"""


def latest_raw_events(raw: DataFrame, k: int = 5) -> DataFrame:
    return raw.orderBy(F.desc("ingest_ts"), F.desc("filename"), F.desc("row_number")).limit(k).select(
        "filename", "row_number", "raw"
    )


LATEST_RAW_EVENTS_SQL = """
SELECT filename, row_number, raw FROM raw_events
ORDER BY ingest_ts DESC, filename DESC, row_number DESC LIMIT 5
"""


def _raw_event_seconds(raw: DataFrame) -> DataFrame:
    v = jsonpath.parse(F.col("raw"))
    return raw.withColumn("_event_s", jsonpath.whole_number_at(v, "$.time"))


def load_reconciliation(raw: DataFrame) -> DataFrame:
    per_file = raw.groupBy("filename").agg(
        F.countDistinct("ingest_ts").alias("loads"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("row_number").alias("distinct_rows"),
        F.max("row_number").alias("max_row_number"),
    )
    return per_file.select(
        "filename", "loads", "rows", "distinct_rows", "max_row_number",
        (F.col("max_row_number") - F.col("distinct_rows")).alias("gaps"),
        (F.col("rows") - F.col("distinct_rows")).alias("doubled"),
    )


LOAD_RECONCILIATION_SQL = """
SELECT filename, count(DISTINCT ingest_ts) AS loads, count(*) AS rows,
       count(DISTINCT row_number) AS distinct_rows, max(row_number) AS max_row_number,
       max(row_number) - count(DISTINCT row_number) AS gaps,
       count(*) - count(DISTINCT row_number) AS doubled
FROM raw_events GROUP BY filename
"""


def raw_duplicate_loads(raw: DataFrame) -> DataFrame:
    """Records loaded more than once, and whether all copies are equal as JSON (numbers by value).

    Only copies whose texts differ are parsed.
    """
    key = ["filename", "row_number"]
    text = F.xxhash64("raw")
    repeated = raw.groupBy(*key).agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
        (F.min(text) == F.max(text)).alias("same_text"),
    ).where(F.col("loads") > 1)
    differing = raw.join(repeated.where(~F.col("same_text")).select(*key), key, "left_semi")
    value = F.sha2(jsonpath.canonical_json(F.col("raw")), 256)
    values = differing.groupBy(*key).agg((F.min(value) == F.max(value)).alias("same_value"))
    return repeated.join(values, key, "left").select(
        *key, "loads", "first_ingest_ts", "last_ingest_ts", F.coalesce("same_value", "same_text").alias("same_record")
    )


RAW_DUPLICATE_LOADS_SQL = """
SELECT filename, row_number, count(*) AS loads, min(ingest_ts) AS first_ingest_ts,
       max(ingest_ts) AS last_ingest_ts,
       count(DISTINCT CASE WHEN json_valid(raw) THEN CAST(CAST(raw AS JSON) AS VARCHAR) ELSE raw END) = 1 AS same_record
FROM raw_events GROUP BY filename, row_number HAVING count(*) > 1
"""


def late_arrivals_by_hour(raw: DataFrame) -> DataFrame:
    with_t = _raw_event_seconds(raw).withColumn("hr", timefn.hour_bucket(timefn.seconds_to_ntz(F.col("_event_s"))))
    return with_t.groupBy("hr").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("ingest_ts") > timefn.add_seconds(F.col("hr"), 7200), 1)).alias("late_1h"),
        F.count(F.when(F.col("ingest_ts") > timefn.add_seconds(F.col("hr"), 25 * 3600), 1)).alias("late_24h"),
    )


_RAW_TIME_SQL = "TRY_CAST(CASE WHEN json_valid(raw) THEN json_extract_string(raw, '$.time') END AS DECIMAL(10,0))"

LATE_ARRIVALS_BY_HOUR_SQL = f"""
WITH t AS (
  SELECT ingest_ts, date_trunc('hour', make_timestamp(CAST({_RAW_TIME_SQL} AS BIGINT) * 1000000)) AS hr
  FROM raw_events)
SELECT hr, count(*) AS records,
       count(*) FILTER (WHERE ingest_ts > hr + INTERVAL 2 HOUR) AS late_1h,
       count(*) FILTER (WHERE ingest_ts > hr + INTERVAL 25 HOUR) AS late_24h
FROM t GROUP BY hr
"""


def ingest_lag_report(raw: DataFrame) -> DataFrame:
    collector = F.try_element_at(F.split(F.col("filename"), "/"), F.lit(3))
    lagged = _raw_event_seconds(raw).select(
        collector.alias("collector"),
        (timefn.ntz_to_epoch_seconds(F.col("ingest_ts")) - F.col("_event_s")).alias("lag_s"),
    )
    def totals(lag, rows):
        return [
            F.sum(rows).alias("rows"),
            F.coalesce(F.sum(F.when(lag > 3600, rows)), F.lit(0)).alias("late_rows"),
            F.coalesce(F.sum(F.when(lag < 0, rows)), F.lit(0)).alias("future_rows"),
        ]

    q = exact_quantiles(lagged, ["collector"], "lag_s", {"p50_lag_s": 0.5, "p99_lag_s": 0.99}, count_col="timed",
                        extra_aggs=totals)
    return q.select("collector", "rows", "timed", "p50_lag_s", "p99_lag_s", "late_rows", "future_rows")


INGEST_LAG_REPORT_SQL = f"""
WITH t AS (
  SELECT split_part(filename, '/', 3) AS c0, len(string_split(filename, '/')) AS parts,
         CAST(floor(epoch_us(ingest_ts) / 1000000) AS BIGINT) - CAST({_RAW_TIME_SQL} AS BIGINT) AS lag_s
  FROM raw_events),
c AS (SELECT CASE WHEN parts >= 3 THEN c0 END AS collector, lag_s FROM t),
r AS (SELECT collector, lag_s, row_number() OVER (PARTITION BY collector ORDER BY lag_s) AS pos,
             count(lag_s) OVER (PARTITION BY collector) AS n FROM c WHERE lag_s IS NOT NULL),
q AS (SELECT collector,
             min(lag_s) FILTER (WHERE pos = CAST(ceil(n * 0.5) AS BIGINT)) AS p50_lag_s,
             min(lag_s) FILTER (WHERE pos = (99 * n + 99) // 100) AS p99_lag_s
      FROM r GROUP BY collector)
SELECT c.collector, count(*) AS rows, count(lag_s) AS timed, any_value(q.p50_lag_s) AS p50_lag_s,
       any_value(q.p99_lag_s) AS p99_lag_s, count(*) FILTER (WHERE lag_s > 3600) AS late_rows,
       count(*) FILTER (WHERE lag_s < 0) AS future_rows
FROM c LEFT JOIN q ON c.collector IS NOT DISTINCT FROM q.collector GROUP BY c.collector
"""


# ---- curated table: counts and trends --------------------------------------

def curated_row_count(curated: DataFrame) -> DataFrame:
    return curated.agg(F.count(F.lit(1)).alias("curated_rows"))


CURATED_ROW_COUNT_SQL = "SELECT count(*) AS curated_rows FROM curated_events"


def suspicious_status_trend(curated: DataFrame, statuses=SUSPICIOUS_STATUSES) -> DataFrame:
    return (
        curated.where(F.col("http_status").isin(*statuses))
        .groupBy(timefn.hour_bucket(F.col("event_ts")).alias("hr"), "http_status")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc_nulls_last("hr"), F.desc("cnt"), F.asc("http_status"))
    )


SUSPICIOUS_STATUS_TREND_SQL = """
SELECT date_trunc('hour', event_ts) AS hr, http_status, count(*) AS cnt
FROM curated_events WHERE http_status IN (401, 403, 429)
GROUP BY 1, 2 ORDER BY hr DESC NULLS LAST, cnt DESC, http_status
"""


def status_trend_for_days(by_day: DataFrame, first_day: str | dt.date, last_day: str | dt.date) -> DataFrame:
    """``suspicious_status_trend`` of the days from ``first_day`` to ``last_day``, both included.

    ``by_day`` is a table partitioned by ``event_date``, the date of
    ``event_ts``; only the partitions of these days are read.
    """
    days = F.col("event_date").between(F.lit(str(first_day)).cast("date"), F.lit(str(last_day)).cast("date"))
    return suspicious_status_trend(by_day.where(days))


STATUS_TREND_FOR_DAYS_SQL = """
SELECT date_trunc('hour', event_ts) AS hr, http_status, count(*) AS cnt
FROM curated_events
WHERE http_status IN (401, 403, 429) AND event_ts >= DATE '2026-03-08' AND event_ts < DATE '2026-03-15'
GROUP BY 1, 2 ORDER BY hr DESC, cnt DESC, http_status
"""


END_TO_END_STATUS_TREND_SQL = """
SELECT date_trunc('hour', make_timestamp(CAST(round(time_epoch) AS BIGINT) * 1000000)) AS hr, http_status, count(*) AS cnt
FROM source_events WHERE http_status IN (401, 403, 429)
GROUP BY 1, 2 ORDER BY hr DESC NULLS LAST, cnt DESC, http_status
"""


def hourly_counts_by_sourcetype(curated: DataFrame) -> DataFrame:
    return curated.groupBy(timefn.hour_bucket(F.col("event_ts")).alias("hr"), "sourcetype").agg(
        F.count(F.lit(1)).alias("cnt")
    )


HOURLY_COUNTS_BY_SOURCETYPE_SQL = """
SELECT date_trunc('hour', event_ts) AS hr, sourcetype, count(*) AS cnt
FROM curated_events GROUP BY 1, 2
"""


def top_source_ips(curated: DataFrame, k: int = 20) -> DataFrame:
    return (
        curated.groupBy("src_ip")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.desc("events"), F.asc_nulls_last("src_ip"))
        .limit(k)
    )


TOP_SOURCE_IPS_SQL = """
SELECT src_ip, count(*) AS events FROM curated_events
GROUP BY src_ip ORDER BY events DESC, src_ip NULLS LAST LIMIT 20
"""


def top_talkers_bytes(curated: DataFrame, k: int = 20) -> DataFrame:
    return (
        curated.groupBy("src_ip")
        .agg(F.sum("bytes_out").alias("bytes_out"), F.count(F.lit(1)).alias("events"))
        .where(F.col("bytes_out").isNotNull())
        .orderBy(F.desc("bytes_out"), F.asc_nulls_last("src_ip"))
        .limit(k)
    )


TOP_TALKERS_BYTES_SQL = """
SELECT src_ip, CAST(sum(bytes_out) AS BIGINT) AS bytes_out, count(*) AS events FROM curated_events
GROUP BY src_ip HAVING sum(bytes_out) IS NOT NULL
ORDER BY sum(bytes_out) DESC, src_ip NULLS LAST LIMIT 20
"""


def latency_p95_by_sourcetype(curated: DataFrame) -> DataFrame:
    q = exact_quantiles(curated, ["sourcetype"], "latency_ms", {"p95_latency_ms": 0.95})
    return q.orderBy(F.desc_nulls_last("p95_latency_ms"), F.asc_nulls_last("sourcetype"))


LATENCY_P95_BY_SOURCETYPE_SQL = """
WITH r AS (
  SELECT sourcetype, latency_ms,
         row_number() OVER (PARTITION BY sourcetype ORDER BY latency_ms) AS pos,
         count(latency_ms) OVER (PARTITION BY sourcetype) AS n
  FROM curated_events)
SELECT sourcetype, min(latency_ms) FILTER (WHERE latency_ms IS NOT NULL AND pos = (95 * n + 99) // 100) AS p95_latency_ms
FROM r GROUP BY sourcetype ORDER BY p95_latency_ms DESC NULLS LAST, sourcetype NULLS LAST
"""


def latency_p95_approx(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Mergeable quantile sketch; rank error at most n / accuracy."""
    return (
        curated.groupBy("sourcetype")
        .agg(F.percentile_approx("latency_ms", 0.95, accuracy).cast("bigint").alias("p95_latency_ms"))
        .orderBy(F.desc_nulls_last("p95_latency_ms"), F.asc_nulls_last("sourcetype"))
    )


def latency_quantiles_by_host(curated: DataFrame) -> DataFrame:
    q = exact_quantiles(
        curated, ["host"], "latency_ms", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, count_col="n", max_col="max_latency"
    )
    return q.select("host", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "p50", "p90", "p99", "max_latency")


LATENCY_QUANTILES_BY_HOST_SQL = """
WITH r AS (
  SELECT host, latency_ms,
         row_number() OVER (PARTITION BY host ORDER BY latency_ms) AS pos,
         count(latency_ms) OVER (PARTITION BY host) AS n
  FROM curated_events)
SELECT host, max(n) AS n,
       min(latency_ms) FILTER (WHERE latency_ms IS NOT NULL AND pos = (50 * n + 99) // 100) AS p50,
       min(latency_ms) FILTER (WHERE latency_ms IS NOT NULL AND pos = (90 * n + 99) // 100) AS p90,
       min(latency_ms) FILTER (WHERE latency_ms IS NOT NULL AND pos = (99 * n + 99) // 100) AS p99,
       max(latency_ms) AS max_latency
FROM r GROUP BY host
"""


def error_rate_by_uri(curated: DataFrame) -> DataFrame:
    per_uri = curated.groupBy("uri").agg(
        F.count("http_status").alias("requests"),
        F.count(F.when(F.col("http_status") >= 400, 1)).alias("errors"),
    )
    return per_uri.withColumn(
        "error_rate",
        F.when(F.col("requests") > 0, F.col("errors").cast("double") / F.col("requests").cast("double")),
    )


ERROR_RATE_BY_URI_SQL = """
SELECT uri, count(http_status) AS requests, count(*) FILTER (WHERE http_status >= 400) AS errors,
       CASE WHEN count(http_status) > 0
            THEN CAST(count(*) FILTER (WHERE http_status >= 400) AS DOUBLE) / count(http_status) END AS error_rate
FROM curated_events GROUP BY uri
"""


def distinct_users_per_ip(curated: DataFrame) -> DataFrame:
    return curated.groupBy("src_ip").agg(
        F.countDistinct("user_name").alias("users"), F.count(F.lit(1)).alias("events")
    )


DISTINCT_USERS_PER_IP_SQL = """
SELECT src_ip, count(DISTINCT user_name) AS users, count(*) AS events FROM curated_events GROUP BY src_ip
"""


def daily_user_sketches(curated: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One HLL sketch of accounts and one event count per (address, day): the retained summary."""
    return curated.groupBy("src_ip", F.col("event_ts").cast("date").alias("day")).agg(
        F.hll_sketch_agg("user_name", lg_config_k).alias("users_sketch"), F.count(F.lit(1)).alias("events")
    )


def users_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge retained daily sketches into distinct accounts and events per address."""
    return sketches.groupBy("src_ip").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users_sketch", True)).alias("users"),
        F.sum("events").alias("events"),
    )


def approx_distinct_users_per_ip(curated: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct accounts per address from HLL sketches kept per address and day.

    Daily sketches are what a long-retention store keeps; the report unions
    them, so a month costs one sketch merge per address and day.
    """
    return users_from_sketches(daily_user_sketches(curated, lg_config_k))


def ip_first_last_seen(curated: DataFrame) -> DataFrame:
    return curated.groupBy("src_ip").agg(
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_name").alias("users"),
        F.countDistinct("host").alias("hosts"),
    )


IP_FIRST_LAST_SEEN_SQL = """
SELECT src_ip, min(event_ts) AS first_seen, max(event_ts) AS last_seen, count(*) AS events,
       count(DISTINCT user_name) AS users, count(DISTINCT host) AS hosts
FROM curated_events GROUP BY src_ip
"""


def severity_mix_by_index(curated: DataFrame) -> DataFrame:
    counts = curated.groupBy("index_name", "severity").agg(F.count(F.lit(1)).alias("cnt"))
    per_index = Window.partitionBy("index_name")
    return counts.withColumn(
        "share", F.col("cnt").cast("double") / F.sum("cnt").over(per_index).cast("double")
    )


SEVERITY_MIX_BY_INDEX_SQL = """
SELECT index_name, severity, count(*) AS cnt,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY index_name) AS share
FROM curated_events GROUP BY index_name, severity
"""


def event_counts_rollup(curated: DataFrame) -> DataFrame:
    return curated.rollup("index_name", "sourcetype", "severity").agg(
        F.bit_count(F.grouping_id()).cast("int").alias("level"), F.count(F.lit(1)).alias("cnt")
    ).select("index_name", "sourcetype", "severity", "level", "cnt")


EVENT_COUNTS_ROLLUP_SQL = """
SELECT index_name, sourcetype, severity,
       CAST(bit_count(CAST(grouping(index_name, sourcetype, severity) AS INTEGER)) AS INTEGER) AS level,
       count(*) AS cnt
FROM curated_events GROUP BY ROLLUP (index_name, sourcetype, severity)
"""


def bytes_out_daily_by_user(curated: DataFrame) -> DataFrame:
    return (
        curated.where(F.col("event_ts").isNotNull())
        .groupBy("user_name", F.col("event_ts").cast("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"), F.sum("bytes_out").alias("bytes_out"))
    )


BYTES_OUT_DAILY_BY_USER_SQL = """
SELECT user_name, CAST(event_ts AS DATE) AS day, count(*) AS events, CAST(sum(bytes_out) AS BIGINT) AS bytes_out
FROM curated_events WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""


def latest_events_per_host(curated: DataFrame, k: int = 3) -> DataFrame:
    order = Window.partitionBy("host").orderBy(
        F.desc_nulls_last("event_ts"), F.asc_nulls_last("event"), F.asc_nulls_last("src_ip"),
        F.asc_nulls_last("user_name"), F.asc_nulls_last("http_status"),
    )
    return (
        curated.withColumn("rn", F.row_number().over(order))
        .where(F.col("rn") <= k)
        .select("host", "rn", "event_ts", "event", "src_ip", "user_name", "http_status")
    )


LATEST_EVENTS_PER_HOST_SQL = """
SELECT host, CAST(rn AS INTEGER) AS rn, event_ts, event, src_ip, user_name, http_status FROM (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY event_ts DESC NULLS LAST, event NULLS LAST,
         src_ip NULLS LAST, user_name NULLS LAST, http_status NULLS LAST) AS rn
  FROM curated_events) WHERE rn <= 3
"""


def epoch_to_event_time(source: DataFrame) -> DataFrame:
    seconds = timefn.round_epoch_seconds(F.col("time_epoch"))
    event_ts = timefn.seconds_to_ntz(seconds)
    return source.select(
        "time_epoch",
        event_ts.alias("event_ts"),
        timefn.epoch_to_event_ts_ms(F.col("time_epoch")).alias("event_ts_ms"),
        timefn.hour_bucket(event_ts).alias("hr"),
        seconds.alias("epoch_s"),
    )


EPOCH_TO_EVENT_TIME_SQL = """
SELECT time_epoch, make_timestamp(CAST(round(time_epoch) AS BIGINT) * 1000000) AS event_ts,
       make_timestamp(CAST(time_epoch * 1000 AS BIGINT) * 1000) AS event_ts_ms,
       date_trunc('hour', make_timestamp(CAST(round(time_epoch) AS BIGINT) * 1000000)) AS hr,
       CAST(round(time_epoch) AS BIGINT) AS epoch_s
FROM source_events
"""
