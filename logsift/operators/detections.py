"""Detections over curated events: bursts, abuse, takeover signs, outliers.

All windows are on UTC wall time and aligned to 1970-01-01, built with the
zone-free helpers in ``functions.timefn``.  Thresholds are parameters with the
defaults named in each function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.config import ensure_checkpoint_dir
from logsift.functions import timefn
from logsift.functions.text import percent_decode_once


def brute_force_windows(curated: DataFrame, window_seconds: int = 600, threshold: int = 20) -> DataFrame:
    failures = curated.where(
        (F.col("http_status") == 401) & F.col("src_ip").isNotNull() & F.col("event_ts").isNotNull()
    )
    start = timefn.floor_ntz(F.col("event_ts"), window_seconds)
    return (
        failures.groupBy("src_ip", start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("failures"), F.countDistinct("user_name").alias("distinct_users"))
        .where(F.col("failures") >= threshold)
        .select("src_ip", "window_start", timefn.add_seconds(F.col("window_start"), window_seconds).alias("window_end"),
                "failures", "distinct_users")
    )


BRUTE_FORCE_WINDOWS_SQL = """
SELECT src_ip, time_bucket(INTERVAL 10 MINUTE, event_ts, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 10 MINUTE, event_ts, TIMESTAMP '1970-01-01') + INTERVAL 10 MINUTE AS window_end,
       count(*) AS failures, count(DISTINCT user_name) AS distinct_users
FROM curated_events WHERE http_status = 401 AND src_ip IS NOT NULL AND event_ts IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 20
"""


def rate_abuse_hours(curated: DataFrame, threshold: int = 100) -> DataFrame:
    rows = curated.where(F.col("src_ip").isNotNull() & F.col("event_ts").isNotNull())
    return (
        rows.groupBy("src_ip", timefn.hour_bucket(F.col("event_ts")).alias("hr"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("http_status") == 429, 1)).alias("throttled"),
            F.count(F.when(F.col("http_status") >= 400, 1)).alias("errors"),
        )
        .where(F.col("requests") >= threshold)
    )


RATE_ABUSE_HOURS_SQL = """
SELECT src_ip, date_trunc('hour', event_ts) AS hr, count(*) AS requests,
       count(*) FILTER (WHERE http_status = 429) AS throttled,
       count(*) FILTER (WHERE http_status >= 400) AS errors
FROM curated_events WHERE src_ip IS NOT NULL AND event_ts IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 100
"""


def failed_logins_by_user(curated: DataFrame) -> DataFrame:
    return (
        curated.where((F.col("http_status") == 401) & (F.col("action") == "signin"))
        .groupBy("user_name")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.countDistinct("src_ip").alias("distinct_ips"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )


FAILED_LOGINS_BY_USER_SQL = """
SELECT user_name, count(*) AS failures, count(DISTINCT src_ip) AS distinct_ips,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM curated_events WHERE http_status = 401 AND action = 'signin' GROUP BY user_name
"""


def _known(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "-") & (F.col(col) != "")


def new_ip_for_user(curated: DataFrame, after_seconds: int = 86400) -> DataFrame:
    rows = curated.where(F.col("event_ts").isNotNull() & _known("user_name") & _known("src_ip"))
    pairs = rows.groupBy("user_name", "src_ip").agg(F.min("event_ts").alias("first_seen"))
    users = pairs.groupBy("user_name").agg(F.min("first_seen").alias("user_first_seen"))
    return pairs.join(users, "user_name").where(
        F.col("first_seen") >= timefn.add_seconds(F.col("user_first_seen"), after_seconds)
    ).select("user_name", "src_ip", "first_seen", "user_first_seen")


NEW_IP_FOR_USER_SQL = """
WITH r AS (SELECT * FROM curated_events WHERE event_ts IS NOT NULL AND user_name IS NOT NULL
             AND src_ip IS NOT NULL AND user_name NOT IN ('-', '') AND src_ip NOT IN ('-', '')),
p AS (SELECT user_name, src_ip, min(event_ts) AS first_seen FROM r GROUP BY 1, 2),
u AS (SELECT user_name, min(event_ts) AS user_first_seen FROM r GROUP BY 1)
SELECT p.user_name, p.src_ip, p.first_seen, u.user_first_seen FROM p JOIN u USING (user_name)
WHERE p.first_seen >= u.user_first_seen + INTERVAL 24 HOUR
"""


def silent_hosts(curated: DataFrame, min_events: int = 50) -> DataFrame:
    rows = curated.where(F.col("host").isNotNull() & F.col("event_ts").isNotNull())
    daily = rows.groupBy("host", F.col("event_ts").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("events"))
    last_day = curated.agg(F.max("event_ts").cast("date")).first()[0]
    if last_day is None:
        return daily.select("host", F.col("day").alias("silent_day"), F.col("events").alias("events_prev_day")).limit(0)
    busy = daily.where(F.col("events") >= min_events).select(
        "host", F.date_add("day", 1).alias("silent_day"), F.col("events").alias("events_prev_day")
    ).where(F.col("silent_day") <= F.lit(last_day))
    present = daily.select("host", F.col("day").alias("silent_day"))
    return busy.join(present, ["host", "silent_day"], "left_anti")


SILENT_HOSTS_SQL = """
WITH d AS (SELECT host, CAST(event_ts AS DATE) AS day, count(*) AS events FROM curated_events
           WHERE host IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1, 2)
SELECT a.host, CAST(a.day + 1 AS DATE) AS silent_day, a.events AS events_prev_day
FROM d a WHERE a.events >= 50 AND a.day + 1 <= (SELECT CAST(max(event_ts) AS DATE) FROM curated_events)
  AND NOT EXISTS (SELECT 1 FROM d b WHERE b.host = a.host AND b.day = a.day + 1)
"""


def exfiltration_outliers(curated: DataFrame, ratio: int = 10, min_bytes: int = 100_000_000) -> DataFrame:
    ensure_checkpoint_dir(curated.sparkSession)
    rows = curated.where(F.col("user_name").isNotNull() & F.col("event_ts").isNotNull() & F.col("bytes_out").isNotNull())
    days = rows.groupBy("user_name", F.col("event_ts").cast("date").alias("day")).agg(
        F.sum("bytes_out").alias("bytes_day")
    ).checkpoint()  # read for the medians and for the result
    medians = exact_lower_median(days)
    return days.join(medians, "user_name").where(
        (F.col("bytes_day") >= F.col("median_day") * ratio) & (F.col("bytes_day") >= min_bytes)
    ).select("user_name", "day", "bytes_day", "median_day")


def exact_lower_median(days: DataFrame) -> DataFrame:
    from logsift.operators.quantiles import exact_quantiles

    return exact_quantiles(days, ["user_name"], "bytes_day", {"median_day": 0.5})


EXFILTRATION_OUTLIERS_SQL = """
WITH d AS (SELECT user_name, CAST(event_ts AS DATE) AS day, CAST(sum(bytes_out) AS BIGINT) AS bytes_day
           FROM curated_events WHERE user_name IS NOT NULL AND event_ts IS NOT NULL AND bytes_out IS NOT NULL
           GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY bytes_day) AS pos,
             count(*) OVER (PARTITION BY user_name) AS m FROM d),
med AS (SELECT user_name, min(bytes_day) FILTER (WHERE pos = (m + 1) // 2) AS median_day FROM r GROUP BY 1)
SELECT d.user_name, d.day, d.bytes_day, med.median_day FROM d JOIN med USING (user_name)
WHERE d.bytes_day >= 10 * med.median_day AND d.bytes_day >= 100000000
"""


def hourly_volume_anomalies(
    curated: DataFrame,
    start: str = "2026-03-01 00:00:00",
    end: str = "2026-03-29 00:00:00",
    threshold: float = 3.0,
) -> DataFrame:
    """Hours whose count per sourcetype is ``threshold`` standard deviations off its mean.

    The series of each sourcetype covers every hour of [start, end), zeros
    included.  Statistics come from exact integer sums of the sparse hourly
    counts (one rounding at the end); zero hours are only materialised for
    sourcetypes where a zero hour is itself an outlier.
    """
    import datetime as dt

    t0 = dt.datetime.fromisoformat(start)
    hours = int((dt.datetime.fromisoformat(end) - t0).total_seconds() // 3600)
    rows = curated.where(
        (F.col("event_ts") >= timefn.ntz_literal(start)) & (F.col("event_ts") < timefn.ntz_literal(end))
    )
    counts = rows.groupBy("sourcetype", timefn.hour_bucket(F.col("event_ts")).alias("hr")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    # exact integer sums, then one rounding: mean = S1/H, variance = (H*S2 - S1^2) / H^2
    stats = counts.groupBy("sourcetype").agg(
        F.sum("cnt").alias("_s1"), F.sum(F.col("cnt").cast("decimal(38,0)") * F.col("cnt")).alias("_s2")
    )
    h = F.lit(hours).cast("decimal(38,0)")
    var = stats.select(
        "sourcetype",
        (F.col("_s1").cast("double") / F.lit(float(hours))).alias("mean"),
        F.sqrt(
            (F.col("_s2") * h - F.col("_s1").cast("decimal(38,0)") * F.col("_s1")).cast("double")
            / F.lit(float(hours * hours))
        ).alias("stddev"),
    )
    c, v = counts.alias("c"), var.alias("v")
    scored = c.join(v, F.col("c.sourcetype").eqNullSafe(F.col("v.sourcetype"))).select(
        F.col("c.sourcetype").alias("sourcetype"), "hr", "cnt", "mean", "stddev"
    )
    zero_outlier = var.where((F.col("stddev") > 0) & (F.col("mean") / F.col("stddev") >= threshold))
    grid = zero_outlier.select(
        "sourcetype", "mean", "stddev",
        F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("_h"),
    ).select(
        "sourcetype", F.timestamp_add("HOUR", F.col("_h"), timefn.ntz_literal(start)).alias("hr"),
        F.lit(0).cast("bigint").alias("cnt"), "mean", "stddev",
    )
    counted = counts.select(F.col("sourcetype").alias("_sourcetype"), F.col("hr").alias("_hr"))
    missing = grid.join(counted, F.col("sourcetype").eqNullSafe(F.col("_sourcetype")) & (F.col("hr") == F.col("_hr")), "left_anti")
    allrows = scored.unionByName(missing)
    return (
        allrows.where(F.col("stddev") > 0)
        .withColumn("z", (F.col("cnt") - F.col("mean")) / F.col("stddev"))
        .where(F.abs(F.col("z")) >= threshold)
        .select("sourcetype", "hr", "cnt", "mean", "stddev", "z")
    )


HOURLY_VOLUME_ANOMALIES_SQL = """
WITH w AS (SELECT sourcetype, date_trunc('hour', event_ts) AS hr FROM curated_events
      WHERE event_ts >= TIMESTAMP '2026-03-01' AND event_ts < TIMESTAMP '2026-03-29'),
h AS (SELECT sourcetype, unnest(range(TIMESTAMP '2026-03-01', TIMESTAMP '2026-03-29', INTERVAL 1 HOUR)) AS hr
      FROM (SELECT DISTINCT sourcetype FROM w)),
c AS (SELECT sourcetype, hr, count(*) AS cnt FROM w GROUP BY 1, 2),
g AS (SELECT h.sourcetype, h.hr, coalesce(c.cnt, 0) AS cnt FROM h
      LEFT JOIN c ON c.sourcetype IS NOT DISTINCT FROM h.sourcetype AND c.hr = h.hr),
s AS (SELECT sourcetype, sum(cnt) AS s1, sum(CAST(cnt AS HUGEINT) * cnt) AS s2 FROM c GROUP BY 1),
z AS (SELECT g.*, CAST(s.s1 AS DOUBLE) / 672.0 AS mean,
             sqrt(CAST(672 * s.s2 - s.s1 * s.s1 AS DOUBLE) / 451584.0) AS stddev
      FROM g JOIN s ON g.sourcetype IS NOT DISTINCT FROM s.sourcetype)
SELECT sourcetype, hr, CAST(cnt AS BIGINT) AS cnt, mean, stddev, (cnt - mean) / stddev AS z
FROM z WHERE stddev > 0 AND abs((cnt - mean) / stddev) >= 3
"""


# Attack patterns looked for in the decoded, lower-cased URI, with their names.
URI_ATTACK_PATTERNS = [
    ("../", "traversal"),
    ("union select", "sqli"),
    ("<script", "xss"),
    ("/.env", "secrets"),
    ("/etc/", "system_file"),
]


def uri_attacks(curated: DataFrame, patterns=URI_ATTACK_PATTERNS) -> DataFrame:
    """One row for each event and attack pattern in its URI: ``src_ip, event_ts, pattern``."""
    decoded = F.lower(percent_decode_once(F.col("uri")))
    hits = F.array(*[F.when(F.col("_u").contains(p), F.lit(name)) for p, name in patterns])
    rows = curated.where(F.col("uri").isNotNull()).select("src_ip", "event_ts", decoded.alias("_u"))
    return rows.select("src_ip", "event_ts", F.explode(F.array_compact(hits)).alias("pattern"))


def suspicious_uri_requests(curated: DataFrame, patterns=URI_ATTACK_PATTERNS) -> DataFrame:
    return uri_attacks(curated, patterns).groupBy("src_ip", "pattern").agg(
        F.count(F.lit(1)).alias("hits"), F.min("event_ts").alias("first_seen"), F.max("event_ts").alias("last_seen")
    )


def user_sessions(curated: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Sessions per account, split where the gap to the previous event exceeds ``gap_seconds``.

    Rows are split into (user, hour) parts so no window sees a whole
    account, even one holding a large share of all events.  The first row of a bucket looks back to the last event of the
    user's previous non-empty bucket (a small per-bucket table); session starts
    carried across buckets come from the same table.
    """
    rows = curated.where(
        F.col("event_ts").isNotNull() & F.col("user_name").isNotNull() & (F.col("user_name") != "-")
    ).select("user_name", "event_ts", "src_ip")
    micros = timefn.ntz_to_epoch_micros(F.col("event_ts"))
    rows = rows.withColumn("_s", micros).withColumn("_b", F.floor(F.col("_s") / F.lit(bucket_seconds * 1_000_000)))
    in_bucket = Window.partitionBy("user_name", "_b").orderBy("_s")
    rows = rows.withColumn("_prev", F.lag("_s").over(in_bucket))
    buckets = rows.groupBy("user_name", "_b").agg(F.min("_s").alias("_first"), F.max("_s").alias("_last"))
    by_user = Window.partitionBy("user_name").orderBy("_b")
    buckets = buckets.withColumn("_prev_last", F.lag("_last").over(by_user))
    rows = rows.join(buckets.select("user_name", "_b", "_prev_last"), ["user_name", "_b"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    rows = rows.withColumn("_new", prev.isNull() | (F.col("_s") - prev > gap_seconds * 1_000_000))
    upto = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_start_in", F.max(F.when(F.col("_new"), F.col("_s"))).over(upto))
    # saved once: both the carried starts and the final grouping read these rows
    ensure_checkpoint_dir(curated.sparkSession)
    rows = rows.checkpoint(eager=True)
    starts = rows.groupBy("user_name", "_b").agg(F.max(F.when(F.col("_new"), F.col("_s"))).alias("_last_start"))
    carried = Window.partitionBy("user_name").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_carry", F.max("_last_start").over(carried)).select("user_name", "_b", "_carry")
    rows = rows.join(starts, ["user_name", "_b"]).withColumn("_start", F.coalesce("_start_in", "_carry"))
    return rows.groupBy("user_name", "_start").agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("src_ip").alias("distinct_ips"),
    ).select("user_name", "session_start", "session_end", "events", "distinct_ips")


USER_SESSIONS_SQL = """
WITH r AS (SELECT user_name, event_ts, src_ip FROM curated_events
           WHERE event_ts IS NOT NULL AND user_name IS NOT NULL AND user_name <> '-'),
f AS (SELECT *, CASE WHEN lag(event_ts) OVER (PARTITION BY user_name ORDER BY event_ts) IS NULL
                       OR event_ts - lag(event_ts) OVER (PARTITION BY user_name ORDER BY event_ts) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_s FROM r),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY user_name ORDER BY event_ts
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT user_name, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(DISTINCT src_ip) AS distinct_ips
FROM s GROUP BY user_name, sid
"""
