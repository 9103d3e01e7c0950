"""Repeatable synthetic security logs.

``generate_events(spark, n, seed, now)`` yields ``n`` source rows spread over
the 24 hours before ``now``.  Every column is drawn independently with
``lo + h mod (hi - lo + 1)``, both ends included, where ``h`` is the first
eight hex digits of ``md5('<column>:<seed>:<row id>')``.  The draw depends only
on the seed and the row id, so the same rows come out at any partition count,
and ``spark.range`` spreads the work over all executors with no shuffle.
Weighted choices repeat a value in the list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.schema import SOURCE_SCHEMA

# Column values of the synthetic log, in their listed order.
INDEX_NAMES = ["security", "app", "infra", "audit"]
SOURCETYPES = ["aws:cloudtrail", "kube:container", "nginx:access", "edr:telemetry", "vpc:flow"]
SOURCES = ["/var/log/auth.log", "/var/log/nginx/access.log", "cloudtrail", "vpcflow"]
MESSAGES = [
    "Failed login: invalid password",
    "MFA challenge failed",
    "Blocked request: WAF rule matched",
    "Suspicious IP reputation hit",
    "Excessive requests detected (possible bot)",
    "Successful login",
    "Token issued",
    "Admin privilege change",
    "Payment flagged by rules",
    "Normal request",
]
ACTIONS = ["login", "mfa", "api_call", "admin_change", "payment", "logout", "token"]
URIS = ["/login", "/mfa", "/checkout", "/admin", "/api/v1/orders", "/api/v1/profile"]
# Weighted lists: 401, 403 and 429 take one slot in ten each, 200 the other seven;
# high takes two slots in ten, medium one, low seven.
STATUS_SLOTS = [401, 403, 429, 200, 200, 200, 200, 200, 200, 200]
SEVERITY_SLOTS = ["high", "high", "medium", "low", "low", "low", "low", "low", "low", "low"]


def draw(tag: str, seed: int, lo: int, hi: int) -> Column:
    """Whole number in [lo, hi], both ends included, from a hash of tag, seed and row id."""
    key = F.concat(F.lit(f"{tag}:{seed}:"), F.col("id").cast("string"))
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))


def pick(tag: str, seed: int, values: list) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), draw(tag, seed, 1, len(values)).cast("int"))


def generate_events(spark: SparkSession, n: int, seed: int = 42, now: dt.datetime | None = None,
                    span_seconds: int = 86400) -> DataFrame:
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    now_s = int((now - dt.datetime(1970, 1, 1)).total_seconds())
    seconds = F.lit(now_s) - draw("time", seed, 0, span_seconds)
    millis = draw("millis", seed, 0, 999)
    time_epoch = (seconds.cast("decimal(20,3)") + millis.cast("decimal(20,3)") / F.lit(1000)).cast("decimal(20,3)")

    def octet(tag: str, lo: int, hi: int) -> Column:
        return draw(tag, seed, lo, hi).cast("string")

    return spark.range(n).select(
        time_epoch.alias("time_epoch"),
        pick("index_name", seed, INDEX_NAMES).alias("index_name"),
        pick("sourcetype", seed, SOURCETYPES).alias("sourcetype"),
        F.concat(F.lit("host-"), draw("host", seed, 1, 60).cast("string")).alias("host"),
        pick("source", seed, SOURCES).alias("source"),
        pick("event", seed, MESSAGES).alias("event"),
        F.concat_ws(".", octet("ip1", 1, 255), octet("ip2", 0, 255), octet("ip3", 0, 255), octet("ip4", 1, 254)).alias("src_ip"),
        F.concat(F.lit("user"), draw("user_name", seed, 1, 800).cast("string")).alias("user_name"),
        pick("action", seed, ACTIONS).alias("action"),
        pick("http_status", seed, STATUS_SLOTS).cast("bigint").alias("http_status"),
        pick("uri", seed, URIS).alias("uri"),
        draw("bytes_out", seed, 200, 50000).cast("bigint").alias("bytes_out"),
        draw("latency_ms", seed, 5, 6000).cast("bigint").alias("latency_ms"),
        pick("severity", seed, SEVERITY_SLOTS).alias("severity"),
    ).to(SOURCE_SCHEMA)
