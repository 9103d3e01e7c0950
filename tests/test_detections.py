"""URI attack patterns against a plain-Python decoding of every URI."""

import datetime as dt
from collections import Counter
from urllib.parse import unquote

from pyspark.sql import functions as F

from support import tables
from logsift.functions.text import percent_decode_once
from logsift.operators.detections import URI_ATTACK_PATTERNS, hourly_volume_anomalies, silent_hosts, suspicious_uri_requests


def test_percent_decoding_matches_python(spark):
    # made-up URIs with broken escapes, plus signs, upper case and multi-byte sequences
    extra = ["/a%2e%2e%2f%ZZ%4", "/x+y%20UNION%20SeLeCt%00", "%C3%A9%E2%82%AC%FF", "%", "%%41", "/%252e%252e/"]
    curated = spark.read.parquet(f"{tables('odd')}/curated_events.parquet")
    uris = curated.select("uri").union(spark.createDataFrame([(u,) for u in extra], "uri string")).where(F.col("uri").isNotNull())
    for uri, decoded in uris.select("uri", percent_decode_once(F.col("uri"))).collect():
        assert decoded == unquote(uri, errors="replace")


def test_attack_pattern_hits_match_python(spark):
    curated = spark.read.parquet(f"{tables('odd')}/curated_events.parquet")
    expected = Counter()
    for ip, uri in curated.select("src_ip", "uri").collect():
        if uri is not None:
            decoded = unquote(uri, errors="replace").lower()
            for pattern, name in URI_ATTACK_PATTERNS:
                if pattern in decoded:
                    expected[(ip, name)] += 1
    got = {(r.src_ip, r.pattern): r.hits for r in suspicious_uri_requests(curated).collect()}
    assert got == dict(expected)


def test_a_host_is_silent_up_to_the_last_day_of_the_table(spark):
    # the only event of the second day has no host
    rows = [("a", dt.datetime(2026, 3, 1, 5))] * 50 + [(None, dt.datetime(2026, 3, 2, 5))]
    curated = spark.createDataFrame(rows, "host string, event_ts timestamp_ntz")
    assert [tuple(r) for r in silent_hosts(curated).collect()] == [("a", dt.date(2026, 3, 2), 50)]
    assert silent_hosts(curated.limit(50).where("host IS NOT NULL")).count() == 0


def test_a_steady_series_without_sourcetype_is_no_anomaly(spark):
    start = dt.datetime(2026, 3, 1)
    rows = [(None, start + dt.timedelta(hours=h)) for h in range(24 * 10) for _ in range(5)]
    curated = spark.createDataFrame(rows, "sourcetype string, event_ts timestamp_ntz")
    assert hourly_volume_anomalies(curated).count() == 0
