"""Time handling and JSON curation rules, on small rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from logsift.functions import timefn
from logsift.operators.curate import curate_records, curate_source
from logsift.operators.envelope import envelopes
from logsift.schema import SOURCE_SCHEMA


def test_rounding_half_up_to_whole_seconds(spark):
    df = spark.createDataFrame([(Decimal("1700000000.499"),), (Decimal("1700000000.500"),), (None,)], "t decimal(20,3)")
    got = [r[0] for r in df.select(timefn.epoch_to_event_ts(F.col("t"))).collect()]
    assert got == [dt.datetime(2023, 11, 14, 22, 13, 20), dt.datetime(2023, 11, 14, 22, 13, 21), None]


def test_hour_bucket_in_a_daylight_saving_gap(spark):
    # 02:30 does not exist in Los Angeles on 2024-03-10; wall time must still floor to 02:00
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00' AS ts, TIMESTAMP_NTZ'2024-11-03 01:59:59' AS ts2")
    row = df.select(timefn.hour_bucket(F.col("ts")), timefn.floor_ntz(F.col("ts2"), 600),
                    timefn.ntz_to_epoch_seconds(F.col("ts"))).first()
    assert row[0] == dt.datetime(2024, 3, 10, 2, 0)
    assert row[1] == dt.datetime(2024, 11, 3, 1, 50)
    assert row[2] == int((dt.datetime(2024, 3, 10, 2, 30) - dt.datetime(1970, 1, 1)).total_seconds())


def test_time_functions_do_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([(Decimal("1710037800.250"),), (Decimal("1699174799.999"),), (Decimal("0.500"),)],
                               "time_epoch decimal(20,3)")
    cols = [timefn.epoch_to_event_ts(F.col("time_epoch")), timefn.epoch_to_event_ts_ms(F.col("time_epoch")),
            timefn.hour_bucket(timefn.epoch_to_event_ts(F.col("time_epoch")))]
    seen = []
    for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata", "Australia/Lord_Howe"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        seen.append([tuple(r) for r in df.select(*cols).collect()])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert all(s == seen[0] for s in seen)
    assert seen[0][2][0] == dt.datetime(1970, 1, 1, 0, 0, 1)


def _curate(spark, records):
    df = spark.createDataFrame([(r,) for r in records], "raw string")
    return curate_records(df).collect()


def test_numbers_are_lenient_and_round_half_away_from_zero(spark):
    rows = _curate(spark, [
        '{"fields": {"http_status": "401"}}', '{"fields": {"http_status": 401.5}}',
        '{"fields": {"http_status": -401.5}}', '{"fields": {"http_status": "n/a"}}',
        '{"fields": {"http_status": 12345678901}}', '{"fields": {"http_status": true}}',
        '{"fields": {"http_status": null}}', '{"Fields": {"http_status": 401}}',
    ])
    assert [r["http_status"] for r in rows] == [401, 402, -402, None, None, None, None, None]


def test_text_kept_unchanged_and_other_values_as_json_text(spark):
    # made-up records for the test: odd spacing, escapes and a number where text is expected
    rows = _curate(spark, [
        '{"sourcetype": " Proxy:Access\\u00a0", "host": 17, "index": true, "time": "1700000000.5"}',
        '{"sourceType": "x", "event": "line1\\nline2"}',
        '[1, 2]',
        'not json',
    ])
    assert rows[0]["sourcetype"] == " Proxy:Access "
    assert rows[0]["host"] == "17" and rows[0]["index_name"] == "true"
    assert rows[0]["event_ts"] == dt.datetime(2023, 11, 14, 22, 13, 21)
    assert rows[1]["sourcetype"] is None and rows[1]["event"] == "line1\nline2"
    assert all(v is None for v in rows[2].asDict().values())
    assert all(v is None for v in rows[3].asDict().values())


def test_envelope_round_trip_keeps_values_and_drops_nulls(spark):
    src = spark.createDataFrame(
        [(Decimal("1772324088.791"), "webapp", "proxy:access", "host-1", "/var/log/a", "Ünïcode \"quoted\"",
          None, "User5", "signin", 401, None, 5_000_000_000, -1, "HIGH ")],
        SOURCE_SCHEMA,
    )
    env = envelopes(src).first()[0]
    assert '"src_ip"' not in env and '"uri"' not in env and '"fields":{' in env
    back = curate_records(envelopes(src).withColumnRenamed("envelope", "raw")).first()
    direct = curate_source(src).first()
    assert back == direct
    empty = spark.createDataFrame([(None,) * 14], SOURCE_SCHEMA)
    assert envelopes(empty).first()[0] == '{"fields":{}}'


def test_generator_is_repeatable_and_reaches_both_range_ends(spark):
    from logsift.operators.generate import generate_events, INDEX_NAMES

    now = dt.datetime(2026, 3, 1)
    a = generate_events(spark, 4000, seed=5, now=now)
    b = generate_events(spark.range(1).sparkSession, 4000, seed=5, now=now).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    stats = a.agg(F.min("bytes_out"), F.max("bytes_out"), F.countDistinct("index_name"), F.min("time_epoch"),
                  F.max("time_epoch"), F.count(F.when(F.col("http_status") == 200, 1))).first()
    assert stats[2] == len(INDEX_NAMES)
    assert 200 <= stats[0] and stats[1] <= 50000
    now_s = int((now - dt.datetime(1970, 1, 1)).total_seconds())
    assert Decimal(now_s - 86400) <= stats[3] and stats[4] <= Decimal(now_s) + Decimal("0.999")
    assert 0.6 < stats[5] / 4000 < 0.8
    assert a.schema == generate_events(spark, 1, seed=6, now=now).schema


def test_jobs_give_the_same_rows_in_any_session_zone(spark):
    from collections import Counter

    from support import tables
    from logsift.plans import jobs

    path = tables("odd")
    picked = [jobs.suspicious_status_trend, jobs.late_arrivals_by_hour, jobs.ingest_lag_report,
              jobs.brute_force_windows, jobs.curated_daily_partitions, jobs.epoch_to_event_time, jobs.user_sessions]
    seen = {}
    try:
        for zone in ["UTC", "Asia/Kathmandu", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            for job in picked:
                seen.setdefault(job.__name__, []).append(Counter(map(tuple, job(spark, path).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    for name, results in seen.items():
        assert all(r == results[0] for r in results), name


def test_raw_text_after_a_json_value_is_not_json(spark):
    rows = _curate(spark, ['{"host": "a"} trailing', '{"host": "b"}, {"host": "c"}', '  {"host": "d"}  '])
    assert [r["host"] for r in rows] == [None, None, "d"]
