"""Queries without one fixed answer: checked against brute force or held-out accuracy."""

import math
from collections import Counter

from pyspark.sql import functions as F

from support import tables
from logsift.operators import graph, profile, reports, sketches
from logsift.operators import tables as table_ops
from logsift.plans import jobs


def _curated(spark, folder="odd"):
    return spark.read.parquet(f"{tables(folder)}/curated_events.parquet")


def test_heavy_hitters_meet_their_bounds(spark):
    df = _curated(spark, "sf0.01")
    values = [r[0] for r in df.select("src_ip").collect() if r[0] is not None]
    exact, n = Counter(values), len(values)
    # a small summary must still bound every estimate
    small = {r.src_ip: r.estimate for r in sketches.heavy_hitters(df, "src_ip", phi=0.01, tracked=300).collect()}
    for ip, est in small.items():
        assert exact[ip] <= est <= exact[ip] + n / 51
    assert all(ip in small for ip, f in exact.items() if f >= 0.01 * n)
    default = {r.src_ip: r.estimate for r in jobs.heavy_hitter_ips_approx(spark, tables("sf0.01")).collect()}
    for ip, f in exact.items():
        if f >= 0.01 * n:
            assert ip in default
        if f < 0.005 * n:
            assert ip not in default
    for ip, est in default.items():
        assert exact[ip] <= est <= exact[ip] + 0.001 * n
    assert sketches.heavy_hitters(df.limit(0), "src_ip").collect() == []
    assert sketches.heavy_hitters(df.where("src_ip is null"), "src_ip").collect() == []


def test_approx_distinct_users_within_error(spark):
    df = _curated(spark)
    exact = {r.src_ip: (r.users, r.events) for r in reports.distinct_users_per_ip(df).collect()}
    got = {r.src_ip: (r.users, r.events) for r in reports.approx_distinct_users_per_ip(df).collect()}
    assert got.keys() == exact.keys()
    close = 0
    for ip, (users, events) in got.items():
        x, ev = exact[ip]
        assert events == ev
        assert abs(users - x) <= max(3, 0.15 * x)
        close += abs(users - x) <= max(2, 0.05 * x)
    assert close >= 0.99 * len(got)


def test_approx_p95_rank_error(spark):
    df = _curated(spark)
    values = {}
    for st, lat in df.select("sourcetype", "latency_ms").collect():
        if lat is not None:
            values.setdefault(st, []).append(lat)
    for row in reports.latency_p95_approx(df).collect():
        vals = sorted(values.get(row.sourcetype, []))
        if not vals:
            assert row.p95_latency_ms is None
            continue
        n, target = len(vals), math.ceil(0.95 * len(vals))
        positions = [i + 1 for i, v in enumerate(vals) if v == row.p95_latency_ms]
        assert positions and min(abs(p - target) for p in positions) <= max(1, 0.001 * n)


def test_exact_p95_takes_an_actual_value(spark):
    df = spark.createDataFrame([("a", v) for v in range(10, 101, 10)] + [("b", None), (None, 7)], "sourcetype string, latency_ms bigint")
    got = {r.sourcetype: r.p95_latency_ms for r in reports.latency_p95_by_sourcetype(df).collect()}
    assert got == {"a": 100, "b": None, None: 7}


def test_stratified_sample_is_a_seeded_submultiset(spark):
    df = _curated(spark, "sf0.01")
    a = table_ops.stratified_sample(df, 0.05, seed=7)
    b = table_ops.stratified_sample(df.repartition(3), 0.05, seed=7)
    rows_a, rows_b = Counter(map(tuple, a.collect())), Counter(map(tuple, b.collect()))
    assert rows_a == rows_b
    full = Counter(map(tuple, df.collect()))
    assert all(full[r] >= c for r, c in rows_a.items())
    strata = Counter(r[2] for r in full.elements())
    kept = Counter(r[2] for r in rows_a.elements())
    for st, n in strata.items():
        assert abs(kept[st] - n * 0.05) <= 3 * math.sqrt(n * 0.05 * 0.95) + 1


def test_sample_draws_each_copy_of_a_large_copy_set(spark):
    # one made-up row repeated 20,000 times: its copies are drawn independently, in blocks
    row = spark.createDataFrame([(None, "i", "s", "h", "src", "e", "1.2.3.4", "u", "a", 200, "/", 1, 2, "low")],
                                _curated(spark).schema)
    many = row.withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(20000)))).drop("_n")
    kept = table_ops.stratified_sample(many, 0.01, seed=3, block=4096).count()
    assert abs(kept - 200) <= 3 * math.sqrt(20000 * 0.01 * 0.99) + 1


def test_components_match_union_find(spark):
    df = _curated(spark)
    pairs = {(u, ip) for u, ip in df.select("user_name", "src_ip").collect()
             if u not in (None, "", "-") and ip not in (None, "", "-")}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, ip in pairs:
        parent[find(("u", u))] = find(("i", ip))
    members = {}
    for u, ip in pairs:
        members.setdefault(find(("u", u)), (set(), set()))
        members[find(("u", u))][0].add(u)
        members[find(("u", u))][1].add(ip)
    expected = {}
    for users, ips in members.values():
        for u in users:
            expected[u] = (min(users), len(users), len(ips))
    got = {r.user_name: (r.component_id, r.users, r.ips) for r in graph.user_ip_components(df).collect()}
    assert got == expected


def test_schema_profile_matches_a_python_walk(spark):
    import json

    raw = spark.read.parquet(f"{tables('sf0.001')}/raw_events.parquet")
    expected = Counter()
    for (text,) in raw.select("raw").collect():
        found = set()

        def walk(v, path):
            kind = ("object" if isinstance(v, dict) else "array" if isinstance(v, list) else "string"
                    if isinstance(v, str) else "boolean" if isinstance(v, bool) else "null" if v is None else "number")
            found.add((path, kind))
            if isinstance(v, dict):
                for k, x in v.items():
                    walk(x, f"{path}.{k}")
            elif isinstance(v, list):
                for x in v:
                    walk(x, f"{path}[*]")

        try:
            walk(json.loads(text), "$")
        except ValueError:
            found.add(("$", "invalid"))
        expected.update(found)
    got = {(r.path, r.json_type): r.rows for r in profile.raw_schema_profile(raw).collect()}
    assert got == dict(expected)


def test_trained_classifier_reaches_held_out_accuracy(spark):
    labels = ["benign", "credential_attack", "mfa_failure", "bot_or_rate_abuse", "waf_block", "admin_risk", "payment_fraud"]
    rows = jobs.threat_classifier_train_eval(spark, tables("sf0.01")).collect()
    assert rows and all(r.predicted in labels for r in rows)
    assert sum(r.predicted == r.label for r in rows) >= 0.85 * len(rows)


def test_components_on_a_long_chain(spark):
    # made-up chain u000 - 10.0.0.0 - u001 - 10.0.0.1 - ... : one component, found in few rounds
    rows = []
    for i in range(300):
        rows.append((f"u{i:03d}", f"10.0.{i // 250}.{i % 250}"))
        rows.append((f"u{i + 1:03d}", f"10.0.{i // 250}.{i % 250}"))
    df = spark.createDataFrame(rows, "user_name string, src_ip string")
    got = {r.user_name: (r.component_id, r.users, r.ips) for r in graph.user_ip_components(df).collect()}
    assert set(got.values()) == {("u000", 301, 300)} and len(got) == 301


def test_sessions_cross_hour_buckets_and_split_on_gaps(spark):
    import datetime as dt

    from logsift.operators.detections import user_sessions

    base = dt.datetime(2026, 3, 1, 0, 50)
    # made-up activity: a 5-hour session of events every 20 minutes, a gap of exactly 30 minutes
    # (same session), then a 31-minute gap (new session); a second account with a repeated time
    times = [base + dt.timedelta(minutes=20 * i) for i in range(16)]
    times += [times[-1] + dt.timedelta(minutes=30), times[-1] + dt.timedelta(minutes=61)]
    rows = [("alice", t, f"ip{i % 3}") for i, t in enumerate(times)]
    rows += [("bob", base, "x"), ("bob", base, "y"), ("-", base, "z"), (None, base, "z")]
    df = spark.createDataFrame(rows, "user_name string, event_ts timestamp_ntz, src_ip string")
    got = sorted(tuple(r) for r in user_sessions(df).collect())
    assert got == [
        ("alice", times[0], times[16], 17, 3),
        ("alice", times[17], times[17], 1, 1),
        ("bob", base, base, 2, 2),
    ]


def test_exact_quantiles_match_brute_force_across_buckets(spark):
    import random

    from logsift.operators.quantiles import exact_quantiles

    rng = random.Random(11)
    # made-up values: negatives, heavy ties, a group of NULLs only and a NULL group key
    rows = [(g, rng.choice([None, rng.randint(-300, 300), rng.randint(0, 5)])) for g in ["a", "b", None] for _ in range(700)]
    rows += [("empty", None)] * 5 + [("one", 42)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    qs = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p0": 0.001}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", qs, count_col="n", max_col="top", bucket_bits=3).collect()}
    for key in {r[0] for r in rows}:
        values = sorted(v for k, v in rows if k == key and v is not None)
        row = got[key]
        assert row.n == len(values)
        assert row.top == (values[-1] if values else None)
        for name, q in qs.items():
            expected = values[math.ceil(round(q * len(values), 9)) - 1] if values else None
            assert row[name] == expected, (key, name)


def test_more_events_are_compared_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(table_ops, "TASK_ROWS", 10)
    events = spark.range(400).selectExpr("id % 200 as a", "if(id % 2 = 0, null, 'x') as b")
    found = table_ops.dedupe_events(events, ["a", "b"])
    assert found.rdd.getNumPartitions() == 40
    assert found.where("copies = 2").count() == 200


def test_profile_counts_a_row_once_without_comparing_rows(spark, capsys):
    raw = spark.createDataFrame([('{"a.b": 1, "a": {"b": 2, "c": [1, 2, "x"]}}',), ('{"a.b": 3}',), ("{",)], "raw string")
    found = profile.raw_schema_profile(raw)
    found.explain()
    assert "_rid" not in capsys.readouterr().out
    assert {(r.path, r.json_type): r.rows for r in found.collect()} == {
        ("$", "object"): 2, ("$", "invalid"): 1, ("$.a", "object"): 1, ("$.a.b", "number"): 2,
        ("$.a.c", "array"): 1, ("$.a.c[*]", "number"): 1, ("$.a.c[*]", "string"): 1,
    }
