"""Incident operators against plain-Python versions.  All events and addresses are made up."""

import datetime as dt
import json
import random
import re
from collections import defaultdict

from support import tables
from logsift.operators import detections, incidents
from logsift.plans import jobs

T0 = dt.datetime(2026, 3, 1, 10)


def plain_spray(rows, minutes, threshold):
    found = set()
    for ip, user, at, status, action in rows:
        if action == "signin" and status == 200 and None not in (ip, user, at) and ip not in ("", "-"):
            failed = [u for i, u, t, s, a in rows if a == "signin" and s == 401 and i == ip and None not in (u, t)
                      and at - dt.timedelta(minutes=minutes) <= t < at]
            if len(set(failed)) >= threshold:
                found.add((ip, user, at, len(set(failed)), len(failed), user in failed))
    return found


def test_spray_equals_comparing_every_pair(spark):
    draw = random.Random(2)
    rows = []
    for _ in range(900):
        at = T0 + dt.timedelta(minutes=draw.choice([0, 1, 29, 30, 59, 60, 61, 90, 119, 120, draw.randrange(400)]), microseconds=draw.choice([0, 0, 1]))
        rows.append((draw.choice(["a", "a", "a", "b", "-", "", None]), draw.choice("uvwxyzUé") if draw.random() > 0.02 else None,
                     at if draw.random() > 0.02 else None, draw.choice([200, 401, 401, 403, None]), draw.choice(["signin"] * 9 + ["signout"])))
    table = spark.createDataFrame(rows, "src_ip string, user_name string, event_ts timestamp_ntz, http_status long, action string")
    for minutes, threshold in ((60, 5), (7, 2)):
        got = [tuple(r) for r in incidents.spray_then_signin(table, minutes, threshold).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_spray(rows, minutes, threshold) != set()


def test_cases_of_one_address_neither_overlap_nor_touch(spark):
    by_address = defaultdict(list)
    for row in jobs.incident_cases(spark, tables("odd")).collect():
        by_address[row.src_ip].append((row.incident_start, row.incident_end))
    for spells in by_address.values():
        spells.sort()
        assert all(end < start for (_, end), (start, _) in zip(spells, spells[1:]))


def strings(value):
    if isinstance(value, str):
        yield value
    for inner in value.values() if isinstance(value, dict) else value if isinstance(value, list) else ():
        yield from strings(inner)


def plain_terms(text):
    return {term.strip(".:").lower() for term in re.findall("[A-Za-z0-9.:]+", text)} - {""}


def test_sweep_finds_whole_terms_in_every_string_value(spark):
    records = [
        {"fields": {"src_ip": "10.1.1.1"}, "event": "from 10.1.1.12 to 10.1.1.1."},
        {"10.1.1.1": "a name, not a value", "event": "x10.1.1.1 10.1.1.1x"},
        {"time": 1772359200, "deep": [[{"a": ["via\n10.1.1.1\\", 10.1]}]], "fields": {"src_ip": "FE80::1"}},
        {"event": 'quoted "10.1.1.1": in text', "time": "1772359201.2"}, "10.1.1.1", ["fe80::1:", 7],
    ]
    rows = [("f", i, T0, json.dumps(record)) for i, record in enumerate(records)]
    rows += [("f", 0, T0 - dt.timedelta(days=1), '"an older load of 10.9.9.9"'), ("f", 90, T0, '{"event": "10.1.1.1"'),
             ("f", 91, T0, r'{"event": "10.1.1.1 ' + "line\\n" * 9000 + '"}')]
    raw = spark.createDataFrame(rows, "filename string, row_number long, ingest_ts timestamp_ntz, raw string")
    wanted = spark.createDataFrame([(x,) for x in (" 10.1.1.1 ", "10.1.1.1", "Fe80::1", "10.9.9.9", "-", "", None)], "indicator string")
    got = {r.indicator: tuple(r)[1:] for r in incidents.indicator_sweep(raw, wanted).collect()}
    times = dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 10, 0, 1)
    assert got == {"10.1.1.1": (5, 4, *times), "fe80::1": (2, 1, times[0], times[0])}


def test_sweep_equals_a_search_of_every_record(spark):
    folder = tables("odd")
    raw = spark.read.parquet(f"{folder}/raw_events.parquet").collect()
    latest = {}
    for row in raw:
        key = row.filename, row.row_number
        latest[key] = max(latest.get(key, (row.ingest_ts, "")), (row.ingest_ts, row.raw), key=lambda x: (x[0], x[1].encode()))
    attackers = detections.suspicious_uri_requests(spark.read.parquet(f"{folder}/curated_events.parquet")).collect()
    wanted = {r.src_ip.strip().lower() for r in attackers if r.src_ip} - {"", "-"}
    expected = defaultdict(lambda: [0, 0])
    for _, text in latest.values():
        try:
            value = json.loads(text)
        except ValueError:
            continue
        typed = value.get("fields") if isinstance(value, dict) else None
        typed = plain_terms(str(typed.get("src_ip"))) if isinstance(typed, dict) else set()
        for term in set().union(*map(plain_terms, strings(value))) & wanted:
            expected[term][0] += 1
            expected[term][1] += term not in typed
    got = {r.indicator: [r.records, r.only_elsewhere] for r in jobs.indicator_sweep(spark, folder).collect()}
    assert got == expected and got


def test_sessions_split_after_a_fraction_of_a_second(spark):
    times = [T0, T0 + dt.timedelta(seconds=1800), T0 + dt.timedelta(seconds=3600.4), T0 + dt.timedelta(seconds=5400.4)]
    table = spark.createDataFrame([("u", at, "a") for at in times], "user_name string, event_ts timestamp_ntz, src_ip string")
    assert sorted(r.events for r in detections.user_sessions(table).collect()) == [2, 2]
