"""The standardised event table and the loss report.  All records are made up."""

import datetime as dt
import json

import pytest

from support import tables
from logsift.operators import standardize
from logsift.plans import flows, jobs
from logsift.sources.versioned import VersionedTable

T0 = dt.datetime(2026, 3, 1)
SCHEMA = "filename string, row_number long, ingest_ts timestamp_ntz, raw string"
RECORDS = [
    {"time": 1772359200.5, "sourceType": " DNS:Query ", "Fields": {"SRC_IP": "10.0.0.1", "user": "-"}, "host": "Host-1 ", "tags": ["a", "b"]},
    {"sourcetype": None, "SOURCETYPE": "x", "fields": {"uri": "/a", "URI": "/b", "http_status": 401.5}, "FIELDS": {"severity": "HIGH"}, "tags": []},
    {"Sourcetype": "second", "SOURCETYPE": "First", "fields": {"http_status": "n/a", "Http_Status": 200}, "tags": "text", "Request_ID": "r"},
    {"index": "", "event": ["é", 1], "fields": None, "Fields": {"uri": "/c"}, "sourcetypeK": "other letter"},
]


def table_of(spark, texts):
    return spark.createDataFrame([("f", i, T0, text) for i, text in enumerate(texts)], SCHEMA)


def test_members_match_in_any_case_and_the_exact_one_wins(spark):
    raw = table_of(spark, [*map(json.dumps, RECORDS), "[1]", "{", '"text"'])
    rows = {r.row_number: r for r in standardize.standardize(raw).collect()}
    assert (rows[0].event_ts, rows[0].sourcetype, rows[0].src_ip, rows[0].user_name, rows[0].host, rows[0].first_tag) == (
        dt.datetime(2026, 3, 1, 10, 0, 1), "dns:query", "10.0.0.1", None, "Host-1", "a")
    assert (rows[1].sourcetype, rows[1].uri, rows[1].http_status, rows[1].severity, rows[1].first_tag) == (None, "/a", 402, None, None)
    assert (rows[2].sourcetype, rows[2].http_status, rows[2].first_tag, rows[2].request_id) == ("first", None, None, "r")
    assert (rows[3].index_name, rows[3].event, rows[3].uri) == (None, '["é",1]', None)
    assert {i: row.raw for i, row in rows.items() if not row.usable} == {4: "[1]", 5: "{", 6: '"text"'}


def test_the_table_is_replaced_only_when_every_record_is_in_it(spark, tmp_path):
    folder = tables("odd")
    raw = spark.read.parquet(f"{folder}/raw_events.parquet")
    table = flows.replace_standard_events(raw, str(tmp_path / "events"))
    assert table.read().count() == raw.select("filename", "row_number").distinct().count()
    assert flows.replace_standard_events(raw.limit(0), str(tmp_path / "events")).read().count() == 0
    with pytest.raises(RuntimeError):
        table.replace(table.read(), expected_rows=1)
    assert VersionedTable(spark, str(tmp_path / "events")).read().count() == 0


def plain_losses(texts):
    """Counts of the loss report for text and number columns, value by value."""
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    lower = lambda name: name.translate({i: i + 32 for i in range(65, 91)})
    report = {}
    from logsift.schema import ENVELOPE_PATHS

    for column, path, kind in [("event_ts", "$.time", "number"), *ENVELOPE_PATHS]:
        counts = [0, 0, 0, 0]
        for text in texts:
            try:
                record = json.loads(text, parse_float=Decimal)
            except ValueError:
                continue
            found, similar = [record], [record]
            for name in path[2:].split("."):
                found = [v[name] for v in found if isinstance(v, dict) and name in v]
                similar = [inner for v in similar if isinstance(v, dict) for key, inner in v.items() if lower(key) == name]
            value = found[0] if found else None
            if value is None:
                counts[3] += any(v is not None for v in similar)
                continue
            counts[0] += 1
            if kind == "number":
                try:
                    number = Decimal(str(value).strip()) if not isinstance(value, bool) else None
                    whole = number.quantize(Decimal(1), ROUND_HALF_UP) if number is not None else None
                except (InvalidOperation, ValueError):
                    whole = None
                if whole is None or abs(whole) >= 10**10:
                    counts[1] += 1
                elif whole != number and column != "event_ts":
                    counts[2] += 1
        report[column] = tuple(counts)
    return report


def test_losses_equal_counting_value_by_value(spark):
    folder = tables("odd")
    texts = [r.raw for r in spark.read.parquet(f"{folder}/raw_events.parquet").collect()]
    report = lambda df: {r.column: tuple(r)[1:] for r in df.collect()}
    assert report(jobs.curation_loss_report(spark, folder)) == plain_losses(texts)
    own = [*map(json.dumps, RECORDS), "{", "[1]"]
    assert report(standardize.curation_loss_report(table_of(spark, own))) == plain_losses(own)
    assert set(report(standardize.curation_loss_report(table_of(spark, own).limit(0))).values()) == {(0, 0, 0, 0)}
