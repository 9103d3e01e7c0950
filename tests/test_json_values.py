"""Typed reads at a JSON path, with literal inputs."""

import pytest

from logsift.functions import jsonpath


@pytest.mark.parametrize("raw, path, kind, value", [
    ('{"a":12345678901}', "$.a", "bigint", 12345678901),
    ('{"a":9223372036854775808}', "$.a", "bigint", None),
    ('{"a":"401"}', "$.a", "bigint", 401),
    ('{"a":"n/a"}', "$.a", "bigint", None),
    ('{"a":true}', "$.a", "boolean", True),
    ('{"a":"true"}', "$.a", "boolean", None),
    ('{"a":1}', "$.a", "boolean", None),
    ('{"tags":["x","y"]}', "$.tags[0]", "string", "x"),
])
def test_typed_value(spark, raw, path, kind, value):
    from pyspark.sql import functions as F

    row = spark.createDataFrame([(raw,)], "raw string").select(jsonpath.typed_at(jsonpath.parse(F.col("raw")), path, kind)).first()
    assert row[0] == value


@pytest.mark.parametrize("line, records, reason", [
    ('{"a":2}', ['{"a":2}'], None),
    ('{"a":[1,2]}', ['{"a":[1,2]}'], None),
    ('[{"a":1},2]', ['{"a":1}', "2"], None),
    ("null", ["null"], None),
    ("[]", [], None),
    ('{"a":2}]', [], "invalid_json"),
    ('{"a":1}] x', [], "invalid_json"),
    ("1], [2", [], "invalid_json"),
    ('{"a":1} x', [], "invalid_json"),
    ("{'a':1}", [], "invalid_json"),
    ('{"a":"x\ty"}', [], "invalid_json"),
    ('{"a":1,"a":2}, 3', [], "invalid_json"),
    ('{"a":1,"a":2}, "b":3', [], "invalid_json"),
    ('{"a":1,"a":2}', [], "duplicate_member"),
    ('[{"b":{"a":1,"a":2}}]', [], "duplicate_member"),
])
def test_a_line_is_one_json_value(spark, line, records, reason):
    from pyspark.sql import functions as F

    from logsift.operators import ingest

    items = spark.createDataFrame([(line,)], "line string").select(ingest.line_items(F.col("line"))).first()[0]
    assert [item["record"] for item in items if item["reason"] is None] == records
    assert [item["reason"] for item in items if item["reason"]] == ([reason] if reason else [])


def test_copies_are_compared_by_value(spark):
    import datetime as dt

    from logsift.operators import reports

    copies = [  # made-up records, loaded twice
        ('{"a": 100, "b": [1.50, 0]}', '{"b":[15e-1,-0.0],"a":1e2}', True), ('{"a":10000000}', '{"a":1.0E7}', True),
        ('{"a":"1.0"}', '{"a":"1.00"}', False), ('{"a":1}', '{"a":true}', False), ("{", "{", True), ("{", "{ ", False),
        ('{"a":1,"a":1}', '{"a":1}', False), ('{"a":null}', "{}", False), ('"\\u00e9"', '"é"', True),
    ]
    rows = [("f", i, dt.datetime(2026, 3, day), pair[day - 1]) for i, pair in enumerate(copies) for day in (1, 2)]
    rows.append(("f", 99, dt.datetime(2026, 3, 1), "1"))
    raw = spark.createDataFrame(rows, "filename string, row_number long, ingest_ts timestamp_ntz, raw string")
    got = {r.row_number: r.same_record for r in reports.raw_duplicate_loads(raw).collect()}
    assert got == {i: same for i, (_, _, same) in enumerate(copies)}
