"""Staged-line ingest: unwrapping, rejects, numbering and the first-version rule."""

import datetime as dt
import json

from pyspark.sql import functions as F

from support import tables
from logsift.operators import ingest
from logsift.operators.sequence import running_offsets
from logsift.plans import flows
from logsift.sources.rawtable import RawTable

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)
T1 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, file_mtime timestamp_ntz, line_no bigint, line string")


def test_numbering_unwraps_arrays_and_numbers_rejects(spark):
    # made-up staged lines, including a truncated record and a repeated member name
    rows = [("a.json", T0, i + 1, line) for i, line in enumerate([
        '{"k":1}', '[{"k":2},{"k":3}]', '', '{bad', '  {"k":4}\r', '[]', '{"a":1,"a":2}', '\ufeff{"k":5}',
        '{"o":{"x":1,"x":2}}', '{"a":1} x', '{"a":1}, {"b":2}', 'null', '[[1],{"z":null}]',
    ])]
    items = ingest.number_items(_lines(spark, rows)).orderBy("row_number").collect()
    got = [(r.row_number, r.reason, json.loads(r.text) if r.reason is None else r.text) for r in items]
    assert got == [
        (1, None, {"k": 1}), (2, None, {"k": 2}), (3, None, {"k": 3}), (4, "invalid_json", "{bad"),
        (5, None, {"k": 4}), (6, "duplicate_member", '{"a":1,"a":2}'), (7, None, {"k": 5}),
        (8, "duplicate_member", '{"o":{"x":1,"x":2}}'), (9, "invalid_json", '{"a":1} x'),
        (10, "invalid_json", '{"a":1}, {"b":2}'), (11, None, None), (12, None, [1]), (13, None, {"z": None}),
    ]


def test_running_offsets_match_a_plain_prefix_sum(spark):
    rows = [("f%d" % (i % 3), i, (i * 7) % 5) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "g string, o bigint, w bigint")
    got = {(r.g, r.o): r.offset for r in running_offsets(df, ["g"], "o", F.col("w"), "offset", chunk_span=16).collect()}
    deep = {(r.g, r.o): r.offset for r in running_offsets(df, ["g"], "o", F.col("w"), "offset", chunk_span=3, levels=3).collect()}
    flat = {(r.g, r.o): r.offset for r in running_offsets(df, ["g"], "o", F.col("w"), "offset", chunk_span=16, levels=1).collect()}
    expected, acc = {}, {}
    for g, o, w in sorted(rows, key=lambda r: (r[0], r[1])):
        expected[(g, o)] = acc.get(g, 0)
        acc[g] = acc.get(g, 0) + w
    assert got == expected and deep == expected and flat == expected


def test_first_version_counts_and_rerun_loads_nothing(spark, tmp_path):
    rows = [("a.json", T0, 1, '{"v":1}'), ("a.json", T1, 1, '{"v":2}'), ("a.json", T1, 2, '{"v":3}'),
            ("a.retry1.json", T1, 1, '{"v":1}')]
    table = RawTable(spark, str(tmp_path / "raw"))
    flows.load_lines(table, _lines(spark, rows))
    first = sorted((r.filename, r.row_number, r.raw) for r in table.records().collect())
    assert first == [("a.json", 1, '{"v":1}'), ("a.retry1.json", 1, '{"v":1}')]
    flows.load_lines(table, _lines(spark, rows))
    assert table.records().count() == 2


def canonical(value):
    """JSON value with integral numbers as ints, so 200 and 200.0 compare equal."""
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, list):
        return [canonical(v) for v in value]
    if isinstance(value, dict):
        return {k: canonical(v) for k, v in value.items()}
    return value


def _key(text):
    return json.dumps(canonical(json.loads(text)), sort_keys=True)


def _python_ingest(rows):
    """Plain-Python statement of the ingest rules, used as the expected answer."""
    def no_dups(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate member")
        return dict(pairs)

    first = {}
    for path, mtime, _, _ in rows:
        first[path] = min(first.get(path, mtime), mtime)
    records, rejects = set(), set()
    by_file = {}
    for path, mtime, no, line in rows:
        if mtime == first[path]:
            by_file.setdefault(path, []).append((no, line))
    for path, lines in by_file.items():
        n = 0
        for _, line in sorted(lines):
            text = line.lstrip("\ufeff").strip(" \t\r\n\x0b\x0c")
            if not text:
                continue
            try:
                value = json.loads(text, object_pairs_hook=no_dups)
            except ValueError:
                n += 1
                rejects.add((path, n))
                continue
            for element in (value if isinstance(value, list) else [value]):
                n += 1
                records.add((path, n, json.dumps(canonical(element), sort_keys=True)))
    return records, rejects


def test_ingest_matches_plain_python_on_the_staged_lines(spark):
    from logsift.plans import jobs

    path = tables("sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/stage_lines.parquet").collect()]
    expected_records, expected_rejects = _python_ingest(rows)
    got = {(r.filename, r.row_number, _key(r.raw))
           for r in jobs.ingest_staged_json(spark, path).collect()}
    assert got == expected_records
    rejects = {(r.filename, r.row_number) for r in jobs.quarantine_bad_records(spark, path).collect()}
    assert rejects == expected_rejects


def test_status_report_marks_pending_files_and_rewrites(spark):
    rows = [("a.json", T0, 1, '{"v":1}'), ("a.json", T1, 1, '[1,2]'), ("b.json", T1, 1, '{bad'),
            ("b.json", T1, 2, '[{"v":2},{"v":3}]')]
    report = {r.file_path: r for r in ingest.ingest_status_report(_lines(spark, rows), cutoff=T0).collect()}
    assert (report["a.json"].status, report["a.json"].rows_loaded, report["a.json"].rewritten) == ("loaded", 1, True)
    assert (report["b.json"].status, report["b.json"].rows_loaded, report["b.json"].rows_rejected) == ("pending", None, None)
    later = {r.file_path: r for r in ingest.ingest_status_report(_lines(spark, rows)).collect()}
    assert (later["b.json"].rows_loaded, later["b.json"].rows_rejected) == (2, 1)


def test_unwrap_outer_arrays_keeps_positions(spark):
    rows = [("a.json", T0, 1, '[{"v":1},{"v":2}]'), ("a.json", T0, 2, '{"v":3}'), ("a.json", T0, 3, '[]'),
            ("a.json", T0, 4, '{x'), ("a.json", T1, 1, '"text"')]
    got = sorted((r.file_mtime, r.line_no, r.position, r.record) for r in ingest.unwrap_outer_arrays(_lines(spark, rows)).collect())
    assert got == [(T0, 1, 1, '{"v":1}'), (T0, 1, 2, '{"v":2}'), (T0, 2, 1, '{"v":3}'), (T1, 1, 1, '"text"')]


def test_folder_reader_numbers_lines_across_splits(spark, tmp_path):
    root = tmp_path / "stage"
    (root / "x").mkdir(parents=True)
    lines = [json.dumps({"i": i, "pad": "p" * 50}) for i in range(3000)]
    (root / "x" / "big.json").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (root / "small.json").write_text('{"i":0}\r\n\n{"i":1}\n', encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        from logsift.sources.staging import read_lines

        got = {(r.file_path, r.line_no): r.line for r in read_lines(spark, str(root)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got[("x/big.json", 1)] == lines[0] and got[("x/big.json", 3000)] == lines[2999]
    assert all(got[("x/big.json", i + 1)] == lines[i] for i in range(3000))
    assert got[("small.json", 1)] == '{"i":0}\r' and got[("small.json", 2)] == "" and got[("small.json", 3)] == '{"i":1}'
