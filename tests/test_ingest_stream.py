"""Refreshes of the raw table from a folder.  All files are made up for the tests."""

import os
import time

from logsift.plans import flows
from logsift.sources.rawtable import RawTable
from logsift.streaming.ingest_stream import IngestStream


def put(path, text, age_seconds=0):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    changed = time.time() - age_seconds
    os.utime(path, (changed, changed))


def records_of(stream):
    return sorted((r.filename, r.row_number, r.raw) for r in stream.records().collect())


def statuses(stream):
    return {r.file_path: (r.status, r.rows_loaded, r.rows_rejected, r.rewritten) for r in stream.status().collect()}


def test_refreshes_load_each_file_once_and_tell_what_became_of_it(spark, tmp_path):
    stage, table = tmp_path / "stage", str(tmp_path / "raw")
    put(stage / "a b/one.json", '{"v":1}\n[{"v":2},{"v":3}]\n{bad\n', age_seconds=60)
    put(stage / "empty.json", "")
    assert statuses(IngestStream(spark, str(stage), table)) == {
        "a b/one.json": ("pending", None, None, False), "empty.json": ("empty", None, None, False)}
    IngestStream(spark, str(stage), table).refresh()
    first = [("a b/one.json", 1, '{"v":1}'), ("a b/one.json", 2, '{"v":2}'), ("a b/one.json", 3, '{"v":3}')]
    assert records_of(IngestStream(spark, str(stage), table)) == first

    put(stage / "a b/one.json", '{"v":"rewritten"}\n')
    put(stage / "late.json", '{"v":4}\n', age_seconds=40 * 86400)  # older than all loaded files
    put(stage / "blank.json", "\n \n")
    stream = IngestStream(spark, str(stage), table)
    assert statuses(stream)["late.json"] == ("pending", None, None, False)
    for _ in range(2):
        stream.refresh()
    assert records_of(stream) == [*first, ("late.json", 1, '{"v":4}')]
    assert statuses(stream) == {
        "a b/one.json": ("loaded", 3, 1, True), "empty.json": ("empty", None, None, False),
        "late.json": ("loaded", 1, 0, False), "blank.json": ("loaded", 0, 0, False)}

    again = stream.reset(str(tmp_path / "raw2"))
    again.refresh()
    assert records_of(again) == [("a b/one.json", 1, '{"v":"rewritten"}'), ("late.json", 1, '{"v":4}')]


def test_a_folder_is_scanned_for_line_numbers_and_for_rows_only(spark, tmp_path, monkeypatch):
    put(tmp_path / "stage/a.json", '{"v":1}\n')
    plans = []
    load = RawTable.load_lines

    def watched(self, lines, batch_id, ingest_ts):
        plans.append(lines._jdf.queryExecution().executedPlan().toString())
        load(self, lines, batch_id, ingest_ts)

    monkeypatch.setattr(RawTable, "load_lines", watched)
    table = RawTable(spark, str(tmp_path / "raw"))
    flows.load_folder(spark, table, str(tmp_path / "stage"))
    assert plans[0].count("FileScan text") == 2 and table.records().count() == 1
