"""The raw table: whole files, the file log, compaction and recovery.  All records are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from support import as_bag, tables
from logsift.operators import reports
from logsift.plans import flows, jobs
from logsift.sources.rawtable import RawTable
from logsift.sources.staging import list_files, read_lines, read_whole_files

T0 = dt.datetime(2026, 3, 1)
LINES = "file_path string, file_mtime timestamp_ntz, line_no bigint, line string"


def records_of(table):
    return sorted((r.filename, r.row_number, json.dumps(json.loads(r.raw), sort_keys=True)) for r in table.records().collect())


def lines(spark, *paths):
    return spark.createDataFrame([(path, T0, i, f'{{"file":"{path}","i":{i}}}') for path in paths for i in (1, 2, 3)], LINES)


def test_whole_files_give_the_same_rows_however_their_lines_break(spark, tmp_path):
    values = [{"a": 1, "b": [1, 2, {"c": None}]}, "text\nwith ] and }", None, 7, {"a": 1, "b": [1, 2, {"c": None}]}]
    layouts = {
        "x/one_line.json": json.dumps(values), "x/many.json": json.dumps(values, indent=4), "with space+%20.json": json.dumps(values, indent=1).replace("\n", "\r\n"),
        "bom.json": "\ufeff" + json.dumps(values, indent="\t") + "\n\n",
    }
    others = {
        "object.json": '{\n"a":\n1}', "none.json": "[\n]\n", "blank.json": " \n\t\n", "empty.json": "",
        "open.json": '[\n{"a":1},\n{"a":2}\n', "two.json": '{"a":1}\n{"a":2}\n', "twice.json": '[{"a":1,\n"a":2}]',
    }
    for name, text in (layouts | others).items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(text.encode())
    table = RawTable(spark, str(tmp_path / "raw"))
    for _ in range(2):
        flows.load_whole_files(table, read_whole_files(spark, str(tmp_path / "in")))
    expected = [(name, i, json.dumps(value, sort_keys=True)) for name in layouts for i, value in enumerate(values, 1)]
    assert records_of(table) == sorted([*expected, ("object.json", 1, '{"a": 1}')])
    rejects = {r.filename: (r.row_number, r.reason) for r in table.rejects().collect()}
    assert rejects == {"open.json": (1, "invalid_json"), "two.json": (1, "invalid_json"), "twice.json": (1, "duplicate_member")}
    log = {r.file_path: (r.records, r.rejects) for r in table.file_log().collect()}
    assert log == {name: (5, 0) for name in layouts} | {
        "object.json": (1, 0), "none.json": (0, 0), "blank.json": (0, 0), "empty.json": (0, 0),
        "open.json": (0, 1), "two.json": (0, 1), "twice.json": (0, 1),
    }


def test_a_listing_has_empty_files(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "empty%20.json").write_text("")
    (tmp_path / "full.json").write_text("{}")
    listed = {r.file_path: r for r in list_files(spark, str(tmp_path)).collect()}
    assert {name: row.size_bytes for name, row in listed.items()} == {"a b/empty%20.json": 0, "full.json": 2}
    for root in (f"file:{tmp_path}", f"file://{tmp_path}/"):
        assert {r.file_path for r in list_files(spark, root).collect()} == set(listed)
        assert {r.file_path for r in read_lines(spark, root).collect()} == {"full.json"}
    mtime = dt.datetime.fromtimestamp((tmp_path / "a b" / "empty%20.json").stat().st_mtime, dt.timezone.utc).replace(tzinfo=None)
    assert abs(listed["a b/empty%20.json"].last_modified - mtime) < dt.timedelta(seconds=1)


def test_a_file_without_records_is_not_loaded_again(spark, tmp_path):
    table = RawTable(spark, str(tmp_path / "raw"))
    flows.load_lines(table, spark.createDataFrame([("a.json", T0, 1, "  ")], LINES))
    flows.load_lines(table, spark.createDataFrame([("a.json", T0, 1, '{"late":1}')], LINES))
    assert records_of(table) == []


@pytest.mark.parametrize("stop_at", ["compacted/version=0/data", "compacted/version=0/files", "commits/version=0"])
def test_compaction_survives_a_stop_and_replayed_batches(spark, tmp_path, monkeypatch, stop_at):
    table = RawTable(spark, str(tmp_path / "raw"))
    for path in ("a", "b", "c"):
        flows.load_lines(table, lines(spark, path))
    expected = records_of(table)
    write = RawTable._write

    def stopping(self, df, sub, partition_by):
        if sub == stop_at:
            raise OSError("stopped")
        write(self, df, sub, partition_by)

    monkeypatch.setattr(RawTable, "_write", stopping)
    with pytest.raises(OSError):
        table.compact()
    monkeypatch.setattr(RawTable, "_write", write)
    table = RawTable(spark, str(tmp_path / "raw"))
    assert records_of(table) == expected
    files = table.data_files()
    assert table.compact() and not table.compact()
    assert records_of(table) == expected and table.data_files() < files
    table.load_lines(lines(spark, "b"), 1, flows.utc_now_literal())  # a replay of the second batch
    flows.load_lines(table, lines(spark, "a", "b", "c", "d"))  # only d is new
    expected = sorted(expected + [("d", i, json.dumps({"file": "d", "i": i})) for i in (1, 2, 3)])
    assert records_of(table) == expected
    assert table.compact()
    table.drop_superseded()
    assert records_of(table) == expected and records_of(RawTable(spark, str(tmp_path / "raw"))) == expected
    assert sorted(r.file_path for r in table.file_log().collect()) == ["a", "b", "c", "d"]


def test_compaction_keeps_every_loaded_row(spark):
    path = tables("odd")
    raw = spark.read.parquet(f"{path}/raw_events.parquet")
    assert as_bag(jobs.raw_table_compaction(spark, path, file_bytes=20_000).collect()) == as_bag(raw.collect())


def writing_tasks(folder):
    return {path.name.split("-")[1] for path in folder.rglob("part-*.parquet")}


def test_many_load_times_are_shared_by_several_tasks(spark, tmp_path):
    rows = [(T0 + dt.timedelta(hours=i % 100), f"f{i % 100}", i, '{"i":1}') for i in range(300)]
    raw = spark.createDataFrame(rows, "ingest_ts timestamp_ntz, filename string, row_number bigint, raw string").coalesce(1)
    table = RawTable(spark, str(tmp_path / "raw"))
    table.take_over(raw)
    assert len(writing_tasks(tmp_path / "raw" / "data")) > 1
    assert len(list((tmp_path / "raw" / "data").glob("batch_id=*"))) == table.data_files() == 100
    log = table.file_log()
    assert {(r.file_path, r.records) for r in log.collect()} == {(f"f{i}", 3) for i in range(100)}
    assert log.select("batch_id").distinct().count() == 100
    assert table.compact() and table.data_files() == 1
    table.drop_superseded()
    assert not list((tmp_path / "raw" / "data").glob("batch_id=*"))
    assert as_bag(table.records().collect()) == as_bag(raw.collect()) and table.file_log().count() == 100


def test_a_large_batch_is_shared_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("logsift.sources.rawtable.TASK_ROWS", 100)
    raw = spark.range(1000).selectExpr("timestamp_ntz'2026-03-01' AS ingest_ts", "'f' AS filename", "id AS row_number", "'{}' AS raw")
    table = RawTable(spark, str(tmp_path / "raw"))
    table.take_over(raw)
    assert len(writing_tasks(tmp_path / "raw" / "data")) > 2 and table.records().count() == 1000


def test_lines_of_a_compact_table_are_parsed_by_several_tasks(spark, tmp_path, monkeypatch):
    tasks = []
    monkeypatch.setattr(RawTable, "load_lines", lambda self, new, batch_id, ingest_ts: tasks.append(new.rdd.getNumPartitions()))
    flows.load_lines(RawTable(spark, str(tmp_path / "raw")), lines(spark, "a", "b", "c").coalesce(1))
    assert tasks[0] > 1


def test_day_report_reads_only_its_days(spark, tmp_path):
    curated = spark.read.parquet(f"{tables('odd')}/curated_events.parquet")
    flows.write_daily_partitions(curated, str(tmp_path / "days"))
    by_day = flows.read_daily_partitions(spark, str(tmp_path / "days"))
    whole = [tuple(r) for r in reports.suspicious_status_trend(curated).collect() if r.hr is not None]
    for first, last in (("2026-03-08", "2026-03-14"), ("2026-03-15", "2026-03-15"), ("2026-03-14", "2026-03-08")):
        report = reports.status_trend_for_days(by_day, first, last)
        assert [tuple(r) for r in report.collect()] == [r for r in whole if first <= str(r[0].date()) <= last]
        days = F.col("event_date").between(first, last)
        read = {r[0] for r in by_day.where(days).select(F.regexp_extract(F.input_file_name(), "event_date=([^/]*)/", 1)).distinct().collect()}
        assert all(first <= day <= last for day in read)
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(event_date" in plan or "LocalTableScan" in plan
