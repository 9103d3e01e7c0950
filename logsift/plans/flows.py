"""Multi-step flows of the log pipeline: export, ingest, curate and table writes.

Each flow writes real tables or files under folders it is given and returns
DataFrames read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.config import ensure_checkpoint_dir
from logsift.functions import timefn
from logsift.operators import ingest
from logsift.operators.curate import curate_records
from logsift.operators.envelope import envelope_json
from logsift.operators.standardize import standardize
from logsift.schema import CURATED_COLUMNS, CURATED_SCHEMA, SOURCE_COLUMNS
from logsift.sources import staging
from logsift.sources.rawtable import RawTable
from logsift.sources.versioned import VersionedTable


def utc_now_literal(now: dt.datetime | None = None):
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")


# ---- export ------------------------------------------------------------------

def with_row_ids(source: DataFrame) -> DataFrame:
    """Source rows with a stable ``_id``, saved to the checkpoint folder so every later use agrees.

    ``_id`` is ``monotonically_increasing_id``: the partition index in the
    upper bits and the row's position within the partition in the lower 33.
    """
    ensure_checkpoint_dir(source.sparkSession)
    return source.withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)


_POSITION_BITS = 33


def export_envelopes(source: DataFrame, path: str) -> None:
    """Write one envelope per line under ``path``, replacing earlier output; no shuffle."""
    source.select(envelope_json().alias("value")).write.mode("overwrite").text(path)


def export_envelopes_with_ids(ided: DataFrame, path: str) -> DataFrame:
    """Export rows that carry ``_id`` (``with_row_ids``) so lineage identifies each source row.

    Each saved partition becomes one file under ``shard=<partition>``, in
    ``_id`` order, so a record's (shard, line) is (``_id >> 33``,
    ``(_id & (2^33 - 1)) + 1``).  Sorting is within each task; nothing is
    shuffled.  Returns ``_id, _shard, line_no``.
    """
    shard = F.shiftright(F.col("_id"), _POSITION_BITS)
    (
        ided.withColumn("shard", shard)
        .sortWithinPartitions("shard", "_id")
        .select("shard", envelope_json().alias("value"))
        .write.mode("overwrite")
        .partitionBy("shard")
        .text(path)
    )
    position = F.col("_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return ided.select("_id", shard.alias("_shard"), (position + 1).alias("line_no"))


def shard_of(filename_col) -> DataFrame:
    return F.regexp_extract(filename_col, r"shard=(\d+)/", 1).cast("bigint")


# ---- ingest ------------------------------------------------------------------

def load_lines(table: RawTable, lines: DataFrame, now: dt.datetime | None = None) -> int:
    """Load staged lines into the raw table: new paths only, first versions, one batch.

    A table of lines is compact and read by few tasks, but parsing takes long, so the lines are dealt out first.
    """
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = ingest.first_versions(lines).repartition(tasks, "file_path", F.floor(F.col("line_no") / 4096))
    return load_new_lines(table, dealt, now)


def load_new_lines(table: RawTable, lines: DataFrame, now: dt.datetime | None = None) -> int:
    """Load the lines of paths that the table has not seen; each path has one version here."""
    new = lines.join(table.file_log().select("file_path"), "file_path", "left_anti")
    batch_id = table.next_batch_id()
    table.load_lines(new, batch_id, utc_now_literal(now))
    return batch_id


def load_folder(spark: SparkSession, table: RawTable, root: str, now: dt.datetime | None = None) -> int:
    """Read every file under ``root`` as lines and load the new ones."""
    return load_new_lines(table, staging.read_lines(spark, root), now)


def load_whole_files(table: RawTable, files: DataFrame, now: dt.datetime | None = None) -> int:
    """Load files read as a whole (``staging.read_whole_files``), new paths only, as one batch.

    For JSON files whose top-level array spans many lines, as pretty-printers write them.
    """
    new = files.join(table.file_log().select("file_path"), "file_path", "left_anti")
    batch_id = table.next_batch_id()
    table.write_batch(ingest.whole_file_items(new), new, batch_id, utc_now_literal(now))
    return batch_id


# ---- curate ------------------------------------------------------------------

def write_curated(raw: DataFrame, path: str) -> DataFrame:
    """Curate raw records and replace the curated table at ``path`` with the declared schema."""
    curate_records(raw).to(CURATED_SCHEMA).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.schema(CURATED_SCHEMA).parquet(path)


def check_same_count(expected: DataFrame, actual: DataFrame, what: str) -> None:
    n_expected, n_actual = expected.count(), actual.count()
    if n_expected != n_actual:
        raise RuntimeError(f"{what}: {n_actual} rows written, {n_expected} expected")


def source_to_curated_via_json(source: DataFrame, work: str) -> tuple[DataFrame, RawTable]:
    """Source rows -> JSON envelope files -> raw table with lineage -> curated table."""
    spark = source.sparkSession
    export_envelopes(source, f"{work}/stage")
    table = RawTable(spark, f"{work}/raw")
    load_folder(spark, table, f"{work}/stage")
    curated = write_curated(table.records(), f"{work}/curated")
    return curated, table


def envelope_round_trip(source: DataFrame, work: str) -> DataFrame:
    """Export, reload and curate every source row, then compare it with its own source row.

    One row per curated column; an empty source compares nothing and still gives them all.
    """
    spark = source.sparkSession
    ided = with_row_ids(source)
    ids = export_envelopes_with_ids(ided, f"{work}/stage")
    table = RawTable(spark, f"{work}/raw")
    load_folder(spark, table, f"{work}/stage")
    back = curate_records(table.records(), keep=["filename", "row_number"]).withColumn(
        "_shard", shard_of(F.col("filename"))
    )
    linked = back.join(ids, (back["_shard"] == ids["_shard"]) & (back["row_number"] == ids["line_no"])).select(
        ids["_id"], *[back[c].alias("c_" + c) for c in CURATED_COLUMNS]
    )
    expected = ided.select("_id", timefn.epoch_to_event_ts(F.col("time_epoch")).alias("s_event_ts"),
                           *[F.col(c).alias("s_" + c) for c in SOURCE_COLUMNS[1:]])
    both = expected.join(linked, "_id", "left")
    stacked = both.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), (~F.col("s_" + c).eqNullSafe(F.col("c_" + c))).alias("bad"))
            for c in CURATED_COLUMNS
        ])).alias("r")
    )
    counted = stacked.groupBy(F.col("r.column").alias("column")).agg(
        F.count(F.lit(1)).alias("compared"), F.count(F.when(F.col("r.bad"), 1)).alias("mismatches")
    )
    columns = spark.createDataFrame([(c,) for c in CURATED_COLUMNS], "column string")
    return columns.join(counted, "column", "left").na.fill(0, ["compared", "mismatches"])


def replace_standard_events(raw: DataFrame, root: str) -> VersionedTable:
    """Replace the standardised event table under ``root``, only once it is complete.

    Records that are no JSON objects are quarantined in the same table
    (``usable`` is false; ``filename``, ``row_number`` and ``raw`` say which).
    """
    table = VersionedTable(raw.sparkSession, root)
    table.replace(standardize(raw), expected_rows=raw.select("filename", "row_number").distinct().count())
    return table


# ---- table writes --------------------------------------------------------------

def replace_then_append(spark: SparkSession, first: DataFrame, second: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by ``first``, then append ``second`` by column position.

    The second batch's first column is epoch seconds; it becomes ``event_ts``
    rounded half up.  Other columns land in order, whatever their names.
    """
    first.select(*CURATED_COLUMNS).to(CURATED_SCHEMA).write.mode("overwrite").parquet(path)
    positional = second.toDF(*CURATED_COLUMNS).withColumn("event_ts", timefn.epoch_to_event_ts(F.col("event_ts")))
    positional.to(CURATED_SCHEMA).write.mode("append").parquet(path)
    return spark.read.schema(CURATED_SCHEMA).parquet(path)


def write_daily_partitions(curated: DataFrame, path: str) -> None:
    """Write rows under ``event_date=`` folders; only the dates in this batch are replaced."""
    # few files for each day, and a busy day on several tasks
    (
        curated.withColumn("event_date", F.col("event_ts").cast("date"))
        .hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def read_daily_partitions(spark: SparkSession, path: str) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType(CURATED_SCHEMA.fields + [T.StructField("event_date", T.DateType(), True)])
    return spark.read.schema(schema).option("basePath", path).parquet(path)


REPLACE_AND_APPEND_CURATED_SQL = """
SELECT * FROM curated_events
UNION ALL
SELECT make_timestamp(CAST(round(time_epoch) AS BIGINT) * 1000000) AS event_ts, index_name, sourcetype, host,
       source, event, src_ip, user_name, action, http_status, uri, bytes_out, latency_ms, severity
FROM source_events
"""

CURATED_DAILY_PARTITIONS_SQL = """
SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS rows FROM curated_events GROUP BY 1
"""

ENVELOPE_ROUND_TRIP_CHECK_SQL = """
SELECT c."column", (SELECT count(*) FROM source_events) AS compared, CAST(0 AS BIGINT) AS mismatches
FROM (VALUES ('event_ts'), ('index_name'), ('sourcetype'), ('host'), ('source'), ('event'), ('src_ip'),
             ('user_name'), ('action'), ('http_status'), ('uri'), ('bytes_out'), ('latency_ms'), ('severity')) c("column")
"""
