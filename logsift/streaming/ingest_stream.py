"""Incremental ingest of a staging folder into the raw table.

``IngestStream.refresh()`` reads the folder as a file stream of text lines
(no schema inferred), loads only files it has not seen, and blocks until
they are in the raw table.  The file stream's log in the checkpoint is the
memory of loaded paths: a file rewritten in place is never read again, a
copy under a new path is a new file.  Each micro-batch numbers lines per
file, unwraps arrays, sets rejects aside and writes one raw-table batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.sources import staging
from logsift.sources.rawtable import RawTable
from logsift.streaming.common import run_available


class IngestStream:
    def __init__(self, spark: SparkSession, staging_root: str, table_root: str, max_files_per_batch: int = 1000):
        self.spark = spark
        self.staging_root = staging_root.rstrip("/")
        self.table = RawTable(spark, table_root)
        self.checkpoint = table_root.rstrip("/") + "/_checkpoint"
        self.max_files = max_files_per_batch
        self.last_progress = None

    def _stream(self) -> DataFrame:
        return (
            self.spark.readStream.format("text")
            .option("lineSep", "\n")
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", self.max_files)
            .option("maxFileAge", "36500d")  # late files count too, and a path once loaded is never forgotten
            .load(self.staging_root)
            .select("value", "_metadata")
        )

    def _load_batch(self, batch: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        from logsift.plans.flows import utc_now_literal

        lines = staging.with_line_numbers(batch, self.staging_root)
        self.table.load_lines(lines, batch_id, utc_now_literal(now))

    def refresh(self) -> dict | None:
        """Load the files that arrived since the last refresh; returns the stream's last progress report."""
        query = run_available(self._stream().writeStream.foreachBatch(self._load_batch), self.checkpoint)
        self.last_progress = query.lastProgress
        return self.last_progress

    def reset(self, table_root: str) -> "IngestStream":
        """Start over: a new raw table and its checkpoint, together, in a new folder.

        The next refresh loads every file in the staging folder again.  The old
        table folder is left as it is.
        """
        return IngestStream(self.spark, self.staging_root, table_root, self.max_files)

    def status(self) -> DataFrame:
        """Every staged file and what became of it, from the listing and the file log; no file is opened.

        ``status`` is loaded, pending (the next refresh loads it) or empty.
        ``rewritten`` tells that the file changed after it was loaded; such
        changes are never loaded.
        """
        log = self.table.file_log().select("file_path", F.col("file_mtime").alias("loaded_version"), "records", "rejects")
        loaded = F.col("loaded_version").isNotNull()
        return staging.list_files(self.spark, self.staging_root).join(log, "file_path", "left").select(
            "file_path", "last_modified", "size_bytes",
            F.when(loaded, "loaded").when(F.col("size_bytes") == 0, "empty").otherwise("pending").alias("status"),
            F.col("records").alias("rows_loaded"), F.col("rejects").alias("rows_rejected"),
            F.coalesce(F.col("last_modified") > F.col("loaded_version"), F.lit(False)).alias("rewritten"),
        )

    def records(self) -> DataFrame:
        return self.table.records()

    def rejects(self) -> DataFrame:
        return self.table.rejects()
