"""The raw table: loaded records with lineage, their rejects and a file log.

Layout under the table folder::

    data/batch_id=N/kind=record/   ingest_ts, filename, row_number, text, file_mtime
    data/batch_id=N/kind=reject/   same columns, reason set
    files/batch_id=N/              file_path, file_mtime, records, rejects
                                   (own_batch too, where one folder logs all batches up to N)
    compacted/version=K/           data and files of many batches, in fewer and larger files
    commits/version=K/             one row: version, through (the last batch in it)

A batch is written in one job: records and rejects are one DataFrame split
by ``partitionBy('kind')``, so the parse and numbering run once.  Writing a
batch replaces that batch's folders only, so replaying a batch after a
failure (as ``foreachBatch`` may) gives the same table, never a doubled one.
The file log names every file read, those without records too; it is how a
rerun knows which paths it already loaded.

``compact`` rewrites the table into few files.  Readers take the newest
committed version and the batches after it, so the commit record swaps the old
folders for the new one at once.  A compaction that stops before its commit
changes nothing, and the next one starts over.  A batch that is replayed after
it was compacted is known and not written again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from logsift.functions.timefn import ntz_to_epoch_micros
from logsift.schema import RAW_SCHEMA, REJECT_SCHEMA

_BATCH_SCHEMA = (
    "ingest_ts timestamp_ntz, filename string, row_number bigint, text string, reason string, "
    "file_mtime timestamp_ntz, kind string"
)
_DATA_SCHEMA = _BATCH_SCHEMA + ", batch_id bigint"
_FILES_SCHEMA = (
    "file_path string, file_mtime timestamp_ntz, records bigint, rejects bigint, own_batch bigint, batch_id bigint"
)
_COMMIT_SCHEMA = "version bigint, through bigint"
FILE_BYTES = 256 << 20
#: Opening a small file takes longer than reading it, so tasks are also bounded by files and folders.
TASK_ROWS = 1_000_000
TASK_BATCHES = 32
TASK_FILES = 500


class RawTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    def _read(self, sub: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).option("basePath", f"{self.root}/{sub}").parquet(f"{self.root}/{sub}")
        except Exception as exc:  # an empty table has no folder yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def _write(self, df: DataFrame, sub: str, partition_by: list[str]) -> None:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.root}/{sub}")
        self._written.add(sub)

    def _head(self) -> Row | None:
        """The newest compaction, or None."""
        return self._read("commits", _COMMIT_SCHEMA).orderBy(F.desc("version")).first()

    def _current(self, sub: str, schema: str) -> DataFrame:
        """The compacted rows of ``data`` or ``files``, and those of the batches after them."""
        head, batches = self._head(), self._read(sub, schema)
        if head is None:
            return batches
        later = batches.where(F.col("batch_id") > head["through"])
        return self._read(f"compacted/version={head['version']}/{sub}", schema).unionByName(later)

    def records(self) -> DataFrame:
        return self._current("data", _DATA_SCHEMA).where(F.col("kind") == "record").select(
            "ingest_ts", "filename", "row_number", F.col("text").alias("raw")
        ).to(RAW_SCHEMA)

    def rejects(self) -> DataFrame:
        return self._current("data", _DATA_SCHEMA).where(F.col("kind") == "reject").select(
            "filename", "row_number", F.col("text").alias("line"), "reason"
        ).to(REJECT_SCHEMA)

    def file_log(self) -> DataFrame:
        log = self._current("files", _FILES_SCHEMA)
        return log.withColumn("batch_id", F.coalesce("own_batch", "batch_id")).drop("own_batch")

    def next_batch_id(self) -> int:
        last = self.file_log().agg(F.max("batch_id")).first()[0]
        return 0 if last is None else int(last) + 1

    def load_lines(self, lines: DataFrame, batch_id: int, ingest_ts: Column) -> None:
        """Parse, number and write one batch of staged lines (all from counted file versions).

        The parsed lines are persisted for the duration of the write, so each
        line is parsed once although numbering reads it twice; if an executor
        is lost its part is recomputed from the input.
        """
        from pyspark import StorageLevel

        from logsift.operators import ingest

        parsed = ingest.parse_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            files = parsed.select("file_path", "file_mtime").distinct()
            self.write_batch(ingest.number_parsed(parsed), files, batch_id, ingest_ts)
        finally:
            parsed.unpersist()

    def write_batch(self, items: DataFrame, files: DataFrame, batch_id: int, ingest_ts: Column) -> None:
        """Write one batch of numbered items (``operators.ingest.number_items`` output) and log all ``files`` read for it."""
        head = self._head()
        if head is not None and batch_id <= head["through"]:
            return  # a replay of a batch that has been compacted
        data = items.select(
            ingest_ts.alias("ingest_ts"), "filename", "row_number", "text", "reason",
            F.when(F.col("reason").isNull(), F.lit("record")).otherwise(F.lit("reject")).alias("kind"),
            "file_mtime",
        )
        self._write(data, f"data/batch_id={batch_id}", ["kind"])
        # counts are summed from what was written, so the parse runs once
        written = self.spark.read.schema(_BATCH_SCHEMA).parquet(f"{self.root}/data/batch_id={batch_id}")
        log = files.select("file_path", "file_mtime").join(_counts(written, []), "file_path", "left")
        self._write(log.na.fill(0, ["records", "rejects"]), f"files/batch_id={batch_id}", [])

    def take_over(self, raw: DataFrame) -> None:
        """Fill a new table with the records of another one, as one batch for each load time."""
        if self.next_batch_id():
            raise ValueError("the table already holds batches")
        batch = F.coalesce(ntz_to_epoch_micros(F.col("ingest_ts")), F.lit(0))
        data = raw.select(
            "ingest_ts", "filename", "row_number", F.col("raw").alias("text"), F.lit(None).cast("string").alias("reason"),
            F.lit(None).cast("timestamp_ntz").alias("file_mtime"), batch.alias("batch_id"), F.lit("record").alias("kind"),
        )
        sizes = data.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
        batches = {row["batch_id"]: row["n"] for row in sizes.toLocalIterator()}
        # a task writes few batches, and a large batch is shared by several tasks
        large = sizes.where(F.col("n") > TASK_ROWS)
        shares = F.coalesce(F.ceil(F.col("n") / F.lit(TASK_ROWS)), F.lit(1))
        tasks = max(1, -(-len(batches) // TASK_BATCHES) + sum(batches.values()) // TASK_ROWS)
        dealt = data.join(F.broadcast(large), "batch_id", "left").repartition(
            tasks, "batch_id", F.pmod(F.xxhash64("filename", "row_number"), shares))
        # tasks move their own files into place; the table counts as filled once its log is written
        (dealt.drop("n").write.mode("overwrite").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
         .partitionBy("batch_id", "kind").parquet(f"{self.root}/data"))
        if not batches:
            return
        self._written.update(f"data/batch_id={batch_id}" for batch_id in batches)
        log = _counts(self._read("data", _DATA_SCHEMA), ["batch_id"]).withColumnRenamed("batch_id", "own_batch")
        self._write(log.withColumn("file_mtime", F.lit(None).cast("timestamp_ntz")), f"files/batch_id={max(batches)}", [])

    def compact(self, file_bytes: int = FILE_BYTES) -> bool:
        """Rewrite all finished batches into files of about ``file_bytes``; False if nothing was added since the last time.

        One new file replaces at most ``TASK_FILES`` old ones, so very small files grow to the full size in several steps.
        """
        head, last = self._head(), self.next_batch_id() - 1
        if last < 0 or head is not None and last <= head["through"]:
            return False
        version = 0 if head is None else head["version"] + 1
        for sub, schema, parts in (("data", _DATA_SCHEMA, ["kind"]), ("files", _FILES_SCHEMA, [])):
            old = self._current(sub, schema).where(F.col("batch_id") <= last)
            size = self._files(sub, head).agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes")).first()
            n_files = max(1, -(-size["bytes"] // file_bytes), -(-size["files"] // TASK_FILES))
            self._write(old.coalesce(n_files), f"compacted/version={version}/{sub}", parts)
            new = self._read(f"compacted/version={version}/{sub}", schema)
            if (before := old.count()) != (after := new.count()):
                raise RuntimeError(f"compaction wrote {after} of {before} rows of {sub}; the table is unchanged")
        commit = self.spark.createDataFrame([(version, last)], _COMMIT_SCHEMA)
        self._write(commit.coalesce(1), f"commits/version={version}", [])
        return True

    def _files(self, sub: str, head: Row | None) -> DataFrame:
        """Path and length of the files that readers now take for ``data`` or ``files``."""
        scan = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "[!_.]*")
        batches = scan.load(f"{self.root}/{sub}").select("path", "length")
        if head is None:
            return batches
        later = F.regexp_extract("path", r"/batch_id=(-?\d+)/", 1).cast("bigint") > head["through"]
        return batches.where(later).unionByName(scan.load(f"{self.root}/compacted/version={head['version']}/{sub}").select("path", "length"))

    def data_files(self) -> int:
        """How many files readers open for all records and rejects."""
        return self._files("data", self._head()).count()

    def drop_superseded(self) -> None:
        """Delete what compaction replaced, as far as this object wrote it itself.

        DataFrames read before the compaction still need those files.  Folders
        of earlier runs stay; they are all batches up to the last commit's
        ``through`` and all older versions.
        """
        head = self._head()
        if head is None:
            return

        def is_old(sub: str) -> bool:
            kind, _, number = sub.partition("=")
            if kind in ("data/batch_id", "files/batch_id"):
                return int(number) <= head["through"]
            return kind == "compacted/version" and int(number.split("/")[0]) < head["version"]

        def delete(sub: str) -> None:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{sub}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

        old = {sub for sub in self._written if is_old(sub)}
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(delete, old))
        self._written -= old


def _counts(data: DataFrame, keys: list[str]) -> DataFrame:
    """Records and rejects of each file."""
    return data.groupBy(F.col("filename").alias("file_path"), *keys).agg(
        F.count(F.when(F.col("kind") == "record", 1)).alias("records"),
        F.count(F.when(F.col("kind") == "reject", 1)).alias("rejects"),
    )
