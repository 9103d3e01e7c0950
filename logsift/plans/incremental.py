"""Incremental curation keyed by file lineage (merge on read).

The curated table keeps one row per (filename, row_number): the raw row with
the latest ``ingest_ts``, ties going to the greatest raw text.  Each run reads
only raw rows at or after the last ingest time it processed, picks the best
row per key among them, curates it and writes the result as a new delta
folder, then records the new last ingest time.  The table is the best row per
key over all deltas, so any split of the raw rows into runs gives the same
table, a run with nothing new changes nothing, and a run stopped before it
recorded its progress is simply redone.  ``compact`` writes the current table
as a base so later reads merge only the base and newer deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators.curate import curate_records
from logsift.schema import CURATED_SCHEMA
from logsift.streaming.common import ddl, read_batches, write_batch

KEY = ["filename", "row_number"]


class CuratedUpsert:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.deltas = f"{self.root}/deltas"
        self.state = f"{self.root}/state"
        self.bases = f"{self.root}/bases"

    def last_ingest_ts(self):
        state = read_batches(self.spark, self.state, "last_ingest_ts timestamp_ntz")
        return state.agg(F.max("last_ingest_ts")).first()[0]

    def _next_run(self) -> int:
        last = read_batches(self.spark, self.state, "last_ingest_ts timestamp_ntz").agg(F.max("batch_id")).first()[0]
        return 0 if last is None else int(last) + 1

    def run(self, raw: DataFrame) -> None:
        from logsift.functions.timefn import ntz_value

        last = self.last_ingest_ts()
        new = raw if last is None else raw.where(F.col("ingest_ts") >= ntz_value(last))
        best = new.groupBy(*KEY).agg(F.max(F.struct("ingest_ts", "raw")).alias("_b")).select(
            *KEY, F.col("_b.ingest_ts").alias("ingest_ts"), F.col("_b.raw").alias("raw")
        )
        curated = curate_records(best, keep=[*KEY, "ingest_ts", "raw"])
        run_id = self._next_run()
        write_batch(curated, self.deltas, run_id)
        high = self.spark.read.parquet(f"{self.deltas}/batch_id={run_id}").agg(F.max("ingest_ts")).first()[0]
        if high is None:
            high = last
        write_batch(self.spark.range(1).select(ntz_value(high).alias("last_ingest_ts")), self.state, run_id)

    _SCHEMA = "filename string, row_number bigint, ingest_ts timestamp_ntz, raw string, " + ddl(CURATED_SCHEMA)

    def _merged(self) -> DataFrame:
        """The latest compacted base plus the deltas written after it."""
        bases = read_batches(self.spark, self.bases, self._SCHEMA)
        last_base = bases.agg(F.max("batch_id")).first()[0]
        deltas = read_batches(self.spark, self.deltas, self._SCHEMA)
        if last_base is None:
            return deltas
        return bases.where(F.col("batch_id") == last_base).unionByName(deltas.where(F.col("batch_id") > last_base))

    def compact(self) -> None:
        """Write the current table as a base; later reads skip every delta it covers."""
        last_run = read_batches(self.spark, self.deltas, self._SCHEMA).agg(F.max("batch_id")).first()[0]
        if last_run is None:
            return
        current = self._best(self._merged())
        write_batch(current, self.bases, int(last_run))

    def table(self) -> DataFrame:
        cols = [f.name for f in CURATED_SCHEMA.fields]
        best = self._best(self._merged())
        return best.select(*KEY, "ingest_ts", *cols)

    def _best(self, rows: DataFrame) -> DataFrame:
        cols = [f.name for f in CURATED_SCHEMA.fields]
        best = rows.groupBy(*KEY).agg(
            F.max_by(F.struct("ingest_ts", "raw", *cols), F.struct("ingest_ts", "raw")).alias("_b")
        )
        return best.select(*KEY, F.col("_b.ingest_ts").alias("ingest_ts"), F.col("_b.raw").alias("raw"),
                           *[F.col(f"_b.{c}").alias(c) for c in cols])
