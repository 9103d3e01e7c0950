"""A table replaced only when a new version is complete.

Layout under the table folder::

    data/version=N/        the rows of version N
    commits/version=N/     one row: version, path, rows

A write puts its rows in a new ``data/version=N`` folder and, only after that
job has succeeded, adds the commit record.  Readers follow the newest commit,
so a failed or half-written version is never read and the previous one stays
current.  A commit may point at a folder outside the table, which lets an
existing table become version 0 without copying it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT_SCHEMA = "version bigint, path string, rows bigint"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/commits")
        except Exception as exc:  # no commit yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], _COMMIT_SCHEMA)
            raise

    def current(self):
        """The newest commit as a Row (version, path, rows), or None."""
        return self._commits().orderBy(F.desc("version")).limit(1).first()

    def _commit(self, version: int, path: str, rows: int) -> None:
        record = self.spark.createDataFrame([(version, path, rows)], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/version={version}")

    def adopt(self, path: str) -> int:
        """Make an existing parquet folder the current version without copying it."""
        version = self._next()
        self._commit(version, path, self.spark.read.parquet(path).count())
        return version

    def _next(self) -> int:
        head = self.current()
        return 0 if head is None else int(head["version"]) + 1

    def replace(self, df: DataFrame, expected_rows: int | None = None) -> int:
        """Write ``df`` as the next version; it becomes current only once fully written, with the rows expected."""
        version = self._next()
        path = f"{self.root}/data/version={version}"
        df.write.mode("overwrite").parquet(path)
        rows = self.spark.read.parquet(path).count()
        if expected_rows not in (None, rows):
            raise RuntimeError(f"{rows} rows written, {expected_rows} expected; the table is unchanged")
        self._commit(version, path, rows)
        return version

    def read(self) -> DataFrame:
        head = self.current()
        if head is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(head["path"])
