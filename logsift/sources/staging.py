"""Staged JSON files, read as lines with lineage or as a whole, and file listings.

``read_lines`` reads every file under a folder as text lines and returns the
shape of a staged-lines table: ``file_path`` (relative to the folder),
``file_mtime``, ``line_no`` (from 1) and ``line``.  No schema is inferred.

Line numbers come from ``monotonically_increasing_id`` taken directly above
the scan: rows of one file split are consecutive ids, so a line's number is
its position in the split plus the lines of the earlier splits of that file.
Split sizes come from a small aggregate, so no task sees a whole file.
"""

from __future__ import annotations

import re
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.text import percent_decode_once


def _relative_uri(uri: Column, root: str) -> Column:
    """As ``_relative``, for URIs with percent signs, as Spark gives them for all but binary files."""
    return _relative(percent_decode_once(uri), root)


def _relative(path_col: Column, root: str) -> Column:
    # file:/data, file:///data and /data are one folder, so only the path within the file system counts
    path = re.escape(urlsplit(root).path.rstrip("/"))
    return F.regexp_extract(path_col, f"^.*?{path}/(.*)$", 1)


def with_line_numbers(scan: DataFrame, root: str) -> DataFrame:
    """Number lines of a text scan that still carries ``_metadata`` (batch or micro-batch)."""
    raw = scan.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_uri"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = raw.groupBy("_uri", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_uri").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    splits = splits.withColumn("file_path", _relative_uri(F.col("_uri"), root))
    return raw.join(splits.drop("_n"), ["_uri", "_block"]).select(
        "file_path",
        _wall_time(F.col("_mtime")).alias("file_mtime"),
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        "line",
    )


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """All files under ``root`` as ``file_path, file_mtime, line_no, line``."""
    scan = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    return with_line_numbers(scan, root)


def read_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as one row, read by one task: ``file_path, file_mtime, content``.

    Empty files have an empty content.
    """
    scan = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    files = scan.select(
        _relative_uri(F.col("_metadata.file_path"), root).alias("file_path"),
        _wall_time(F.col("_metadata.file_modification_time")).alias("file_mtime"),
        F.col("value").alias("content"),
    )
    return files.unionByName(_empty_files(scan, files, root).withColumn("content", F.lit("")))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` with size and modification time, empty ones included (content is not read).

    Hidden files (``_SUCCESS``, ``.crc``) are left out.
    """
    scan = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "[!_.]*").load(path)
    )
    files = scan.select(
        _relative(F.col("path"), path).alias("file_path"),
        F.col("length").alias("size_bytes"),
        _wall_time(F.col("modificationTime")).alias("last_modified"),
    )
    empty = _empty_files(scan, files, path).withColumnRenamed("file_mtime", "last_modified")
    return files.unionByName(empty.withColumn("size_bytes", F.lit(0).cast("bigint")))


def _wall_time(timestamp):
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def _empty_files(scan: DataFrame, found: DataFrame, root: str) -> DataFrame:
    """Files that a scan lists but skips because they are empty: ``file_path, file_mtime``.

    Only their names are looked up one by one, in the file system's own API.
    """
    spark = scan.sparkSession
    listed = spark.createDataFrame([(name,) for name in scan.inputFiles()], "uri string")
    listed = listed.withColumn("file_path", _relative_uri(F.col("uri"), root))
    rows = []
    for row in listed.join(found.select("file_path"), "file_path", "left_anti").toLocalIterator():
        path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(row["uri"]))
        status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
        rows.append((row["file_path"], status.getModificationTime()))
    return spark.createDataFrame(rows, "file_path string, millis bigint").select(
        "file_path", F.timestamp_add("MILLISECOND", "millis", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).alias("file_mtime")
    )
