"""Staged JSON lines -> raw records with file and row lineage, and rejects.

Rules for one staged file:

* only the earliest version of a path counts; a file rewritten in place is
  never read again, while a copy under a new path is a new file;
* each line loses a leading byte-order mark and surrounding white space
  (carriage return included); empty lines are skipped and not numbered;
* a JSON array line gives one record per element, in order (``[]`` none);
  any other JSON value is one record;
* a line that does not parse, or repeats a member name in any object, is a
  reject with reason ``invalid_json`` or ``duplicate_member``;
* records and rejects share one numbering from 1 per file, in line then
  element order.

Numbering uses ``sequence.running_offsets`` so a huge file is never numbered by
a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import jsonpath
from logsift.functions.timefn import ntz_value

ITEM_TYPE = "array<struct<pos:int,record:string,reason:string>>"


def first_versions(lines: DataFrame) -> DataFrame:
    """Keep the lines of each path's earliest ``file_mtime`` version."""
    first = lines.groupBy("file_path").agg(F.min("file_mtime").alias("file_mtime"))
    return lines.join(first, ["file_path", "file_mtime"], "left_semi")


def clean_line(line: Column) -> Column:
    no_bom = F.regexp_replace(line, r"^\uFEFF", "")
    return F.regexp_replace(no_bom, r"^\s+|\s+$", "")


def line_items(clean: Column) -> Column:
    """Records or reject produced by one cleaned line, as an array of (pos, record, reason).

    A line must be exactly one JSON value: text after it (``{"a":1} x``,
    ``{"a":1}, {"b":2}``) makes a reject rather than being silently dropped.
    """
    variant = jsonpath.parse(clean)
    elements = F.try_variant_get(variant, "$", "array<variant>")
    reason = F.when(jsonpath.repeats_member(clean), F.lit("duplicate_member")).otherwise(F.lit("invalid_json"))
    as_array = F.transform(
        elements,
        lambda x, i: F.struct(
            (i + 1).alias("pos"), F.to_json(x).alias("record"), F.lit(None).cast("string").alias("reason")
        ),
    )
    # a single record keeps its text exactly; array elements are re-serialised from the parsed value
    single = F.array(F.struct(F.lit(1).alias("pos"), clean.alias("record"), F.lit(None).cast("string").alias("reason")))
    reject = F.array(F.struct(F.lit(1).alias("pos"), F.lit(None).cast("string").alias("record"), reason.alias("reason")))
    return (
        F.when(clean == "", F.array().cast(ITEM_TYPE))
        .when(variant.isNull(), reject)
        .when(elements.isNotNull(), as_array)
        .otherwise(single)
        .cast(ITEM_TYPE)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Clean and parse each line once: ``file_path, file_mtime, line_no, clean, items``."""
    return lines.select(
        "file_path", "file_mtime", "line_no", clean_line(F.col("line")).alias("clean")
    ).withColumn("items", line_items(F.col("clean")))


def number_parsed(parsed: DataFrame, chunk_span: int = 4096) -> DataFrame:
    """Parsed lines -> one row per record or reject, numbered per file.

    Output columns: ``filename, file_mtime, row_number, text, reason`` where
    ``text`` is the record's JSON text, or the cleaned line for a reject
    (``reason`` set).  ``parsed`` is read twice (chunk totals and rows), so
    callers loading large batches persist it first.
    """
    from logsift.operators.sequence import running_offsets

    numbered = running_offsets(parsed, ["file_path"], "line_no", F.size("items"), "offset", chunk_span)
    exploded = numbered.select("file_path", "file_mtime", "offset", "clean", F.explode("items").alias("it"))
    return exploded.select(
        F.col("file_path").alias("filename"),
        "file_mtime",
        (F.col("offset") + F.col("it.pos")).cast("bigint").alias("row_number"),
        F.coalesce(F.col("it.record"), F.col("clean")).alias("text"),
        F.col("it.reason").alias("reason"),
    )


def number_items(lines: DataFrame, chunk_span: int = 4096) -> DataFrame:
    """Lines of counted file versions (``file_path, file_mtime, line_no, line``) -> numbered records and rejects."""
    return number_parsed(parse_lines(lines), chunk_span)


def whole_file_items(files: DataFrame) -> DataFrame:
    """Files read as a whole (``file_path, file_mtime, content``) -> numbered records, or one reject for a file.

    A file must be exactly one JSON value, whatever its line breaks: an array
    gives one record per element, any other value is one record, a blank file
    gives nothing.  The value must fit in a task and in a VARIANT (128 MB).
    """
    cleaned = files.select("file_path", "file_mtime", clean_line(F.col("content")).alias("clean"))
    items = cleaned.select("file_path", "file_mtime", "clean", F.explode(line_items(F.col("clean"))).alias("it"))
    return items.select(
        F.col("file_path").alias("filename"), "file_mtime", F.col("it.pos").cast("bigint").alias("row_number"),
        F.coalesce(F.col("it.record"), F.col("clean")).alias("text"), F.col("it.reason").alias("reason"),
    )


def unwrap_outer_arrays(lines: DataFrame) -> DataFrame:
    """Every version of every file: one row per record, with its position in the line.

    Empty, unparsable and duplicate-member lines give nothing.
    """
    cleaned = lines.select("file_path", "file_mtime", "line_no", clean_line(F.col("line")).alias("clean"))
    items = cleaned.select("file_path", "file_mtime", "line_no", F.explode(line_items(F.col("clean"))).alias("it"))
    return items.where(F.col("it.reason").isNull()).select(
        "file_path", "file_mtime", "line_no",
        F.col("it.pos").cast("bigint").alias("position"),
        F.col("it.record").alias("record"),
    )


def stage_file_manifest(lines: DataFrame) -> DataFrame:
    """What a listing of the staging folder shows: the latest version of each path."""
    latest = lines.groupBy("file_path").agg(F.max("file_mtime").alias("file_mtime"))
    current = lines.join(latest, ["file_path", "file_mtime"], "left_semi")
    return current.groupBy("file_path").agg(
        F.max("file_mtime").alias("last_modified"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("size_bytes"),
    )


STAGE_FILE_MANIFEST_SQL = """
WITH l AS (SELECT file_path, max(file_mtime) AS m FROM stage_lines GROUP BY 1)
SELECT s.file_path, max(s.file_mtime) AS last_modified, count(*) AS lines,
       CAST(sum(octet_length(encode(s.line)) + 1) AS BIGINT) AS size_bytes
FROM stage_lines s JOIN l ON s.file_path = l.file_path AND s.file_mtime = l.m GROUP BY s.file_path
"""


def ingest_status_report(lines: DataFrame, cutoff=None) -> DataFrame:
    """Per staged path: its counted (first) version, loaded or pending at ``cutoff``, and its yield.

    ``cutoff`` is the time of the last refresh (a ``timestamp_ntz`` literal or
    text); by default it is the latest arrival, i.e. a refresh after
    everything arrived.
    """
    paths = lines.groupBy("file_path").agg(
        F.min("file_mtime").alias("first_mtime"), (F.countDistinct("file_mtime") > 1).alias("rewritten")
    )
    if cutoff is None:
        cutoff_value = paths.agg(F.max("first_mtime")).first()[0]
        cut = ntz_value(cutoff_value)
    else:
        cut = ntz_value(cutoff)
    items = number_items(first_versions(lines))
    yields = items.groupBy(F.col("filename").alias("file_path")).agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("_records"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("_rejects"),
    )
    loaded = F.col("first_mtime") <= cut
    return paths.join(yields, "file_path", "left").select(
        "file_path", "first_mtime",
        F.when(loaded, F.lit("loaded")).otherwise(F.lit("pending")).alias("status"),
        F.when(loaded, F.coalesce(F.col("_records"), F.lit(0))).cast("bigint").alias("rows_loaded"),
        F.when(loaded, F.coalesce(F.col("_rejects"), F.lit(0))).cast("bigint").alias("rows_rejected"),
        "rewritten",
    )
