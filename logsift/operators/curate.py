"""Raw JSON records -> the 14 typed curated columns (schema on write).

Every raw row gives one curated row; nothing is dropped and lineage is not
carried over.  Extraction follows ``functions.jsonpath``: case-sensitive
paths, strings unchanged, JSON text for other values in text columns, lenient
whole numbers (half away from zero, at most 10 digits) in numeric columns.
``$.time`` is read like a number and becomes UTC wall time in whole seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import jsonpath, timefn
from logsift.schema import CURATED_COLUMNS, ENVELOPE_PATHS, TIME_PATH


def curated_columns(variant: Column) -> list[Column]:
    cols = [timefn.seconds_to_ntz(jsonpath.whole_number_at(variant, TIME_PATH)).alias("event_ts")]
    for name, path, kind in ENVELOPE_PATHS:
        value = jsonpath.whole_number_at(variant, path) if kind == "number" else jsonpath.text_at(variant, path)
        cols.append(value.alias(name))
    return cols


def curate_records(raw: DataFrame, raw_col: str = "raw", keep: list[str] | None = None) -> DataFrame:
    """Curate a DataFrame holding one JSON text per row in ``raw_col``.

    ``keep`` names columns (such as lineage) to carry in front of the curated ones.
    """
    keep = keep or []
    parsed = raw.select(*keep, jsonpath.parse(F.col(raw_col)).alias("_v"))
    return parsed.select(*keep, *curated_columns(F.col("_v")))


def curate_source(source: DataFrame) -> DataFrame:
    """Source rows straight to curated rows: time rounded half up, other columns as they are."""
    return source.select(
        timefn.epoch_to_event_ts(F.col("time_epoch")).alias("event_ts"), *CURATED_COLUMNS[1:]
    )


def curate_sql(raw: str = "raw") -> str:
    """DuckDB select list that curates the JSON text in column ``raw`` by the same rules."""
    def text(path: str) -> str:
        return f"CASE WHEN json_valid({raw}) THEN json_extract_string({raw}, '{path}') END"

    def number(path: str) -> str:
        return f"CAST(TRY_CAST({text(path)} AS DECIMAL(10,0)) AS BIGINT)"

    cols = [f"make_timestamp({number(TIME_PATH)} * 1000000) AS event_ts"]
    for name, path, kind in ENVELOPE_PATHS:
        cols.append(f"{number(path) if kind == 'number' else text(path)} AS {name}")
    return ",\n       ".join(cols)


CURATE_RAW_EVENTS_SQL = f"SELECT {curate_sql()}\nFROM raw_events"

VARIANT_PATH_EXTRACT_SQL = """
SELECT filename, row_number,
       CAST(TRY_CAST(CASE WHEN json_valid(raw) THEN json_extract_string(raw, '$.fields.http_status') END
                     AS DECIMAL(38,0)) AS BIGINT) AS value
FROM raw_events
"""

INCREMENTAL_CURATE_UPSERT_SQL = f"""
WITH best AS (
  SELECT filename, row_number, max(ingest_ts) AS ingest_ts,
         arg_max(raw, (ingest_ts, raw)) AS raw
  FROM raw_events GROUP BY filename, row_number)
SELECT filename, row_number, ingest_ts, {curate_sql()}
FROM best
"""
