"""Schemas of the source, raw and curated tables and the envelope mapping.

A source row has 14 flat columns.  Its envelope nests eight of them under
``fields`` and renames two (``index_name`` -> ``index``, ``user_name`` ->
``user``).  Curation reads the same paths back.  ``ENVELOPE_PATHS`` is the one
list both directions use.
"""

from __future__ import annotations

from pyspark.sql import types as T

# (curated column, JSON path in the envelope, kind): the envelope layout.
ENVELOPE_PATHS = [
    ("index_name", "$.index", "text"),
    ("sourcetype", "$.sourcetype", "text"),
    ("host", "$.host", "text"),
    ("source", "$.source", "text"),
    ("event", "$.event", "text"),
    ("src_ip", "$.fields.src_ip", "text"),
    ("user_name", "$.fields.user", "text"),
    ("action", "$.fields.action", "text"),
    ("http_status", "$.fields.http_status", "number"),
    ("uri", "$.fields.uri", "text"),
    ("bytes_out", "$.fields.bytes_out", "number"),
    ("latency_ms", "$.fields.latency_ms", "number"),
    ("severity", "$.fields.severity", "text"),
]

TIME_PATH = "$.time"

EVENT_COLUMNS = [name for name, _, _ in ENVELOPE_PATHS]

_NUMBER_COLUMNS = {"http_status", "bytes_out", "latency_ms"}


def _event_fields():
    return [
        T.StructField(name, T.LongType() if name in _NUMBER_COLUMNS else T.StringType(), True)
        for name in EVENT_COLUMNS
    ]


CURATED_SCHEMA = T.StructType([T.StructField("event_ts", T.TimestampNTZType(), True)] + _event_fields())

SOURCE_SCHEMA = T.StructType([T.StructField("time_epoch", T.DecimalType(20, 3), True)] + _event_fields())

RAW_SCHEMA = T.StructType(
    [
        T.StructField("ingest_ts", T.TimestampNTZType(), True),
        T.StructField("filename", T.StringType(), True),
        T.StructField("row_number", T.LongType(), True),
        T.StructField("raw", T.StringType(), True),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType(), True),
        T.StructField("row_number", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)

CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]
SOURCE_COLUMNS = [f.name for f in SOURCE_SCHEMA.fields]
