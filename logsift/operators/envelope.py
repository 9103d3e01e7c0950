"""Source rows -> nested JSON envelopes (the export format of the log flow).

The envelope has six top-level members (time, index, sourcetype, host,
source, event) and a ``fields`` object of eight.  ``to_json`` drops NULL
members, and ``fields`` is always present, possibly as ``{}``.  Epoch time
keeps its three decimals as a JSON number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOP = [("index_name", "index"), ("sourcetype", "sourcetype"), ("host", "host"), ("source", "source"), ("event", "event")]
_FIELDS = [
    ("src_ip", "src_ip"), ("user_name", "user"), ("action", "action"), ("http_status", "http_status"),
    ("uri", "uri"), ("bytes_out", "bytes_out"), ("latency_ms", "latency_ms"), ("severity", "severity"),
]


def envelope_struct() -> Column:
    return F.struct(
        F.col("time_epoch").alias("time"),
        *[F.col(c).alias(k) for c, k in _TOP],
        F.struct(*[F.col(c).alias(k) for c, k in _FIELDS]).alias("fields"),
    )


def envelope_json() -> Column:
    return F.to_json(envelope_struct())


def envelopes(source: DataFrame) -> DataFrame:
    """One ``envelope`` JSON text per source row, repeats kept."""
    return source.select(envelope_json().alias("envelope"))
