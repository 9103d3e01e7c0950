"""Text templates built from curated columns.

``summary_line`` and ``classifier_text`` are the two inputs of the model-backed
steps.  Like SQL ``||`` they are NULL when any part is NULL; values go in
unchanged, with no trimming, case change or escaping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_digits(text: Column) -> Column:
    """Replace every maximal run of ASCII digits by one ``#``."""
    return F.regexp_replace(text, "[0-9]+", "#")


def ntz_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a whole-second NTZ value, independent of the session zone."""
    return ts.cast("string")


def summary_line() -> Column:
    """``[event_ts] sourcetype status=.. user=.. ip=.. event`` of the curated columns."""
    c = F.col
    return F.concat(
        F.lit("["), ntz_text(c("event_ts")), F.lit("] "), c("sourcetype"),
        F.lit(" status="), c("http_status").cast("string"),
        F.lit(" user="), c("user_name"), F.lit(" ip="), c("src_ip"), F.lit(" "), c("event"),
    )


def classifier_text() -> Column:
    """``event | status=.. | uri=.. | sourcetype=.. | action=.. | severity=..`` of the curated columns."""
    c = F.col
    return F.concat(
        c("event"), F.lit(" | status="), c("http_status").cast("string"),
        F.lit(" | uri="), c("uri"), F.lit(" | sourcetype="), c("sourcetype"),
        F.lit(" | action="), c("action"), F.lit(" | severity="), c("severity"),
    )


def percent_decode_once(text: Column) -> Column:
    """Decode ``%XX`` escapes once; a ``%`` without two hex digits and ``+`` stay as they are."""
    protected = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    protected = F.replace(protected, F.lit("+"), F.lit("%2B"))
    return F.try_url_decode(protected)
