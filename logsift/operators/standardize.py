"""Analysis-ready events from raw records, and what lenient curation loses on the way.

Producers drift: ``sourceType`` for ``sourcetype``, ``Fields`` for ``fields``.
Here member names match whatever the case of their ASCII letters.  If several
members match, the exact spelling wins, even with a null, else the first name
in binary order.  Each record is parsed once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import jsonpath, timefn
from logsift.operators.incidents import latest_loads
from logsift.schema import CURATED_COLUMNS, ENVELOPE_PATHS, TIME_PATH

LOWER_CASE = {"index_name", "sourcetype", "action", "severity"}
MEMBERS = "map<string,variant>"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _members(variant: Column) -> Column:
    """The members of a JSON object; NULL for any other value."""
    return F.try_variant_get(variant, "$", MEMBERS)


def _member(members: Column, name: str) -> Column:
    """The value of the member that matches ``name`` best."""
    similar = F.array_min(F.filter(F.map_keys(members), lambda key: ascii_lower(key) == name))
    return F.try_element_at(members, F.when(F.map_contains_key(members, name), F.lit(name)).otherwise(similar))


def normalised_text(text: Column, lower_case: bool = False) -> Column:
    """Without white space at the ends (no-break spaces included); ``''`` and ``-`` are NULL."""
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.when(~trimmed.isin("", "-"), ascii_lower(trimmed) if lower_case else trimmed)


def standardize(raw: DataFrame) -> DataFrame:
    """The latest load of every record, as typed and normalised columns.

    ``usable`` is false for records that are not JSON objects; these keep their
    text in ``raw`` and have no other values.
    """
    top = latest_loads(raw).select("filename", "row_number", "raw", _members(jsonpath.parse(F.col("raw"))).alias("top"))
    found = top.withColumn("fields", _members(_member(F.col("top"), "fields")))
    columns = [timefn.seconds_to_ntz(jsonpath.whole_number_at(_member(F.col("top"), TIME_PATH[2:]), "$")).alias("event_ts")]
    for name, path, kind in ENVELOPE_PATHS:
        *parent, member = path[2:].split(".")
        value = _member(F.col(parent[0] if parent else "top"), member)
        text = normalised_text(jsonpath.text_at(value, "$"), name in LOWER_CASE)
        columns.append((jsonpath.whole_number_at(value, "$") if kind == "number" else text).alias(name))
    return found.select(
        "filename", "row_number", *columns,
        normalised_text(jsonpath.text_at(_member(F.col("top"), "request_id"), "$")).alias("request_id"),
        normalised_text(jsonpath.text_at(_member(F.col("top"), "tags"), "$[0]")).alias("first_tag"),
        F.col("top").isNotNull().alias("usable"), F.when(F.col("top").isNull(), F.col("raw")).alias("raw"),
    )


def curation_loss_report(raw: DataFrame) -> DataFrame:
    """What ``curate_records`` loses in each of its columns, from one pass over all records.

    ``present``: records with a value at the column's path; ``lost``: those
    whose curated value is NULL; ``rounded``: those with another number;
    ``misspelled``: records that only have a value under another case of the path.
    """
    named = lambda members: F.transform(
        F.filter(F.map_entries(members), lambda e: ~F.is_variant_null(e["value"])), lambda e: ascii_lower(e["key"])
    )
    parsed = raw.select(jsonpath.parse(F.col("raw")).alias("v")).withColumn("members", _members(F.col("v")))
    similar = F.filter(F.map_entries("members"), lambda e: ascii_lower(e["key"]) == "fields")
    nested = F.flatten(F.transform(similar, lambda e: F.coalesce(named(_members(e["value"])), F.array().cast("array<string>"))))
    parsed = parsed.select("v", named(F.col("members")).alias("top"), nested.alias("fields"))

    counts = []
    for name, path, kind in [("event_ts", TIME_PATH, "time"), *ENVELOPE_PATHS]:
        *parent, member = path[2:].split(".")
        value = F.try_variant_get("v", path, "variant")
        present = value.isNotNull() & ~F.is_variant_null(value)
        number = jsonpath.whole_number_at(F.col("v"), path)
        curated = jsonpath.text_at(F.col("v"), path) if kind == "text" else number
        exact = jsonpath.text_at(F.col("v"), path).try_cast("decimal(38,28)")
        counts.append(F.struct(
            F.lit(name).alias("column"),
            F.count_if(present).alias("present"),
            F.count_if(present & curated.isNull()).alias("lost"),
            (F.count_if(number != exact) if kind == "number" else F.lit(0).cast("bigint")).alias("rounded"),
            F.count_if(~present & F.array_contains(parent[0] if parent else "top", member)).alias("misspelled"),
        ))
    return parsed.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))


STANDARD_COLUMNS = ["filename", "row_number", *CURATED_COLUMNS, "request_id", "first_tag"]
