"""Schema discovery over raw JSON records.

Every record is walked level by level: objects contribute ``.name`` children
and arrays ``[*]`` children, each node tagged with its JSON type.  The walk is
a loop of DataFrame steps (one per nesting level, stopping when no level has
children), so it runs on the executors whatever the depth.  A row counts once
per (path, type) however often the path repeats inside it.  Repeats are dropped
within the row, so what is counted in the end is as small as the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.config import ensure_checkpoint_dir
from logsift.functions import jsonpath

_NODES = "array<struct<path:string,v:variant>>"


def _json_type(v):
    scalar = F.upper(F.schema_of_variant(v))
    return (
        F.when(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit("object"))
        .when(F.try_variant_get(v, "$", "array<variant>").isNotNull(), F.lit("array"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(scalar == "STRING", F.lit("string"))
        .when(scalar == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def _children(path, v):
    """The nodes right below one: object members and array elements."""
    node = lambda step: (lambda x: F.struct(F.concat(path, step(x)).alias("path"), x["value"].alias("v")))
    members = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))
    elements = F.transform(F.try_variant_get(v, "$", "array<variant>"), lambda x: F.struct(x.alias("value")))
    return F.coalesce(
        F.transform(members, node(lambda x: F.concat(F.lit("."), x["key"]))),
        F.transform(elements, node(lambda x: F.lit("[*]"))),
        F.array().cast(_NODES),
    )


def raw_schema_profile(raw: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(raw.sparkSession)
    v = jsonpath.parse(F.col("raw"))
    # types come first, as they have no space; plain text is also quick to tell apart
    level = raw.select(v.alias("v")).select(
        F.when(F.col("v").isNull(), F.array(F.lit("invalid $"))).otherwise(F.array().cast("array<string>")).alias("found"),
        F.when(F.col("v").isNull(), F.array().cast(_NODES)).otherwise(F.array(F.struct(F.lit("$").alias("path"), "v"))).alias("nodes"),
    )
    while True:
        typed = F.transform("nodes", lambda n: F.concat_ws(" ", _json_type(n["v"]), n["path"]))
        # each level is saved so deeper levels and the final count do not re-parse the records
        level = level.select(
            F.array_union("found", typed).alias("found"),
            F.flatten(F.transform("nodes", lambda n: _children(n["path"], n["v"]))).alias("nodes"),
        ).checkpoint(eager=True)
        if level.where(F.size("nodes") > 0).isEmpty():
            break
    counted = level.select(F.explode("found").alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        F.expr("substring(node, instr(node, ' ') + 1)").alias("path"), F.substring_index("node", " ", 1).alias("json_type"), "rows"
    )
