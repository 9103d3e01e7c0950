"""Text rendering and pattern digests of events.

The digest is the default, deterministic summary: messages are reduced to
templates by masking digit runs, counted with a map-side combine, and the
commonest templates are reported with their counts.  It never gathers a
group's texts into one place: only the top ``k`` templates per group travel.

A caller's language model can write a narrative instead
(``summarize_with_model``).  It sees template lines with counts, reduced
level by level in bounded chunks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.config import ensure_checkpoint_dir
from logsift.functions.text import classifier_text, mask_digits, summary_line

TOP_TYPE = "array<struct<template:string,cnt:bigint>>"


def render_event_text(curated: DataFrame) -> DataFrame:
    return curated.select(summary_line().alias("summary_line"), classifier_text().alias("classifier_text"))


RENDER_EVENT_TEXT_SQL = """
SELECT '[' || strftime(event_ts, '%Y-%m-%d %H:%M:%S') || '] ' || sourcetype || ' status=' || CAST(http_status AS VARCHAR)
       || ' user=' || user_name || ' ip=' || src_ip || ' ' || event AS summary_line,
       event || ' | status=' || CAST(http_status AS VARCHAR) || ' | uri=' || uri || ' | sourcetype=' || sourcetype
       || ' | action=' || action || ' | severity=' || severity AS classifier_text
FROM curated_events
"""


def event_template_counts(curated: DataFrame) -> DataFrame:
    return (
        curated.where(F.col("event").isNotNull())
        .groupBy(mask_digits(F.col("event")).alias("template"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("sourcetype").alias("sourcetypes"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
        )
    )


EVENT_TEMPLATE_COUNTS_SQL = """
SELECT regexp_replace(event, '[0-9]+', '#', 'g') AS template, count(*) AS events,
       count(DISTINCT sourcetype) AS sourcetypes, min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM curated_events WHERE event IS NOT NULL GROUP BY 1
"""


def incident_template() -> Column:
    """Summary-line template without time, user and address; NULL unless the summary line is complete."""
    complete = (
        F.col("event_ts").isNotNull() & F.col("sourcetype").isNotNull() & F.col("http_status").isNotNull()
        & F.col("user_name").isNotNull() & F.col("src_ip").isNotNull() & F.col("event").isNotNull()
    )
    text = F.concat(F.col("sourcetype"), F.lit(" status="), F.col("http_status").cast("string"), F.lit(" "),
                    mask_digits(F.col("event")))
    return F.when(complete, text)


def top_templates(df: DataFrame, group_cols: list[str], template: Column, k: int = 10) -> DataFrame:
    """Per group: events, distinct_templates and the ``k`` commonest templates (ties by text).

    Groups come from every row, so a group whose templates are all NULL still
    appears, with 0, 0 and a NULL list.  The counts are saved, so the rows are
    scanned and masked once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.groupBy(*group_cols, template.alias("template")).agg(F.count(F.lit(1)).alias("cnt")).checkpoint()
    rank = Window.partitionBy(*group_cols).orderBy(F.desc("cnt"), F.asc("template"))
    top = (
        counts.where(F.col("template").isNotNull())
        .withColumn("_rn", F.row_number().over(rank))
        .where(F.col("_rn") <= k)
    )
    totals = counts.select(
        *group_cols,
        F.when(F.col("template").isNotNull(), F.col("cnt")).otherwise(F.lit(0)).alias("_events"),
        F.when(F.col("template").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("_distinct"),
        F.lit(None).cast("struct<_rn:int,template:string,cnt:bigint>").alias("_item"),
    )
    items = top.select(
        *group_cols, F.lit(0).cast("bigint").alias("_events"), F.lit(0).alias("_distinct"),
        F.struct(F.col("_rn").cast("int").alias("_rn"), "template", "cnt").alias("_item"),
    )
    merged = totals.unionByName(items).groupBy(*group_cols).agg(
        F.sum("_events").cast("bigint").alias("events"),
        F.sum("_distinct").cast("bigint").alias("distinct_templates"),
        F.array_sort(F.collect_list("_item")).alias("_items"),
    )
    listed = F.transform(F.col("_items"), lambda it: F.struct(it["template"].alias("template"), it["cnt"].alias("cnt")))
    return merged.select(
        *group_cols, "events", "distinct_templates",
        F.when(F.size("_items") > 0, listed).cast(TOP_TYPE).alias("top_templates"),
    )


def incident_summary_digest(curated: DataFrame, k: int = 10) -> DataFrame:
    keyed = curated.select(F.lit(0).alias("_all"), incident_template().alias("_t"))
    digest = top_templates(keyed, ["_all"], F.col("_t"), k)
    # one row even for an empty table
    empty = curated.sparkSession.range(1).select(
        F.lit(0).alias("_all"), F.lit(0).cast("bigint").alias("events"), F.lit(0).cast("bigint").alias("distinct_templates"),
        F.lit(None).cast(TOP_TYPE).alias("top_templates"),
    )
    return digest.unionByName(empty).groupBy("_all").agg(
        F.sum("events").alias("events"), F.sum("distinct_templates").alias("distinct_templates"),
        F.first("top_templates", ignorenulls=True).alias("top_templates"),
    ).drop("_all")


_TEMPLATE_SQL = ("sourcetype || ' status=' || CAST(http_status AS VARCHAR) || ' ' || "
                 "regexp_replace(event, '[0-9]+', '#', 'g')")

INCIDENT_SUMMARY_DIGEST_SQL = f"""
WITH t AS (SELECT {_TEMPLATE_SQL} AS template FROM curated_events
           WHERE event_ts IS NOT NULL AND sourcetype IS NOT NULL AND http_status IS NOT NULL
             AND user_name IS NOT NULL AND src_ip IS NOT NULL AND event IS NOT NULL),
c AS (SELECT template, count(*) AS cnt FROM t GROUP BY 1),
top AS (SELECT template, cnt FROM c ORDER BY cnt DESC, template LIMIT 10)
SELECT coalesce((SELECT sum(cnt) FROM c), 0)::BIGINT AS events, (SELECT count(*) FROM c) AS distinct_templates,
       (SELECT list({{'template': template, 'cnt': cnt}} ORDER BY cnt DESC, template) FROM top) AS top_templates
"""


def summary_by_sourcetype_digest(curated: DataFrame, k: int = 10) -> DataFrame:
    template = F.when(F.col("event").isNotNull(), mask_digits(F.col("event")))
    return top_templates(curated, ["sourcetype"], template, k).orderBy(F.asc_nulls_last("sourcetype"))


SUMMARY_BY_SOURCETYPE_DIGEST_SQL = """
WITH c AS (SELECT sourcetype, regexp_replace(event, '[0-9]+', '#', 'g') AS template, count(*) AS cnt
           FROM curated_events GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY sourcetype ORDER BY cnt DESC, template) AS rn
      FROM c WHERE template IS NOT NULL)
SELECT g.sourcetype, coalesce(sum(c.cnt) FILTER (WHERE c.template IS NOT NULL), 0)::BIGINT AS events,
       count(c.template) AS distinct_templates,
       (SELECT list({'template': r.template, 'cnt': r.cnt} ORDER BY r.rn) FROM r
        WHERE r.sourcetype IS NOT DISTINCT FROM g.sourcetype AND r.rn <= 10) AS top_templates
FROM (SELECT DISTINCT sourcetype FROM curated_events) g
LEFT JOIN c ON c.sourcetype IS NOT DISTINCT FROM g.sourcetype
GROUP BY g.sourcetype ORDER BY g.sourcetype NULLS LAST
"""


def summarize_with_model(
    df: DataFrame,
    group_cols: list[str],
    text: Column,
    model: Callable[[list[str]], str],
    chunk_lines: int = 200,
) -> DataFrame:
    """Narrative summary per group from a caller's model, reduced in bounded chunks.

    Texts are first reduced to distinct lines with counts (``"<n>x <text>"``).
    Each level hashes the lines of a group into chunks of about
    ``chunk_lines`` and calls ``model(lines) -> summary`` once per chunk
    through ``applyInPandas``; the summaries feed the next level until one is
    left per group.  No group's text is ever gathered in one task.
    Output: the group columns and ``summary``.
    """
    import pandas as pd

    ensure_checkpoint_dir(df.sparkSession)
    keys = list(group_cols) or ["_all"]
    base = df if group_cols else df.withColumn("_all", F.lit(0))
    lines = (
        base.select(*keys, text.alias("_t"))
        .where(F.col("_t").isNotNull())
        .groupBy(*keys, "_t").agg(F.count(F.lit(1)).alias("_n"))
        .select(*keys, F.concat(F.col("_n").cast("string"), F.lit("x "), F.col("_t")).alias("_line"))
    )
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lines.schema.fields if f.name in keys)
    out_schema = key_schema + ", _chunk long, _line string"

    def reduce_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        row = {k: first[k] for k in keys}
        row["_chunk"] = int(first["_chunk"])
        row["_line"] = model(sorted(pdf["_line"].tolist()))
        return pd.DataFrame([row])

    if chunk_lines < 2:
        raise ValueError("chunk_lines must be at least 2")
    spread = F.lit(0).cast("bigint")
    while True:
        sizes = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
        n_chunks = F.greatest(F.lit(1), F.ceil(F.col("s._size") / F.lit(chunk_lines)))
        la, sa = lines.withColumn("_spread", spread).alias("l"), sizes.alias("s")
        chunked = la.join(sa, [F.col(f"l.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]).select(
            *[F.col(f"l.{k}").alias(k) for k in keys], F.col("l._line").alias("_line"),
            F.pmod(F.xxhash64(F.col("l._line"), F.col("l._spread")), n_chunks).cast("long").alias("_chunk"),
        )
        lines = chunked.groupBy(*keys, "_chunk").applyInPandas(reduce_chunk, out_schema).drop("_chunk")
        # each level's model calls run once: the level is saved before the next one reads it
        lines = lines.checkpoint(eager=True)
        spread = F.monotonically_increasing_id()  # a model may return equal summaries; they still go to different chunks
        biggest = lines.groupBy(*keys).count().agg(F.max("count")).first()[0]
        if biggest is None or biggest <= 1:
            break
    out = lines.withColumnRenamed("_line", "summary")
    return out if group_cols else out.drop("_all")
