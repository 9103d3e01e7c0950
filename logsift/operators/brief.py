"""The daily brief: what happened on each day, and which messages are new."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.text import mask_digits
from logsift.functions.timefn import ntz_literal
from logsift.operators.labels import rules_label_sql
from logsift.operators.reports import SUSPICIOUS_STATUSES


def daily_security_brief(curated: DataFrame, label: Column, since: str = "2000-01-01 00:00:00", top: int = 10) -> DataFrame:
    """One row per day: volumes, threats, the busiest address and the templates never seen before.

    ``label`` gives the threat category of an event.  Times before ``since``
    are clock faults.  A template belongs to the first day it occurs on, which is
    found together with its count there, so days are never compared pairwise.
    Ties go to the smaller text.
    """
    days = curated.where(F.col("event_ts") >= ntz_literal(since)).withColumn("day", F.col("event_ts").cast("date"))
    count = F.count(F.lit(1))

    def commonest(value: str, n: str = "n") -> Column:
        return F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col(n)).alias("n"), F.col(value).alias("value"))))

    threat = F.when(label != "benign", label)
    by_threat = days.groupBy("day", threat.alias("threat")).agg(
        count.alias("n"), F.count_if(F.col("http_status").isin(*SUSPICIOUS_STATUSES)).alias("suspicious")
    )
    volumes = by_threat.groupBy("day").agg(
        F.sum("n").alias("events"), F.sum("suspicious").alias("suspicious"),
        F.coalesce(F.sum(F.when(F.col("threat").isNotNull(), F.col("n"))), F.lit(0)).alias("threats"), commonest("threat").alias("threat"),
    )
    addresses = days.where("src_ip is not null").groupBy("day", "src_ip").agg(count.alias("n"))
    busiest = addresses.groupBy("day").agg(commonest("src_ip").alias("ip"))
    templates = days.where("event is not null").groupBy("day", mask_digits(F.col("event")).alias("template")).agg(count.alias("cnt"))
    new = templates.groupBy("template").agg(F.min(F.struct("day", "cnt")).alias("first")).select("first.day", "template", "first.cnt")
    by_count = Window.partitionBy("day").orderBy(F.desc("cnt"), "template")
    named = new.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= top)
    named = named.groupBy("day").agg(F.sort_array(F.collect_list(F.struct("rank", "template", "cnt"))).alias("named"))
    return (
        volumes.join(busiest, "day", "left").join(new.groupBy("day").agg(count.alias("new_templates")), "day", "left").join(named, "day", "left")
        .select(
            "day", "events", "suspicious", "threats", F.col("threat.value").alias("top_threat"),
            F.col("ip.value").alias("top_ip"), (-F.col("ip.n")).alias("top_ip_events"),
            F.coalesce("new_templates", F.lit(0)).cast("bigint").alias("new_templates"),
            F.transform("named", lambda x: F.struct(x["template"].alias("template"), x["cnt"].alias("cnt"))).alias("top_new_templates"),
        )
    )


DAILY_SECURITY_BRIEF_SQL = f"""
WITH e AS (SELECT *, CAST(event_ts AS DATE) AS day FROM curated_events WHERE event_ts >= TIMESTAMP '2000-01-01'),
l AS (SELECT e.day, e.http_status, {rules_label_sql()} AS label FROM e),
v AS (SELECT day, count(*) AS events, count(*) FILTER (http_status IN (401, 403, 429)) AS suspicious,
             count(*) FILTER (label <> 'benign') AS threats FROM l GROUP BY day),
t AS (SELECT day, label, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, label) AS r
      FROM l WHERE label <> 'benign' GROUP BY day, label),
i AS (SELECT day, src_ip, count(*) AS n, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, src_ip) AS r
      FROM e WHERE src_ip IS NOT NULL GROUP BY day, src_ip),
d AS (SELECT day, regexp_replace(event, '[0-9]+', '#', 'g') AS template, count(*) AS cnt FROM e WHERE event IS NOT NULL GROUP BY ALL),
n AS (SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM d b WHERE b.template = d.template AND b.day < d.day)),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, template) AS r FROM n),
m AS (SELECT day, count(*) AS new_templates,
             list({{'template': template, 'cnt': cnt}} ORDER BY r) FILTER (r <= 10) AS top_new_templates FROM r GROUP BY day)
SELECT v.day, v.events, v.suspicious, v.threats, t.label AS top_threat, i.src_ip AS top_ip, i.n AS top_ip_events,
       coalesce(m.new_templates, 0) AS new_templates, m.top_new_templates
FROM v LEFT JOIN t ON t.day = v.day AND t.r = 1 LEFT JOIN i ON i.day = v.day AND i.r = 1 LEFT JOIN m ON m.day = v.day
"""
