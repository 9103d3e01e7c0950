"""Analyst labels: conflicts between analysts and agreement with the rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.operators.classify import CLASSIFY_COLUMNS, load_rules, rule_label

_CLASSIFIER_TEXT_SQL = ("e.event || ' | status=' || CAST(e.http_status AS VARCHAR) || ' | uri=' || e.uri || ' | sourcetype=' "
                        "|| e.sourcetype || ' | action=' || e.action || ' | severity=' || e.severity")


def analyst_label_conflicts(labels: DataFrame) -> DataFrame:
    return (
        labels.where(F.col("label").isNotNull())
        .groupBy(*CLASSIFY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("cases"), F.array_sort(F.collect_set("label")).alias("labels"))
        .where(F.size("labels") >= 2)
    )


ANALYST_LABEL_CONFLICTS_SQL = """
SELECT event, http_status, uri, sourcetype, action, severity, count(*) AS cases,
       list_sort(list(DISTINCT label)) AS labels
FROM analyst_labels WHERE label IS NOT NULL
GROUP BY event, http_status, uri, sourcetype, action, severity HAVING count(DISTINCT label) >= 2
"""


def rule_label_agreement(labels: DataFrame, rules: DataFrame) -> DataFrame:
    scored = labels.where(F.col("label").isNotNull()).withColumn("rule_label", rule_label(load_rules(rules)))
    return scored.groupBy("label", "rule_label").agg(F.count(F.lit(1)).alias("cases"))


def rules_label_sql(text_sql: str = _CLASSIFIER_TEXT_SQL, status_sql: str = "e.http_status") -> str:
    """DuckDB expression: label of the first matching ``threat_rules`` row for the row aliased ``e``."""
    return f"""(SELECT r.label FROM threat_rules r
        WHERE ({text_sql}) IS NOT NULL
          AND (r.keyword IS NULL OR contains(lower({text_sql}), lower(r.keyword)))
          AND (r.http_status IS NULL OR r.http_status = {status_sql})
        ORDER BY r.priority LIMIT 1)"""


RULE_LABEL_AGREEMENT_SQL = f"""
SELECT label, rule_label, count(*) AS cases FROM (
  SELECT e.label, {rules_label_sql()} AS rule_label FROM analyst_labels e WHERE e.label IS NOT NULL)
GROUP BY 1, 2
"""

CLASSIFY_EVENTS_RULES_SQL = f"""
SELECT e.event, e.http_status, e.uri, e.sourcetype, e.action, e.severity, {rules_label_sql()} AS label
FROM curated_events e
"""

THREAT_MIX_SQL = f"""
SELECT label, count(*) AS cnt FROM (SELECT {rules_label_sql()} AS label FROM curated_events e)
GROUP BY label ORDER BY cnt DESC, label NULLS LAST
"""

THREAT_MIX_HOURLY_SQL = f"""
SELECT date_trunc('hour', e.event_ts) AS hr, {rules_label_sql()} AS label, count(*) AS cnt
FROM curated_events e GROUP BY 1, 2
"""

LATEST_CLASSIFIED_EVENTS_SQL = f"""
SELECT event_ts, sourcetype, host, http_status, uri, event, top_label FROM (
  SELECT e.event_ts, e.sourcetype, e.host, e.http_status, e.uri, e.event, {rules_label_sql()} AS top_label
  FROM curated_events e)
ORDER BY event_ts DESC NULLS LAST, sourcetype NULLS LAST, host NULLS LAST, http_status NULLS LAST,
         uri NULLS LAST, event NULLS LAST, top_label NULLS LAST
LIMIT 50
"""
