"""From single signs to incidents: takeovers, cases and known attackers.

These jobs relate events of one address over time.  Each first reduces events
to counts per address and moment, so an address with a large share of all
events costs as many rows as there are moments, not as many as its events.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions import jsonpath, timefn
from logsift.operators import detections
from logsift.operators.curate import curated_columns

MICROS = 1_000_000


def _known_address() -> Column:
    return F.col("src_ip").isNotNull() & ~F.col("src_ip").isin("", "-")


def spray_then_signin(curated: DataFrame, look_back_minutes: int = 60, threshold: int = 5) -> DataFrame:
    """Successful sign-ins from an address that had just failed on ``threshold`` or more accounts.

    Failures count from ``look_back_minutes`` before the success up to, but not
    at, its own time.  An account's failure stays open until its next failure
    or until the look-back has passed, so the accounts that failed before a moment
    are the open ones: a running sum of openings and closings.  The sum runs
    within one address and look-back span, into which still open ones are carried.
    """
    span = look_back_minutes * 60 * MICROS
    span_of = lambda at: F.floor(at / F.lit(span)).cast("bigint")
    signins = curated.where(
        (F.col("action") == "signin") & F.col("http_status").isin(200, 401)
        & F.col("event_ts").isNotNull() & F.col("user_name").isNotNull() & _known_address()
    )
    moments = signins.groupBy("src_ip", "user_name", "event_ts").agg(
        F.count(F.when(F.col("http_status") == 401, 1)).alias("failed"),
        F.max(F.col("http_status") == 200).alias("signed_in"),
    ).withColumn("at", timefn.ntz_to_epoch_micros(F.col("event_ts")))

    # failures are also seen from the spans before and after, so no window holds an account's whole history
    near = F.when(F.col("failed") > 0, F.array(F.lit(-1), F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    seen = moments.withColumn("shift", F.explode(near)).withColumn("span", span_of(F.col("at")) + F.col("shift"))
    account = Window.partitionBy("src_ip", "user_name", "span").orderBy("at")
    failure = F.when(F.col("failed") > 0, F.col("at"))
    seen = seen.withColumn("next", F.min(failure).over(account.rowsBetween(1, Window.unboundedFollowing)))
    seen = seen.withColumn("last", F.max(failure).over(account.rowsBetween(Window.unboundedPreceding, -1)))
    own = seen.where("shift = 0")

    def open_until(end: Column, users: Column, failures: Column) -> list[Column]:
        """Changes that hold after ``at``: one at the start, one at the end, and a carry if that is in the next span."""
        change = lambda span_no, at, sign: F.struct(
            span_no.alias("span"), at.alias("at"), (users * sign).alias("users"), (failures * sign).alias("failures")
        )
        later = span_of(end) > F.col("span")
        carried = F.when(later, change(span_of(end), span_of(end) * span - 1, 1))
        return [change(F.col("span"), F.col("at"), 1), carried, change(span_of(end), end, -1)]

    passed = F.col("at") + span
    none = F.lit(0).cast("bigint")
    changes = F.array_compact(F.array(
        *open_until(F.least("next", passed), F.lit(1).cast("bigint"), none), *open_until(passed, none, F.col("failed"))
    ))
    changes = own.where("failed > 0").select("src_ip", F.inline(changes))
    asked = own.where("signed_in").select("src_ip", "span", "at", none.alias("users"), none.alias("failures"))
    timeline = changes.unionByName(asked).groupBy("src_ip", "span", "at").agg(
        F.sum("users").alias("users"), F.sum("failures").alias("failures")
    )
    before = Window.partitionBy("src_ip", "span").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    sums = timeline.select(
        "src_ip", "at", F.sum("users").over(before).alias("failed_users"), F.sum("failures").over(before).alias("failures")
    ).where(F.col("failed_users") >= threshold)
    return own.where("signed_in").join(sums, ["src_ip", "at"]).select(
        "src_ip", "user_name", "event_ts", "failed_users", "failures",
        F.coalesce(F.col("at") - F.col("last") <= span, F.lit(False)).alias("same_user_failed"),
    )


SPRAY_THEN_SIGNIN_SQL = """
WITH r AS (SELECT src_ip, user_name, event_ts, http_status FROM curated_events
           WHERE action = 'signin' AND event_ts IS NOT NULL AND user_name IS NOT NULL AND src_ip NOT IN ('', '-')),
s AS (SELECT DISTINCT src_ip, user_name, event_ts FROM r WHERE http_status = 200)
SELECT s.src_ip, s.user_name, s.event_ts, count(DISTINCT f.user_name) AS failed_users, count(*) AS failures,
       bool_or(f.user_name = s.user_name) AS same_user_failed
FROM s JOIN r f ON f.src_ip = s.src_ip AND f.http_status = 401
  AND f.event_ts < s.event_ts AND f.event_ts >= s.event_ts - INTERVAL 60 MINUTE
GROUP BY 1, 2, 3 HAVING count(DISTINCT f.user_name) >= 5
"""


def incident_cases(curated: DataFrame, window_seconds: int = 600) -> DataFrame:
    """One case for each address and spell of alerts that overlap or touch.

    Alerts are brute-force windows, hours of rate abuse and hours with attack
    URIs.  An address has at most one alert of a kind per window, so its
    alerts are few however many events it has.  Events are counted per address, slot of
    time and account before they meet the cases.
    """
    hour = lambda alerts: alerts.select("src_ip", F.col("hr").alias("start"), timefn.add_seconds(F.col("hr"), 3600).alias("end"), "kind")
    attacks = detections.uri_attacks(curated.where(F.col("event_ts").isNotNull()))
    attacks = attacks.select("src_ip", timefn.hour_bucket(F.col("event_ts")).alias("hr")).distinct()
    alerts = (
        detections.brute_force_windows(curated, window_seconds)
        .select("src_ip", F.col("window_start").alias("start"), F.col("window_end").alias("end"), F.lit("brute_force").alias("kind"))
        .unionByName(hour(detections.rate_abuse_hours(curated).withColumn("kind", F.lit("rate_abuse"))))
        .unionByName(hour(attacks.withColumn("kind", F.lit("attack_uri"))))
        .where(_known_address())
    )
    in_time = Window.partitionBy("src_ip").orderBy("start", "end", "kind")
    latest = F.max("end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    alerts = alerts.withColumn("opens", F.when(latest.isNull() | (latest < F.col("start")), F.col("start")))
    alerts = alerts.withColumn("incident_start", F.max("opens").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    cases = alerts.groupBy("src_ip", "incident_start").agg(
        F.max("end").alias("incident_end"), F.sort_array(F.collect_set("kind")).alias("kinds"), F.count(F.lit(1)).alias("alerts")
    )
    slot = math.gcd(window_seconds, 3600)
    slots = F.sequence("incident_start", timefn.add_seconds(F.col("incident_end"), -slot), F.expr(f"INTERVAL '{slot}' SECOND"))
    events = curated.where(_known_address() & F.col("event_ts").isNotNull()).groupBy(
        "src_ip", timefn.floor_ntz(F.col("event_ts"), slot).alias("slot"), "user_name"
    ).agg(F.count(F.lit(1)).alias("events"))
    keys = ["src_ip", "incident_start", "incident_end", "kinds", "alerts"]
    return cases.withColumn("slot", F.explode(slots)).join(events, ["src_ip", "slot"]).groupBy(*keys).agg(
        F.sum("events").alias("events"), F.countDistinct("user_name").alias("users")
    )


INCIDENT_CASES_SQL = """
WITH c AS (SELECT * FROM curated_events WHERE event_ts IS NOT NULL AND src_ip NOT IN ('', '-')),
u AS (SELECT src_ip, event_ts, lower(url_decode(regexp_replace(uri, '%([^0-9A-Fa-f]|.[^0-9A-Fa-f]|.?$)', '%25\\1', 'g'))) AS uri FROM c),
a AS (
  SELECT src_ip, time_bucket(INTERVAL 10 MINUTE, event_ts, TIMESTAMP '1970-01-01') AS s,
         time_bucket(INTERVAL 10 MINUTE, event_ts, TIMESTAMP '1970-01-01') + INTERVAL 10 MINUTE AS e, 'brute_force' AS kind
  FROM c WHERE http_status = 401 GROUP BY ALL HAVING count(*) >= 20
  UNION ALL
  SELECT src_ip, date_trunc('hour', event_ts) AS s, date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS e, 'rate_abuse' AS kind
  FROM c GROUP BY ALL HAVING count(*) >= 100
  UNION ALL
  SELECT DISTINCT src_ip, date_trunc('hour', event_ts), date_trunc('hour', event_ts) + INTERVAL 1 HOUR, 'attack_uri'
  FROM u WHERE contains(uri, '../') OR contains(uri, 'union select') OR contains(uri, '<script')
            OR contains(uri, '/.env') OR contains(uri, '/etc/')),
o AS (SELECT *, coalesce(s > max(e) OVER (PARTITION BY src_ip ORDER BY s, e, kind ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                         true) AS opens FROM a),
n AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY src_ip ORDER BY s, e, kind) AS no FROM o),
i AS (SELECT src_ip, no, min(s) AS incident_start, max(e) AS incident_end, list_sort(list(DISTINCT kind)) AS kinds,
             count(*) AS alerts FROM n GROUP BY 1, 2)
SELECT i.src_ip, i.incident_start, i.incident_end, i.kinds, i.alerts, count(*) AS events, count(DISTINCT c.user_name) AS users
FROM i JOIN c ON c.src_ip = i.src_ip AND c.event_ts >= i.incident_start AND c.event_ts < i.incident_end
GROUP BY 1, 2, 3, 4, 5
"""


TERM = "[A-Za-z0-9.:]+"
#: A string in compact JSON: a value (group 1), or a member's name, which a colon follows.
JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"(?!:)|"[^"\\]*+(?:\\.[^"\\]*+)*+":'


def terms(text: Column) -> Column:
    """Runs of ASCII letters, digits, ``.`` and ``:`` in lower case, without ``.`` and ``:`` at their ends."""
    found = F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), lambda term: F.lower(F.regexp_replace(term, "^[.:]+|[.:]+$", "")))
    return F.array_remove(F.array_distinct(found), "")


def string_values(variant: Column) -> Column:
    """All string values in a JSON value, at any depth, as one text with other characters for escaped ones."""
    values = F.regexp_extract_all(F.to_json(variant), F.lit(JSON_STRING), F.lit(1))
    return F.regexp_replace(F.array_join(values, " "), r"\\(?:u[0-9A-Fa-f]{4}|.)", " ")


def latest_loads(raw: DataFrame) -> DataFrame:
    """One row for each file and row number: the latest load, ties going to the greatest text."""
    key = ["filename", "row_number"]
    return raw.groupBy(*key).agg(F.max(F.struct("ingest_ts", "raw")).alias("best")).select(*key, "best.ingest_ts", "best.raw")


def indicator_sweep(raw: DataFrame, indicators: DataFrame) -> DataFrame:
    """How often raw records mention each of some known addresses (column ``indicator``), wherever they do.

    Records are cut into terms, and terms are matched with indicators by
    equality, so ``10.1.1.1`` is not found in ``10.1.1.12``.
    """
    wanted = F.lower(F.regexp_replace("indicator", r"(?U)^\s+|\s+$", ""))
    wanted = indicators.select(wanted.alias("indicator")).where(~F.col("indicator").isin("", "-")).distinct()
    parsed = latest_loads(raw).select(jsonpath.parse(F.col("raw")).alias("v"))
    records = parsed.select(
        curated_columns(F.col("v"))[0], terms(string_values(F.col("v"))).alias("terms"),
        F.coalesce(terms(jsonpath.text_at(F.col("v"), "$.fields.src_ip")), F.array().cast("array<string>")).alias("typed"),
    )
    mentioned = records.select("event_ts", "typed", F.explode("terms").alias("indicator")).join(wanted, "indicator")
    return mentioned.groupBy("indicator").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~F.array_contains("typed", F.col("indicator")), 1)).alias("only_elsewhere"),
        F.min("event_ts").alias("first_seen"), F.max("event_ts").alias("last_seen"),
    )
