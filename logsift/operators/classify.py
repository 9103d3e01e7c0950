"""Threat classification of events.

The default classifier is an ordered rule list (``threat_rules``): each rule
has a priority (lower wins), an optional keyword looked up case-insensitively
in the classifier text, an optional HTTP status and a label.  The rules are
compiled into one ``CASE WHEN`` expression that runs in generated JVM code with
no join and no shuffle.  The rule table is a fixed lookup list; its size is
checked before it is brought to the driver.

A caller's zero-shot model plugs in through ``classify_with_model``; it runs in
Arrow batches, and any answer outside the label list becomes NULL.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.text import classifier_text

# The seven threat categories of the classifier.
THREAT_LABELS = [
    "benign",
    "credential_attack",
    "mfa_failure",
    "bot_or_rate_abuse",
    "waf_block",
    "admin_risk",
    "payment_fraud",
]

MAX_RULES = 10000

CLASSIFY_COLUMNS = ["event", "http_status", "uri", "sourcetype", "action", "severity"]


def load_rules(rules: DataFrame) -> list[tuple]:
    """Rules sorted by priority as (keyword, http_status, label) tuples."""
    rows = rules.select("priority", "keyword", "http_status", "label").orderBy("priority").limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules; a compiled rule list is limited to that many")
    return [(r["keyword"], r["http_status"], r["label"]) for r in rows]


def rule_label(rule_list: Sequence[tuple], text: Column | None = None, status: Column | None = None) -> Column:
    """Label of the first matching rule; NULL for NULL text or when nothing matches."""
    text = classifier_text() if text is None else text
    status = F.col("http_status") if status is None else status
    lowered = F.lower(text)
    expr = None
    for keyword, rule_status, label in rule_list:
        cond = F.lit(True)
        if keyword is not None:
            cond = cond & lowered.contains(keyword.lower())
        if rule_status is not None:
            cond = cond & (status == F.lit(rule_status))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(None).cast("string")
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(None).cast("string")))


def classify_rules(events: DataFrame, rules: DataFrame, out: str = "label") -> DataFrame:
    return events.withColumn(out, rule_label(load_rules(rules)))


def classify_with_model(
    events: DataFrame,
    model: Callable[[list[str], list[str]], list[str | None]],
    labels: Sequence[str] = THREAT_LABELS,
    out: str = "label",
) -> DataFrame:
    """Label rows with a caller's zero-shot model over the classifier text.

    ``model(texts, labels)`` returns one label per text.  It is called once per
    Arrow batch on the executors, and only on distinct texts: texts are
    de-duplicated with a map-side combine first and the answers are joined
    back, so a repeated message costs one model call.  Answers outside
    ``labels`` become NULL, and a NULL text gets a NULL label without a call.
    """
    import pandas as pd

    allowed = list(labels)

    @F.pandas_udf("string")
    def _apply(texts: pd.Series) -> pd.Series:
        answers = list(model(texts.tolist(), allowed))
        return pd.Series([a if a in allowed else None for a in answers], index=texts.index, dtype=object)

    with_text = events.withColumn("_text", classifier_text())
    asked, silent = with_text.where("_text is not null"), with_text.where("_text is null")
    answers = asked.select("_text").distinct().withColumn(out, _apply(F.col("_text")))
    # rows without a text would all meet in one task of the join
    return asked.join(answers, "_text").unionByName(silent.withColumn(out, F.lit(None).cast("string"))).drop("_text")


def keyword_model(rule_list: Sequence[tuple]) -> Callable[[list[str], list[str]], list[str | None]]:
    """A small stand-in model that answers from keyword rules, for wiring and tests."""
    compiled = [((k or "").lower(), s, label) for k, s, label in rule_list]

    def model(texts: list[str], labels: list[str]) -> list[str | None]:
        out = []
        for text in texts:
            low = text.lower()
            answer = None
            for keyword, status, label in compiled:
                if keyword and keyword not in low:
                    continue
                if status is not None and f"status={status} " not in text + " ":
                    continue
                answer = label
                break
            out.append(answer if answer in labels else None)
        return out

    return model
