"""Secret scans weighed by who holds each credential across the corpus.

Patterns find candidate credentials in every text.  Each value is then counted
over the whole corpus, by a hash of it: in how many repositories and with how
many owners it occurs.  A value that many owners share is an example copied
from documentation; one that stays with a few looks live.  Passwords, access
keys and long hexadecimal runs are always reported.  Long random-looking
tokens outside of these are reported only if few owners hold them, since
alone their form proves little.

Texts are grouped by their MD5, so copies of a text are rated once.  A NULL
text counts as empty.  A NULL owner or repository does not count as one.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.config import ensure_checkpoint_dir

#: Kind, pattern, group that holds the secret, and its least length, in order of rank.
PATTERNS = (
    (
        "assign",
        r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
        r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1, 12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("token", r"[A-Za-z0-9_-]{24,}", 0, 24),
)
BASE_KINDS = ("assign", "access", "hex")
KINDS = tuple(kind for kind, *_ in PATTERNS)
MIN_BITS = 3.5
MAX_OWNERS = 3

FOUND = "array<struct<start:bigint,rank:int,end:bigint,value:string>>"


def looks_random(value: str) -> bool:
    """Letters and digits mixed, with at least MIN_BITS of entropy per character."""
    if not (re.search("[0-9]", value) and re.search("[A-Za-z]", value)):
        return False
    shares = [n / len(value) for n in Counter(value).values()]
    return -sum(p * math.log2(p) for p in shares) >= MIN_BITS


def overlaps(span: tuple[int, int], found: list[dict]) -> bool:
    return any(span[0] < other["end"] and other["start"] < span[1] for other in found)


def find_candidates(text: str | None) -> list[dict]:
    """Spans of every kind, leftmost and without overlap within a kind; the value only as a hash."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        for match in re.finditer(pattern, text or ""):
            value = match[group]
            marked = kind in BASE_KINDS
            if len(value) >= least and (marked or looks_random(value) and not overlaps(match.span(), found)):
                digest = hashlib.sha256(value.encode()).hexdigest()
                found.append({"start": match.start(), "rank": rank, "end": match.end(), "value": digest})
    return found


def rated_spans(
    documents: DataFrame, max_owners: int = MAX_OWNERS,
    id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source",
) -> DataFrame:
    """The secrets of each document and whether each looks live.

    Columns: doc_id, text_md5 and secrets, an array of (start, rank, end,
    live) in order; ``rank`` is the place of the kind in KINDS and ``end`` is
    exclusive, both ends in code points.
    """
    ensure_checkpoint_dir(documents.sparkSession)

    @F.pandas_udf(FOUND)
    def candidates(texts: pd.Series) -> pd.Series:
        return pd.Series([find_candidates(text) for text in texts], dtype=object)

    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = documents.select(
        F.col(id_col).alias("doc_id"), F.col(repository_col).alias("repository"), F.col(owner_col).alias("owner"),
        F.md5(text).alias("text_md5"), candidates(text).alias("found"),
    ).checkpoint()  # the texts are read once
    each = scanned.where(F.size("found") > 0).select("text_md5", "repository", "owner", F.inline("found"))
    usage = each.groupBy("value").agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")
    )
    live = (F.col("owners") <= max_owners) | (F.col("repositories") <= max_owners)
    rated = (
        each.select("text_md5", "start", "rank", "end", "value").distinct()
        .join(usage, "value")
        .withColumn("live", live)
        .where(F.col("live") | (F.col("rank") < len(BASE_KINDS)))
        .groupBy("text_md5")
        .agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end", "live"))).alias("secrets"))
    )
    nothing = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,live:boolean>>")
    return scanned.join(rated, "text_md5", "left").select(
        "doc_id", "text_md5", F.coalesce("secrets", nothing).alias("secrets")
    )


def span_list(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(secrets, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ","
    )


def redact_live(documents: DataFrame, mark: str = "[SECRET]", **options) -> DataFrame:
    """The documents with every live-looking secret replaced by ``mark``.

    All rows and columns stay.  Overlapping secrets become one mark.
    """
    text_col = options.get("text_col", "text")
    live = F.filter("secrets", lambda s: s["live"])
    spans = (
        rated_spans(documents, **options).where(F.exists("secrets", lambda s: s["live"]))
        .select(F.col("text_md5").alias("found_md5"), 
                F.transform(live, lambda s: s["start"]).alias("starts"), F.transform(live, lambda s: s["end"]).alias("ends"))
        .dropDuplicates(["found_md5"])
    )

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([replace_spans(*row, mark) for row in zip(texts, starts, ends)], dtype=object)

    rows = documents.select(F.struct("*").alias("document"), F.md5(F.coalesce(F.col(text_col), F.lit(""))).alias("text_md5"))
    joined = rows.join(spans, rows["text_md5"] == spans["found_md5"], "left")
    text = F.col("document").getField(text_col)
    return joined.select(
        *[
            (cut(text, F.col("starts"), F.col("ends")) if name == text_col else F.col("document").getField(name)).alias(name)
            for name in documents.columns
        ]
    )


def replace_spans(text: str | None, starts, ends, mark: str) -> str | None:
    """``text`` with each run of overlapping spans, given in order of their starts, replaced by ``mark``."""
    if text is None or starts is None:
        return text
    parts, at, covered = [], 0, 0
    for start, end in zip(starts, ends):
        if start >= covered:
            parts += [text[at:start], mark]
        at = covered = max(covered, end)
    return "".join(parts) + text[at:]
