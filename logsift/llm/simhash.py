"""SimHash near-duplicates, found with covering hash tables.

A text's fingerprint has 64 bits; each is the majority of that bit over the
hashes of all word shingles.  Texts link if their fingerprints differ in at
most ``radius`` bits.

Hash tables built from structured bit masks find every such pair.  Each bit
position gets a non-zero vector of ``radius + 1`` bits, and each non-zero vector ``v`` of
that length gives one table, which looks only at positions whose vector has an
odd overlap with ``v``.  For any ``radius`` positions some ``v`` overlaps
evenly with all of their vectors (fewer equations than unknowns), so that
table ignores every bit in which the pair differs, and the pair meets in it.

Equal fingerprints are merged first.  A bucket with many different
fingerprints is cut into blocks, and each pair of blocks is searched in a task
of its own, which returns a spanning set of links, never all pairs.

A NULL text has no words, like an empty one; both have fingerprint zero, which
links like any other.  Fewer words than a shingle count as one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.config import ensure_checkpoint_dir
from logsift.llm.buckets import BLOCK, shared_cells
from logsift.llm.components import connected_components
from logsift.llm.words import row_key

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit number."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    while len(part := np.fromiter(islice(hashes, AT_ONCE), ">u8")):
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One fingerprint per row (``doc_id``, ``fingerprint`` as bigint)."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return documents.select(F.col(id_col).alias("doc_id"), of(F.col(text_col)).alias("fingerprint"))


def covering_masks(radius: int) -> list[int]:
    """One 64-bit mask per table, as signed numbers."""
    vectors = 2 ** (radius + 1) - 1
    masks = [sum(1 << i for i in range(64) if (i % vectors + 1 & v).bit_count() % 2) for v in range(1, vectors + 1)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def spanning_links(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the same values as all pairs within ``radius`` bits would."""
    left = values
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            value = reached.pop()
            near = np.bitwise_count((value ^ left).view(np.uint64)) <= radius
            if near.any():
                found = left[near]
                reached.extend(found)
                left = left[~near]
                yield from zip(repeat(int(value)), found.tolist())


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``radius`` bits of each other."""

    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def links(cells: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in spanning_links(np.asarray(cell, np.int64), radius)] for cell in cells])

    tables = F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
        for i, mask in enumerate(covering_masks(radius))
    ])
    entries = distinct.select(F.inline(tables), F.col("fingerprint").alias("member"))
    return shared_cells(entries, block).select(F.inline(links("cell"))).distinct()


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Columns: doc_id, fingerprint, root (the group's smallest fingerprint) and
    component_id (the group's smallest id; NULL if it has none).
    """
    ensure_checkpoint_dir(documents.sparkSession)
    prints = fingerprints(documents, shingle_words, id_col, text_col).checkpoint()  # the texts are read once
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    roots = connected_components(fingerprint_links(distinct, radius))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["vertex"], "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")
    )
    ids = grouped.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return prints.join(grouped.select("fingerprint", "root").join(ids, "root"), "fingerprint").select(
        "doc_id", "fingerprint", "root", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Keep one document of each group, the one with the smallest id, with all its columns."""
    rows = documents.select(F.struct("*").alias("document"), row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    groups = near_duplicates(rows, shingle_words, radius, id_col="key")
    kept = groups.select(F.col("component_id").alias("key")).distinct()
    return rows.drop("text").join(kept, "key", "left_semi").dropDuplicates(["key"]).select("document.*")
