"""Remove passages that occur more than once, found with rolling hashes of word windows.

Every window of ``window`` consecutive words gets a Rabin-Karp hash, computed
from running sums over the document's words.  ``matches`` counts the hashes
over all documents.  Repeated windows that touch merge into maximal intervals,
and their words are removed, the first occurrence included.

A NULL text has no words.  Rows repeated as a whole are copies of each other,
so all their windows are repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.matches import BLOCK, repeated_items, text_size

WINDOW = 35
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


def rolling_hasher(window: int, most: int = BLOCK) -> Callable[[np.ndarray], Iterator[np.ndarray]]:
    """A function from values to the hashes of all their windows, up to ``most`` at a time.

    With sums S(k) of value(i) * BASE^i over the first k values, the window at
    i is (S(i + window) - S(i)) / BASE^i, all modulo 2^64.
    """
    powers = np.full(most + window, BASE, np.uint64)
    inverse = np.full(most, pow(BASE, -1, 2**64), np.uint64)
    powers[0] = inverse[0] = 1
    powers, inverse = np.multiply.accumulate(powers), np.multiply.accumulate(inverse)

    def hashes(values: np.ndarray) -> Iterator[np.ndarray]:
        for at in range(0, len(values) - window + 1, most):
            part = values[at : at + most + window - 1]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * powers[: len(part)], out=sums[1:])
            rolled = (sums[window:] - sums[:-window]) * inverse[: len(part) - window + 1]
            rolled = (rolled ^ (rolled >> np.uint64(32))) * MIX
            yield rolled ^ (rolled >> np.uint64(32))

    return hashes


def keyed(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` (NULL comes last) and ``mark`` (a hash of the text) tell rows apart; a NULL text is empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return documents.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(id_col).cast("bigint"), F.lit(2**63 - 1)).alias("id"),
        F.xxhash64(text).alias("mark"), text.alias("text"),
    )


def repeated_windows(rows: DataFrame, window: int) -> DataFrame:
    def items(row: dict) -> Iterator[tuple[int, np.ndarray]]:
        words = row["text"].encode().split()
        if len(words) >= window:
            values = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
            for i, part in enumerate(hasher(values)):
                yield i * BLOCK, part

    hasher = rolling_hasher(window)
    return repeated_items(rows.select("id", "mark", "text"), items, text_size(rows, "text"))


def drop_runs(text: str, runs, window: int) -> tuple[int, int, str]:
    """Words of the text, words removed, and the words left, joined by single spaces."""
    words, kept, at = text.encode().split(), [], 0
    for run in runs if runs is not None else []:
        kept += words[at : run["first"]]
        at = max(at, run["last"] + window)
    kept += words[at:]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the words that any repeated window covers.

    Columns: doc_id, n_words, n_removed, kept_text.
    """

    @F.pandas_udf("n_words bigint, n_removed bigint, kept_text string")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = [drop_runs(text, found, window) for text, found in zip(texts, runs)]
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    rows = keyed(documents, id_col, text_col)
    return rows.join(repeated_windows(rows, window), ["id", "mark"], "left").select("doc_id", cut("text", "runs").alias("cut")).select("doc_id", "cut.*")
