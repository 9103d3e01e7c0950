"""Remove byte strings that occur earlier in the corpus, by sorting sampled suffixes.

A string counts as a copy if its ``length`` bytes also start earlier: in a
document with a smaller id, or earlier in the same one.  To find copies, a
suffix array need not order whole suffixes, only their first ``length`` bytes,
and a sample of the suffixes is enough:

1. Sample suffixes.  Of the 57 suffixes that start in the first 57 bytes of a
   string, the one with the least name counts, its name being a hash of its
   first ``length - 56`` bytes.  The choice depends on the string alone, so
   equal strings have equal samples, at the same distance.  One suffix stands
   for 29 strings on average.
2. Set aside samples with a name of their own: none of their strings has a copy.
3. Sort the other samples by name, each with the text of its strings.  Equal
   strings now lie close together, and all but the earliest of them are copies.
   Copies that touch merge into maximal spans, which are removed.

Names and strings are compared by 64-bit rolling hashes.  A passage that very
many documents share is sent once per ``AT_ONCE`` samples; the rest are settled
where they are read.  Equal texts are settled beforehand: all but the first are
copies from end to end.

A NULL text is empty.  A NULL id comes last.  Rows repeated as a whole count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.matches import repeated_items, text_size
from logsift.llm.passages import MIX, keyed, rolling_hasher

LENGTH = 100
PERIOD = 57
AT_ONCE = 1 << 15
#: the lower bits of a name give way to its place, so that the first of equal names is the least
PLACE = np.uint64((1 << 16) - 1)
#: first and last string of a sample, and its name
SAMPLES = np.dtype([("first", "i8"), ("last", "i8"), ("name", "u8")])
STRINGS = "name bigint, id bigint, mark bigint, first bigint, last bigint, strings binary"
COPIES = "mark bigint, first bigint, last bigint"


def byte_values() -> np.ndarray:
    """A fixed random 64-bit number for each byte value."""
    return np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, np.uint64)


def _bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def _arrow(names: str, columns: Iterable) -> pa.RecordBatch:
    types = {"bigint": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in names.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, types[kind]) for column, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def sampler(length: int) -> Callable[[bytes], Iterator[np.ndarray]]:
    """A function from a text to the samples of all its strings, in parts."""
    hasher, values = rolling_hasher(length - PERIOD + 1, AT_ONCE + PERIOD - 1), byte_values()

    def samples(text: bytes) -> Iterator[np.ndarray]:
        for at in range(0, len(text) - length + 1, AT_ONCE):
            names = next(hasher(values[_bytes(text[at : at + AT_ONCE + length - 1])]))
            least = (names & ~PLACE) | np.arange(len(names), dtype=np.uint64)
            for step in (1, 2, 4, 8, 16, PERIOD - 32):  # least of 2, 4, ... 32 and at last 57 names in a row
                least = np.minimum(least[:-step], least[step:])
            places = (least & PLACE).astype(np.int64)
            starts = np.flatnonzero(np.diff(places, prepend=-1))
            found = np.empty(len(starts), SAMPLES)
            # least names are small numbers; the factor spreads them again
            found["first"], found["name"] = at + starts, names[places[starts]] * MIX
            found["last"] = at + np.append(starts[1:], len(places)) - 1
            yield found

    return samples


def shared_samples(texts: DataFrame, length: int, text_bytes: int) -> DataFrame:
    """Runs of samples whose names occur more than once."""
    samples = sampler(length)

    def names(row: dict) -> Iterator[tuple[int, np.ndarray]]:
        at = 0
        for part in samples(row["text"].encode()):
            yield at, part["name"]
            at += len(part)

    return repeated_items(texts, names, text_bytes, filter_only=True)


def _runs(marks: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join ranges that follow each other in the same text."""
    new = np.ones(len(marks), bool)
    new[1:] = (marks[1:] != marks[:-1]) | (first[1:] != last[:-1] + 1)
    return marks[new], first[new], last[np.append(new[1:], True)[: len(new)]]


def _strings(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Samples with their strings, and without them where the same strings start earlier in these pieces."""
    ids, marks = (np.repeat([piece[k] for piece in pieces], [len(piece[2]) for piece in pieces]) for k in (0, 1))
    samples = np.concatenate([piece[2] for piece in pieces])
    strings = [text for piece in pieces for text in piece[3]]
    held, sent = {}, np.ones(len(samples), bool)
    for i in np.lexsort((samples["first"], ids)).tolist():
        earliest = held.setdefault(strings[i], i)
        sent[i] = earliest == i or (ids[i] == ids[earliest] and samples["first"][i] == samples["first"][earliest])
    columns = samples["name"].view(np.int64), ids, marks, samples["first"], samples["last"]
    yield _arrow(STRINGS, [*(column[sent] for column in columns), [text for text, use in zip(strings, sent) if use]])
    settled, first, last = _runs(marks[~sent], samples["first"][~sent], samples["last"][~sent])
    yield _arrow(STRINGS, [settled, settled, settled, first, last, [None] * len(first)])


def _earlier(batches: list[pa.RecordBatch], hasher, values: np.ndarray) -> pa.RecordBatch:
    """Runs of those strings that are not the earliest of their kind."""
    table = pa.Table.from_batches(batches)
    ids, marks, first, last = (table[name].to_numpy() for name in ("id", "mark", "first", "last"))
    strings = table["strings"].to_pylist()
    counts = last - first + 1
    of = np.repeat(np.arange(len(counts)), counts)
    item = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.cumsum([0] + [len(text) for text in strings[:-1]])
    hashes = np.concatenate(list(hasher(values[_bytes(b"".join(strings))])))[starts[of] + item]
    item += first[of]
    order = np.lexsort((item, ids[of], hashes))
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])
    earliest = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    copied = np.zeros(len(order), bool)
    copied[order] = (ids[of[order]] != ids[of[earliest]]) | (item[order] != item[earliest])
    return _arrow(COPIES, _runs(marks[of[copied]], item[copied], item[copied]))


def copied_strings(texts: DataFrame, length: int, text_bytes: int) -> DataFrame:
    """Runs of positions at which a string starts that also starts earlier (``mark``, ``runs``)."""
    samples, values = sampler(length), byte_values()
    hasher = rolling_hasher(length, AT_ONCE)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, total = [], 0
        for batch in batches:
            for key, mark, text, runs in zip(*(batch.column(name) for name in ("id", "mark", "text", "runs"))):
                text, runs, at = text.as_py().encode(), runs.as_py(), 0
                edges = np.array([[run["first"], run["last"] + 1] for run in runs]).ravel()
                for part in samples(text):
                    inside = np.searchsorted(edges, at + np.arange(len(part)), "right") % 2 == 1
                    at, part = at + len(part), part[inside]
                    spans = zip(part["first"].tolist(), part["last"].tolist())
                    pieces.append((key.as_py(), mark.as_py(), part, [text[first : last + length] for first, last in spans]))
                    total += len(part)
                    if total >= AT_ONCE:
                        yield from _strings(pieces)
                        pieces, total = [], 0
        if total:
            yield from _strings(pieces)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []  # what may still get strings of the same name
        for batch in batches:
            settled = batch.filter(batch["strings"].is_null())
            yield settled.select(["mark", "first", "last"])
            batch = batch.filter(batch["strings"].is_valid())
            if batch.num_rows:
                names = batch["name"].to_numpy()
                cut = int(np.searchsorted(names, names[-1]))
                if cut or held and held[-1]["name"][-1].as_py() != names[0]:
                    yield _earlier([*held, batch.slice(0, cut)], hasher, values)
                    held = []
                held.append(batch.slice(cut))
        if held:
            yield _earlier(held, hasher, values)

    shared = shared_samples(texts, length, text_bytes).select("mark", "runs")
    return (
        texts.join(shared, "mark").select("id", "mark", "text", "runs")
        .mapInArrow(send, STRINGS)
        .repartition("name").sortWithinPartitions("name")
        .mapInArrow(compare, COPIES)
        .groupBy("mark").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))
    )


def drop_spans(text: str, runs, length: int) -> tuple[int, int, int, bytes]:
    """Size, bytes removed, spans removed, and the bytes left."""
    data, kept, at, spans, end = text.encode(), [], 0, 0, -1
    for run in runs if runs is not None else []:
        if run["first"] > end:
            spans += 1
        kept.append(data[at : run["first"]])
        at = end = max(at, run["last"] + length)
    left = b"".join(kept) + data[at:]
    return len(data), len(data) - len(left), spans, left


def remove_copied_strings(documents: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the bytes of any string of ``length`` bytes that also starts earlier.

    Columns: doc_id, n_bytes, n_removed, n_spans, kept (the bytes left).
    """
    if length < PERIOD:
        raise ValueError(f"length must be at least {PERIOD}")

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = [drop_spans(text, found, length) for text, found in zip(texts, runs)]
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    rows = keyed(documents, id_col, text_col)
    texts = rows.groupBy("mark").agg(F.min("id").alias("id"), F.first("text").alias("text"))
    found = copied_strings(texts, length, text_size(rows, "text"))
    originals = texts.join(found, "mark", "left").select("id", cut("text", "runs").alias("cut")).select("id", "cut.*")

    size = F.octet_length("text").cast("bigint")
    whole = F.col("n_bytes") >= length
    firsts = rows.groupBy("mark").agg(F.min("id").alias("first_id"))
    copies = (
        rows.select("id", "mark", size.alias("n_bytes"), F.when(size < length, F.col("text")).alias("short"))
        .join(firsts, "mark").where(F.col("id") != F.col("first_id")).distinct()
        .select(
            "id", "n_bytes", F.when(whole, F.col("n_bytes")).otherwise(0).alias("n_removed"),
            whole.cast("bigint").alias("n_spans"), F.coalesce("short", F.lit("")).cast("binary").alias("kept"),
        )
    )
    return originals.union(copies).select(F.nullif("id", F.lit(2**63 - 1)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
