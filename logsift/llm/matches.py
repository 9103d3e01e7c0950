"""Find equal items across all documents by their hashes.

Callers turn each document into a sequence of 64-bit hashes, one per item (a
window of words, say).  Shuffling one row per item would move several times
the input, so hashes travel packed: up to 65,536 items of neighbouring
documents form a block, and a block sends each range of hash values the hashes
that it has there, with their places in the block as 16-bit numbers.  The task
of a range sorts what it gets, sees which hashes occur more than once, and
answers each block with places.

Within a block, copies of a hash are settled on the spot and at most two are
sent.  So an item that very many documents share costs a task no more than two
entries per block.

There are as many ranges as the texts need for one of them to fit in a task's
memory, however few partitions the session shuffles to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 16
#: Bytes of text whose items one range of hash values gets on average.
RANGE_TEXT = 32 << 20
SENT = "range int, block bigint, segments binary, hashes binary, places binary"
ANSWER = "block bigint, segments binary, places binary"
RUNS = "array<struct<id:bigint,mark:bigint,first:bigint,last:bigint>>"

#: id, mark, number of the segment's first item in its document, its first place in the block
SEGMENT = np.dtype([("id", "i8"), ("mark", "i8"), ("base", "i8"), ("offset", "i8")])

Items = Callable[[dict], Iterable[tuple[int, np.ndarray]]]


def _arrow(names: str, rows: list[tuple]) -> pa.RecordBatch:
    types = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in names.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, types[kind]) for column, (_, kind) in zip(zip(*rows), fields)], [name for name, _ in fields]
    )


def _locate(segments: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segment of each place, and the number of its item in the document."""
    offsets = segments["offset"].astype(np.int64)
    of = np.searchsorted(offsets, places, "right") - 1
    return of, segments["base"][of] + places - offsets[of]


def _block_rows(pieces: list[tuple], ranges: int, filter_only: bool) -> list[tuple]:
    pieces.sort(key=lambda piece: piece[:3])
    lengths = [len(piece[3]) for piece in pieces]
    segments = np.array([(*piece[:3], 0) for piece in pieces], SEGMENT)
    segments["offset"][1:] = np.cumsum(lengths[:-1])
    hashes = np.concatenate([piece[3] for piece in pieces])
    places = np.argsort(hashes, kind="stable")  # equal hashes stay in order of document and item
    hashes = hashes[places]
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    settled = again & np.concatenate([[False], again[:-1]])
    name = int(segments["id"][0]) * 1_000_003 + int(segments["mark"][0]) * 31 + int(segments["base"][0])
    block = (name + 2**63) % 2**64 - 2**63
    packed = segments.tobytes()
    places = places.astype(np.uint16)
    rows = [(block % ranges, block, packed, None, places[settled].tobytes())]
    hashes, places = hashes[~settled], places[~settled]
    edges = np.searchsorted(hashes, np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64))
    stored = hashes.astype(np.uint32) if filter_only else hashes
    for k, (low, high) in enumerate(zip([0, *edges], [*edges, len(hashes)])):
        if low < high:
            rows.append((k, block, None, stored[low:high].tobytes(), places[low:high].tobytes()))
    return rows


def _send(items: Items, ranges: int, filter_only: bool):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, total = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}
                for base, hashes in items(row):
                    for at in range(0, len(hashes), BLOCK):
                        piece = hashes[at : at + BLOCK]
                        if total + len(piece) > BLOCK:
                            yield _arrow(SENT, _block_rows(pieces, ranges, filter_only))
                            pieces, total = [], 0
                        pieces.append((row["id"], row["mark"], base + at, piece))
                        total += len(piece)
        if pieces:
            yield _arrow(SENT, _block_rows(pieces, ranges, filter_only))

    return send


def _compare(filter_only: bool):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, hashes, places = [], [], []
        for batch in batches:
            for row in batch.to_pylist():
                if row["hashes"] is None:
                    yield _arrow(ANSWER, [(row["block"], row["segments"], row["places"])])
                    continue
                blocks.append(row["block"])
                hashes.append(np.frombuffer(row["hashes"], np.uint32 if filter_only else np.uint64))
                places.append(np.frombuffer(row["places"], np.uint16))
        if not blocks:
            return
        value = np.concatenate(hashes)
        order = np.argsort(value)
        same = value[order][1:] == value[order][:-1]
        found = np.zeros(len(value), bool)
        found[order[1:][same]] = found[order[:-1][same]] = True
        at, rows = 0, []
        for block, own in zip(blocks, places):
            if (hit := found[at : at + len(own)]).any():
                rows.append((block, None, own[hit].tobytes()))
            at += len(own)
        if rows:
            yield _arrow(ANSWER, rows)

    return compare


def runs_of(segments: bytes, answers: Iterable[bytes]) -> list[dict]:
    """Per document, the runs of items that were found."""
    segments = np.frombuffer(segments, SEGMENT)
    places = np.unique(np.frombuffer(b"".join(answers), np.uint16)).astype(np.int64)
    if not len(places):
        return []
    of, item = _locate(segments, places)
    breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(of) != 0)) + 1
    first, last = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(places)]]) - 1
    return [
        {"id": int(segments["id"][s]), "mark": int(segments["mark"][s]), "first": int(a), "last": int(b)}
        for s, a, b in zip(of[first], item[first], item[last])
    ]


def text_size(documents: DataFrame, text_col: str) -> int:
    """Bytes of all texts."""
    return documents.agg(F.sum(F.octet_length(text_col).cast("bigint"))).first()[0] or 0


def repeated_items(documents: DataFrame, items: Items, text_bytes: int, filter_only: bool = False) -> DataFrame:
    """Runs of items whose hash occurs elsewhere too.

    ``documents`` has ``id`` and ``mark`` (both bigint, together the key of a
    text) and whatever ``items`` needs; ``items`` gets a row and yields hashes
    of consecutive items, each time with the number of the first one.

    ``text_bytes`` is the size of all texts.  With ``filter_only`` half of each hash is left out: a few items
    may then be reported that occur only once, but none is missed.

    Returns id, mark and runs, an array of (first, last) item numbers.
    """
    ranges = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-text_bytes // RANGE_TEXT))

    @F.pandas_udf(RUNS)
    def runs(segments, answers):
        import pandas as pd

        return pd.Series([runs_of(s, a) for s, a in zip(segments, answers)], dtype=object)

    return (
        documents.mapInArrow(_send(items, ranges, filter_only), SENT)
        .repartitionById(ranges, F.col("range"))
        .mapInArrow(_compare(filter_only), ANSWER)
        .groupBy("block")
        .agg(F.first("segments", ignorenulls=True).alias("segments"), F.collect_list("places").alias("answers"))
        .select(F.inline(runs("segments", "answers")))
        .groupBy("id", "mark")
        .agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("runs"))
    )
