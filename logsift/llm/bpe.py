"""Byte-level BPE encoding and decoding, exact to the last merge.

The words that are frequent in the whole corpus are encoded once and compiled
into a lexicon (see ``lexicon``), which every worker maps into memory.  All
other words are merged pair by pair, lowest rank first, many words at a time.  Both ways give the
ids that the tokenizer's own rules define, so the choice of frequent words
affects speed only.

Tokenizers are JSON files with a byte-level BPE model, its merges, and added
tokens, which are cut out of the text before anything else.  NULL texts count
as empty and have no ids.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.config import new_run_dir
from logsift.llm.lexicon import Lexicon, build

#: How byte-level BPE splits text into pieces that merges do not cross.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of ASCII characters alone, which the standard library splits in half the time.
ASCII_PIECES = r""" ?[A-Za-z]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
#: A single space between two other characters; a piece never goes on past it, so what lies between is split alone.
WORD_START = r" (?<=\S )(?=\S)"
FREQUENT = 20_000
LONGEST = 48
LONG_PIECE = 256
REMEMBERED = 1 << 18
TEXTS_AT_ONCE = 500


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file, and its byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizer:
    """Merges, vocabulary and added tokens of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        letters = byte_letters()
        ids = data["model"]["vocab"]
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in data["model"]["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [ids[a + b] for a, b in pairs]
        self.added = {token["content"]: token["id"] for token in data["added_tokens"]}
        self.single = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.single[byte] = ids.get(letter, 0)
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in self.added}
        self.token_bytes |= {i: token.encode() for token, i in self.added.items()}
        pairs_in_order = sorted((a << 32 | b, rank) for (a, b), rank in self.ranks.items())
        self._pairs, self._pair_ranks = np.array(pairs_in_order, np.int64).reshape(-1, 2).T.copy()
        self._joined = np.array(self.joined, np.int64)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; the number of merges if it has none."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._pair_ranks[at], len(self.joined))

    def merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each piece, none of them empty: always join the pair of lowest rank, leftmost first.

        Every round joins one pair in each piece that still has one.  Long pieces are merged by themselves.
        """
        found = [b"" if len(piece) <= LONG_PIECE else self.merge_long(piece) for piece in pieces]
        which = np.array([i for i, ids in enumerate(found) if not ids], np.int64)
        lengths = np.array([len(pieces[i]) for i in which], np.int64)
        ids = self.single[np.frombuffer(b"".join(pieces[i] for i in which), np.uint8)]
        none = len(self.joined)
        ranks = np.append(self._ranks_of(ids[:-1], ids[1:]), none)[: len(ids)]
        ranks[np.cumsum(lengths) - 1] = none
        while len(which):
            ends = np.cumsum(lengths)
            best, at = np.divmod(np.minimum.reduceat(ranks * len(ids) + np.arange(len(ids)), ends - lengths), len(ids))
            open_ = best < none
            packed = ids.astype("<u4").tobytes() if not open_.all() else b""
            for i, end, length in zip(*(column[~open_].tolist() for column in (which, ends, lengths))):
                found[i] = packed[4 * (end - length) : 4 * end]
            keep, at = np.repeat(open_, lengths), at[open_]
            ids[at] = self._joined[best[open_]]
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            ids, ranks, which, lengths = ids[keep], ranks[keep], which[open_], lengths[open_] - 1
            ends = np.cumsum(lengths)
            last, inner = at == ends - 1, at[at > ends - lengths]
            ranks[at[last]] = none
            ranks[at[~last]] = self._ranks_of(ids[at[~last]], ids[at[~last] + 1])
            ranks[inner - 1] = self._ranks_of(ids[inner - 1], ids[inner])
        return found

    def merge_long(self, piece: bytes) -> bytes:
        """The same for one piece with a queue of pairs, so the time does not grow with the square of the length."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        queue = [(self.ranks[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapify(queue)
        while queue:
            rank, i = heappop(queue)
            j = after[i]
            if ids[i] < 0 or j < 0 or self.ranks.get((ids[i], ids[j])) != rank:
                continue  # one of the two has been joined to another since
            ids[i], ids[j], after[i] = self.joined[rank], -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (ids[left], ids[right]) in self.ranks:
                    heappush(queue, (self.ranks[ids[left], ids[right]], left))
        return array("I", [i for i in ids if i >= 0]).tobytes()


def frequent_words(documents: DataFrame, count: int, text_col: str = "text") -> list[str]:
    """The commonest strings between spaces over all texts, from a mergeable sketch of fixed size."""
    each = documents.select(F.explode(F.split(text_col, " ")).alias("word")).where(F.octet_length("word") <= LONGEST)
    top = each.select(F.expr(f"approx_top_k(word, {count}, {4 * count})").alias("top")).first()["top"]
    return sorted(item["item"] for item in top or [])


def publish_lexicon(spark: SparkSession, tokenizer: Tokenizer, common: list[str]) -> str:
    """Compile the pieces of these words, hand the file to all executors and return its name."""
    pieces = {piece.encode() for word in common for piece in regex.findall(PIECES, " " + word)}
    pieces = sorted(pieces)
    lexicon = build({piece: memoryview(ids).cast("I") for piece, ids in zip(pieces, tokenizer.merge_all(pieces))})
    folder = new_run_dir(spark, "lexicon")
    name = f"lexicon-{os.path.basename(folder)}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(lexicon))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def encoder(tokenizer: Tokenizer, lexicon: Lexicon) -> Callable[[list[str | None]], list[bytes]]:
    """A function from texts to the ids of each, as little-endian 32-bit numbers.

    The words that are new in these texts are merged together; the first
    REMEMBERED short ones are kept for later calls.
    """
    known = {token: array("I", [i]).tobytes() for token, i in tokenizer.added.items()}
    cut = re.compile("(" + "|".join(map(re.escape, sorted(known, key=len, reverse=True))) + ")").split if known else None
    split_words, split_any = re.compile(WORD_START).split, regex.compile(PIECES).findall
    split_ascii = re.compile(ASCII_PIECES, re.ASCII).findall

    def words_of(text: str | None) -> list[str]:
        words = []
        for i, part in enumerate(cut(text or "") if cut else [text or ""]):
            first, *others = [part] if i % 2 else split_words(part)
            words.append(first)
            words += [" " + word for word in others]
        return words

    def ids_of(words: set[str]) -> dict[str, bytes]:
        pieces = {word: (split_ascii if word.isascii() else split_any)(word) for word in words}
        ids = {piece: lexicon.get(piece.encode()) for piece in set().union(*pieces.values())}
        rare = [piece for piece, found in ids.items() if found is None]
        ids.update(zip(rare, tokenizer.merge_all([piece.encode() for piece in rare])))
        return {word: b"".join(map(ids.__getitem__, own)) for word, own in pieces.items()}

    def encode(texts: list[str | None]) -> list[bytes]:
        words = list(map(words_of, texts))
        new = set().union(*words) - known.keys()
        known.update(ids_of(new))
        encoded = [b"".join(map(known.__getitem__, own)) for own in words]
        full = len(known) > REMEMBERED
        for word in new:
            if full or len(word) > LONGEST:
                del known[word]
        return encoded

    return encode


def encode(
    documents: DataFrame, tokenizer_path: str, frequent: int = FREQUENT, with_text: bool = False,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Token ids of every text (``doc_id``, ``ids``: little-endian 32-bit numbers in one binary value).

    With ``with_text``, ``decoded`` is the text that these ids stand for.
    """
    tokenizer = Tokenizer(tokenizer_path)
    name = publish_lexicon(documents.sparkSession, tokenizer, frequent_words(documents, frequent, text_col))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = encoder(tokenizer, Lexicon(SparkFiles.get(name)))
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):  # small batches out, as ids take more room than texts
                numbers, texts = (column.slice(at, TEXTS_AT_ONCE) for column in batch.columns)
                columns = {"doc_id": numbers, "ids": pa.array(to_ids(texts.to_pylist()), pa.binary())}
                if with_text:
                    columns["decoded"] = pa.array([to_text(tokenizer, ids.as_py()) for ids in columns["ids"]], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary" + ", decoded string" * with_text
    return rows.mapInArrow(encode_batches, schema)


def to_text(tokenizer: Tokenizer, ids: bytes) -> str:
    """The text that packed ids stand for; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(tokenizer.token_bytes.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text that the ``ids`` stand for."""
    tokenizer = Tokenizer(tokenizer_path)

    @F.pandas_udf("string")
    def text(packed: pd.Series) -> pd.Series:
        return pd.Series([to_text(tokenizer, ids) for ids in packed], dtype=object)

    return encoded.withColumn("decoded", text("ids"))
