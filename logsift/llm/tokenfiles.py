"""Token ids in binary files for training, in document order.

``write_tokens`` encodes documents with a byte-level BPE tokenizer file, ends
each with an id of its own and writes the ids in ascending order of document
ids.  A file holds whole documents, about ``IDS_PER_FILE`` ids in packed
blocks (see ``packing``), and can be mapped into memory: ``TokenFile`` decodes
only the blocks that a window of ids touches.  ``read_tokens`` reads a folder
back as rows, and ``with_starts`` says where each document starts in the whole
sequence.

File layout, numbers in the header big-endian, all others little-endian::

    TOKENS01, part, number, documents, ids    8 bytes each; (part, number) orders the files of a folder
    document ids, then their starts           8 bytes each; starts count ids from the start of the file
    block starts, then the end                8 bytes each; bytes from the end of this table
    blocks
    a line feed

Document ids are whole numbers; a NULL id comes first and is kept.  NULL texts
count as empty, so that only the end id is written.  Rows that share an id stay
apart, next to each other.  An empty table gives a folder without documents.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.config import ensure_checkpoint_dir
from logsift.llm import packing
from logsift.llm.bpe import ASCII_PIECES, PIECES, WORD_START, byte_letters
from logsift.operators.sequence import running_offsets

HEADER = ">8s4Q"
HEADER_BYTES = struct.calcsize(HEADER)
MAGIC = b"TOKENS01"
IDS_PER_FILE = 1 << 22
NULL_ID = -(2**63)
TEXTS_AT_ONCE = 100
REMEMBERED = 1 << 17
LONGEST = 48


@lru_cache(maxsize=1)
def encoder(tokenizer_path: str) -> Callable[[list[str | None]], list[bytes]]:
    """A function from texts to the ids of each (32-bit numbers), the same as the tokenizers library gives.

    A space between two other characters always starts a new piece of a
    byte-level BPE, so the library's model is asked once for each new word.
    The first REMEMBERED short words are kept for later calls, and the function
    itself for later tasks of the same process.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    tokenize = tokenizer.model.tokenize
    letters = {byte: letter for letter, byte in byte_letters().items()}
    split_words, split_any = re.compile(WORD_START).split, regex.compile(PIECES).findall
    split_ascii = re.compile(ASCII_PIECES, re.ASCII).findall
    known: dict[str, bytes] = {}

    def words_of(text: str) -> list[str]:
        first, *others = split_words(text)
        return [first, *[" " + word for word in others]]

    def piece_ids(piece: str) -> bytes:
        return array("I", [token.id for token in tokenize(piece.encode().decode("latin-1").translate(letters))]).tobytes()

    def encode(texts: list[str | None]) -> list[bytes]:
        special = {i for i, text in enumerate(texts) if text and any(token in text for token in added)}
        words = [[] if i in special else words_of(text or "") for i, text in enumerate(texts)]
        new = set().union(*words).difference(known)
        pieces = {word: (split_ascii if word.isascii() else split_any)(word) for word in new}
        ids = {piece: piece_ids(piece) for piece in set().union(*pieces.values())}
        known.update((word, b"".join(map(ids.__getitem__, own))) for word, own in pieces.items())
        encoded = [b"".join(map(known.__getitem__, own)) for own in words]
        for i in special:
            encoded[i] = array("I", tokenizer.encode(texts[i], add_special_tokens=False).ids).tobytes()
        full = len(known) > REMEMBERED
        for word in new:
            if full or len(word) > LONGEST:
                del known[word]
        return encoded

    return encode


def file_bytes(part: int, number: int, documents: list[int], ids: list[bytes]) -> bytes:
    """One file, without its last line feed."""
    ends = np.cumsum([len(own) // 4 for own in ids])
    starts = np.append(0, ends[:-1]).astype("<i8")
    blocks, packed = packing.pack(np.frombuffer(b"".join(ids), np.uint32))
    header = struct.pack(HEADER, MAGIC, part, number, len(documents), int(ends[-1]))
    return b"".join((header, np.array(documents, "<i8").tobytes(), starts.tobytes(), blocks.astype("<i8").tobytes(), packed))


class TokenFile:
    """A token file in memory, or mapped into it (``numpy.memmap``)."""

    def __init__(self, data):
        data = np.frombuffer(data, np.uint8)
        magic, self.part, self.number, n_documents, self.n_ids = struct.unpack(HEADER, data[:HEADER_BYTES].tobytes())
        if magic != MAGIC:
            raise ValueError("not a token file")
        n_blocks = -(-self.n_ids // packing.BLOCK)
        tables = data[HEADER_BYTES : HEADER_BYTES + 8 * (2 * n_documents + n_blocks + 1)].view("<i8")
        self.documents, self.starts, self._blocks = np.split(tables, [n_documents, 2 * n_documents])
        self._packed = data[HEADER_BYTES + tables.nbytes :]

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``, counted from the start of the file."""
        end = min(end, self.n_ids)
        first, last = start // packing.BLOCK, -(-end // packing.BLOCK)
        return packing.unpack(self._packed, self._blocks[first:last])[start - first * packing.BLOCK : end - first * packing.BLOCK]


def write_tokens(
    documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0, ids_per_file: int = IDS_PER_FILE,
    id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Encode all documents and write their ids to ``folder``, which must not exist yet."""

    def encode_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, end = encoder(tokenizer_path), array("I", [end_id]).tobytes()
        part, number = TaskContext.get().partitionId(), 0
        numbers: list[int] = []
        ids: list[bytes] = []
        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                own, texts = (batch.column(name).slice(at, TEXTS_AT_ONCE).to_pylist() for name in ("id", "text"))
                for document, packed in zip(own, to_ids(texts)):
                    numbers.append(document)
                    ids.append(packed + end)
                    size += len(packed) // 4 + 1
                    if size >= ids_per_file:
                        yield pa.RecordBatch.from_pydict({"file": [file_bytes(part, number, numbers, ids)]})
                        numbers, ids, size, number = [], [], 0, number + 1
        if ids:
            yield pa.RecordBatch.from_pydict({"file": [file_bytes(part, number, numbers, ids)]})

    rows = documents.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NULL_ID)).alias("id"), F.col(text_col).alias("text"))
    order = ["id", F.xxhash64("text")]  # rows with one id are still dealt to many tasks
    files = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode_part, "file binary")
    # the text writer writes the bytes of a value as they are and ends it with a line feed
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).option("compression", "none").text(folder)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).where("length > 0").select("content")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token folder: ``doc_id, part, number, start, ids``.

    ``start`` counts ids from the start of the file (part, number); ``ids`` are
    little-endian 32-bit numbers in one binary value, the end id included.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (value for batch in batches for value in batch.column(0)):
            file = TokenFile(content.as_buffer())
            bounds = np.append(file.starts, file.n_ids)
            for at in range(0, len(file.documents), TEXTS_AT_ONCE):
                own = bounds[at : at + TEXTS_AT_ONCE + 1]
                ids = file.ids(int(own[0]), int(own[-1])).astype("<u4")
                n = len(own) - 1
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(file.documents[at : at + n], mask=file.documents[at : at + n] == NULL_ID),
                    "part": np.full(n, file.part), "number": np.full(n, file.number), "start": own[:-1],
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(own - own[0], own[1:] - own[0])], pa.binary()),
                })

    return _files(spark, folder).mapInArrow(decode, "doc_id bigint, part bigint, number bigint, start bigint, ids binary")


def with_starts(rows: DataFrame, folder: str) -> DataFrame:
    """Turn ``start``, counted within a file, into the number of ids of all documents before."""
    field = lambda i: F.conv(F.hex(F.substring("content", 9 + 8 * i, 8)), 16, 10).cast("bigint")
    ensure_checkpoint_dir(rows.sparkSession)
    files = _files(rows.sparkSession, folder).select(field(0).alias("part"), field(1).alias("number"), field(3).alias("n"))
    files = files.checkpoint()  # a few numbers for each file, so that files are read once for them
    parts = files.groupBy(F.lit(0).alias("all"), "part").agg(F.sum("n").alias("n"))
    parts = running_offsets(parts, ["all"], "part", F.col("n"), "before_part").select("part", "before_part")
    files = running_offsets(files, ["part"], "number", F.col("n"), "before_file").join(parts, "part")
    starts = files.select("part", "number", (F.col("before_part") + F.col("before_file")).alias("before"))
    return rows.join(starts, ["part", "number"]).withColumn("start", F.col("start") + F.col("before")).drop("part", "number", "before")
