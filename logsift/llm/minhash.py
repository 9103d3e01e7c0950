"""MinHash fingerprints of documents, and near-duplicates found with them.

A text is the set of its five-word shingles.  Each of ``PERMUTATIONS``
universal hash functions keeps its least value over the set, and two texts
agree in a share of these values that estimates the Jaccard likeness of their
sets.

``near_duplicates`` joins texts on bands of equal values.  Where texts meet
whose signatures do not rule out a link, the link is verified on the shingle
sets themselves.  A sketch of each set bounds from below how many shingles two
texts do not share, so pairs that cannot be alike enough are never verified and
no link is lost.  Each text is first tried with one other.  Texts that are
still in different groups then meet again and are tried with more, until no
pair is left that could join two groups.

A text with fewer words than a shingle is one shingle.  Texts without words,
NULL included, have the same fingerprint and are alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.config import saved
from logsift.llm.buckets import shared_cells
from logsift.llm.components import connected_components
from logsift.llm.passages import rolling_hasher
from logsift.llm.words import row_key

SHINGLE_WORDS = 5
PERMUTATIONS = 64
BAND_ROWS = 4
LIKENESS = 0.8
AT_ONCE = 4096
PAIRS_AT_ONCE = 1 << 16
#: How far a signature may fall short of the likeness before a link is not verified.
SLACK = 0.25
#: The size of a set, and for each of 1,024 bins whether it holds an odd number of the set's shingles.
SKETCH = np.dtype([("size", "<u4"), ("odd", "<u8", 16)])
#: Each round tries a text with so many times more others than the last one.
WIDER = 64
FILTER_BITS = 1 << 23
#: An odd factor that carries every bit of a number into its upper ones.
MIXER = np.uint64(0x9E3779B97F4A7C15)


def shingler(shingle_words: int = SHINGLE_WORDS) -> Callable[[str], Iterator[np.ndarray]]:
    """A function from a text to the hashes of its shingles, in parts."""
    hashers = [rolling_hasher(n, AT_ONCE) for n in range(1, shingle_words + 1)]

    def shingles(text: str) -> Iterator[np.ndarray]:
        words = text.encode().split()
        if words:
            values = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
            yield from hashers[min(len(words), shingle_words) - 1](values)

    return shingles


def set_signer() -> Callable[[Iterable[np.ndarray]], np.ndarray]:
    """A function from the hashes of shingles to their signature: one 16-bit number per permutation.

    The hash functions are (a x + b) mod 2^64 with a odd.  The least value of a
    long text starts with zeros, so all its bits are mixed before 16 are kept.
    """
    random = np.random.Generator(np.random.PCG64(11))
    a, b = random.integers(0, 2**64, (2, PERMUTATIONS, 1), np.uint64)
    a |= np.uint64(1)

    def sign(shingles: Iterable[np.ndarray]) -> np.ndarray:
        least = np.full(PERMUTATIONS, 2**64 - 1, np.uint64)
        for part in shingles:
            np.minimum(least, (part * a + b).min(axis=1), out=least)
        mixed = (least ^ (least >> np.uint64(32))) * MIXER
        return ((mixed ^ (mixed >> np.uint64(29))) * MIXER >> np.uint64(48)).astype(">u2")

    return sign


def signer(shingle_words: int = SHINGLE_WORDS) -> Callable[[str], np.ndarray]:
    """A function from a text to its signature."""
    sign, shingles = set_signer(), shingler(shingle_words)
    return lambda text: sign(shingles(text))


def distinct_shingles(parts: Iterable[np.ndarray]) -> np.ndarray:
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The ``SKETCH`` of a set of shingles."""
    bins = SKETCH["odd"].itemsize * 8
    odd = np.bincount((shingles * MIXER >> np.uint64(40)).astype(np.int64) % bins, minlength=bins) & 1
    return np.array((len(shingles), np.packbits(odd.astype(np.uint8)).view("<u8")), SKETCH)


def may_be_alike(some: np.ndarray, one: np.ndarray, likeness: float) -> np.ndarray:
    """Which of some sketches belong to sets that can be that alike to the set of another sketch.

    A bin is odd in one set only if the two differ in it, so such bins are no
    more than the shingles that only one of the sets has.  Sets of m and n
    shingles with Jaccard likeness J have (m + n)(1 - J) / (1 + J) of these.
    """
    apart = np.bitwise_count(some["odd"] ^ one["odd"]).sum(axis=-1, dtype=np.int64)
    apart = np.maximum(apart, np.abs(some["size"].astype(np.int64) - int(one["size"])))
    return apart <= (some["size"].astype(np.int64) + int(one["size"])) * (1 - likeness) / (1 + likeness) + 1e-6


def open_pairs(
    cell: list[dict], agreement: float, tries: int, likeness: float = 0.0
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs in different groups whose signatures agree that far, at most ``tries`` from each text.

    With a ``likeness``, pairs whose sketches rule it out are left out.  Texts of smaller groups are tried with those of larger ones.  ``last`` tells
    the pair with which a text has used up its tries, so it may have more.
    The pairs of one text at a time are returned, as columns a, b and last.
    """
    roots, marks = (np.array([member[name] for member in cell], np.int64) for name in ("root", "mark"))
    _, group, sizes = np.unique(roots, return_inverse=True, return_counts=True)
    order = np.lexsort((marks, group, sizes[group]))
    group, marks = group[order], marks[order]
    signatures = np.stack([np.frombuffer(cell[i]["signature"], ">u2") for i in order])
    sketches = np.stack([np.frombuffer(cell[i]["sketch"], SKETCH)[0] for i in order]) if likeness else None
    starts = np.maximum.accumulate(np.where(np.diff(group, prepend=-1) != 0, np.arange(len(cell)), 0))
    tried = np.zeros(len(cell), np.int64)
    left = np.arange(len(cell))
    for hub in range(len(cell) - 1, 0, -1):
        left = left[left < starts[hub]]
        if not len(left):
            return
        near = left[(signatures[left] == signatures[hub]).mean(axis=1) >= agreement]
        if likeness:
            near = near[may_be_alike(sketches[near], sketches[hub], likeness)]
        tried[near] += 1
        yield np.minimum(marks[near], marks[hub]), np.maximum(marks[near], marks[hub]), tried[near] == tries
        left = left[tried[left] < tries]


def mark_filter(marks: DataFrame, bits: int = FILTER_BITS) -> Callable[[np.ndarray], np.ndarray]:
    """A test that all of these marks pass, and few others, from a bit table of fixed size."""
    place = lambda salt: F.pmod(F.xxhash64("mark", F.lit(salt)), F.lit(bits))
    words = (
        marks.select(F.explode(F.array(place(1), place(2), place(3))).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("set"))
        .toPandas()  # at most bits / 64 rows, however many marks there are
    )
    table = np.zeros(bits // 64, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["set"].to_numpy(np.int64)

    def passes(places: np.ndarray) -> np.ndarray:
        return ((table[places >> 6] >> (places & 63)) & 1).all(axis=-1)

    return passes


def shared_bands(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bands that different texts share (``table``, ``key``, ``member``), and what is known of these members.

    Both are saved, so that only texts that have company take part in the rounds that follow.
    """
    width = 2 * BAND_ROWS
    bands = F.array(*[
        F.struct(F.lit(i).alias("table"), F.xxhash64(F.substring("signature", 1 + i * width, width)).alias("key"))
        for i in range(PERMUTATIONS // BAND_ROWS)
    ])
    entries = signed.select(F.inline(bands), F.col("mark").alias("member"))
    shared = entries.groupBy("table", "key").agg(F.min("member").alias("least"), F.max("member").alias("most")).where("least < most")
    entries = saved(entries.join(shared.select("table", "key"), ["table", "key"]).distinct())
    known = signed.withColumnRenamed("mark", "member").join(entries.select("member").distinct(), "member", "left_semi")
    return entries, saved(known.groupBy("member").agg(F.min("signature").alias("signature"), F.min("sketch").alias("sketch")))


def pairs_to_try(entries: DataFrame, known: DataFrame, roots: DataFrame | None, likeness: float, tries: int) -> DataFrame:
    """Pairs (``a``, ``b``, ``last``) of texts that share a band and could join two groups."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_of = lambda parts: pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*parts)], ["a", "b", "last"])
        held, total = [], 0
        for batch in batches:
            for cell in batch.column("cell"):
                for part in open_pairs(cell.as_py(), likeness - SLACK, tries, likeness):
                    held.append(part)
                    total += len(part[0])
                    if total >= PAIRS_AT_ONCE:
                        yield batch_of(held)
                        held, total = [], 0
        if held:
            yield batch_of(held)

    if roots is None:
        known = known.withColumn("root", F.col("member"))
    else:
        known = known.join(roots.withColumnRenamed("vertex", "member"), "member", "left").withColumn("root", F.coalesce("root", "member"))
    members = entries.join(known, "member").select(
        "table", "key", F.struct(F.col("member").alias("mark"), "signature", "sketch", "root").alias("member")
    )
    if roots is not None:
        rooted = entries.join(known.select("member", "root"), "member")
        mixed = rooted.groupBy("table", "key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
        members = members.join(mixed.select("table", "key"), ["table", "key"])
    found = shared_cells(members).mapInArrow(pairs, "a bigint, b bigint, last boolean")
    return saved(found.groupBy("a", "b").agg(F.max("last").alias("last")))


def verified_links(rows: DataFrame, candidates: DataFrame, likeness: float) -> DataFrame:
    """Those of the candidates (``a``, ``b``) whose shingle sets are that alike."""
    passes = mark_filter(candidates.select(F.explode(F.array("a", "b")).alias("mark")))

    @F.pandas_udf("array<bigint>")
    def shingle_set(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        shingles = shingler()
        for texts, places in batches:
            wanted = passes(np.stack(places)) if len(places) else []
            yield pd.Series([
                distinct_shingles(shingles(text)).view(np.int64) if use else None
                for text, use in zip(texts, wanted)
            ], dtype=object)

    places = F.array(*[F.pmod(F.xxhash64("mark", F.lit(salt)), F.lit(FILTER_BITS)) for salt in (1, 2, 3)])
    sets = rows.select("mark", shingle_set("text", places).alias("shingles")).where("shingles is not null")
    sets = sets.groupBy("mark").agg(F.min("shingles").alias("shingles"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    total = F.size("of_a") + F.size("of_b") - common
    return saved(
        candidates.join(sets.select(F.col("mark").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("mark").alias("b"), F.col("shingles").alias("of_b")), "b")
        .where(F.when(total == 0, 1.0).otherwise(common / total) >= likeness).select("a", "b")
    )


def near_duplicates(documents: DataFrame, likeness: float = LIKENESS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are at least ``likeness`` alike, directly or through others.

    Columns: id (NULL as the largest number), mark (hash of the text) and
    group_id (the group's smallest id).
    """

    @F.pandas_udf("signature binary, sketch binary")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        sign, shingles = set_signer(), shingler()
        for texts in batches:
            sets = (distinct_shingles(shingles(text)) for text in texts)
            yield pd.DataFrame(
                [(sign(own[at : at + AT_ONCE] for at in range(0, len(own), AT_ONCE)).tobytes(), sketch(own).tobytes()) for own in sets],
                columns=["signature", "sketch"], dtype=object,
            )

    rows = documents.select(row_key(id_col, text_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select("key.*", "text")
    signed = saved(rows.select("id", "mark", prints("text").alias("prints")).select("id", "mark", "prints.*"))
    entries, known = shared_bands(signed)

    tried = pairs_to_try(entries, known, None, likeness, 1)
    links = verified_links(rows, tried, likeness)
    roots = connected_components(links)
    tries, more = 1, True
    while more:
        tries *= WIDER
        candidates = pairs_to_try(entries, known, roots, likeness, tries)
        more = candidates.agg(F.max("last")).first()[0]
        untried = saved(candidates.join(tried, ["a", "b"], "left_anti"))
        if not untried.isEmpty():
            found = verified_links(rows, untried, likeness)
            if not found.isEmpty():
                links = links.union(found)
                roots = connected_components(links)
            tried = tried.union(untried)

    texts = signed.groupBy("mark").agg(F.min("id").alias("smallest"))
    grouped = texts.join(roots, texts["mark"] == roots["vertex"], "left").select("mark", "smallest", F.coalesce("root", "mark").alias("root"))
    ids = grouped.groupBy("root").agg(F.min("smallest").alias("group_id"))
    return signed.select("id", "mark").distinct().join(grouped.join(ids, "root").select("mark", "group_id"), "mark")


EDITED = (
    "id bigint, n_chars bigint, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
    "near_edited double, near_next double"
)


def compare_edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For documents in order, fingerprints of each and of its edited text; visitors only serve as next ones."""
    sign = signer()
    names = [field.split()[0] for field in EDITED.split(", ")]
    held = None
    for batch in batches:
        rows = []
        for visitor, number, text in zip(*(batch.column(name).to_pylist() for name in ("visitor", "id", "text"))):
            signature = sign(text)
            if held is not None:
                last_number, last_text, last = held
                cut = len(last_text) // 4
                edited = last_text[: len(last_text) - cut] + text[:cut]
                changed = sign(edited)
                rows.append((
                    last_number, len(last_text), hashlib.sha256(edited.encode()).digest(),
                    last.tobytes(), changed.tobytes(), float((last == changed).mean()), float((last == signature).mean()),
                ))
            held = None if visitor else (number, text, signature)
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], pa.schema([
            (n, pa.int64() if n in ("id", "n_chars") else pa.float64() if n.startswith("near") else pa.binary()) for n in names
        ]))


def edited_fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and a version whose last quarter comes from the next one.

    This shows how the fingerprint reacts to an edit of known size.  The next
    document is that with the next larger id, for the last one the first.
    Documents are dealt out by ranges of ids; the first one of each range also
    visits the range before it, so only one id per range reaches the driver.
    A NULL id comes last; rows with equal ids follow each other by text.  The
    results are saved, so the sorted texts take no disk once they are compared.
    """
    rows = documents.select(
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(2**63 - 1)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.agg(
        F.min("id").alias("least"), F.percentile_approx("id", [k / parts for k in range(1, parts)] or [0.5], 100 * parts).alias("steps")
    ).first()
    firsts = np.array(sorted({found["least"] or 0, *(found["steps"] or [])}))  # each is the id of a document

    @F.pandas_udf("array<struct<range:int,visitor:boolean>>")
    def places(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(firsts, ids, "right") - 1
        return pd.Series([
            [{"range": int(k), "visitor": False}] + [{"range": int(k - 1) % len(firsts), "visitor": True}] * first
            for k, first in zip(own, (firsts[own] == ids).astype(int))
        ], dtype=object)

    compared = saved(
        rows.select("id", "text", F.inline(places("id")))
        .repartitionById(parts, F.col("range"))
        .sortWithinPartitions("range", "visitor", "id", "text")
        .select("visitor", "id", "text")
        .mapInArrow(compare_edited, EDITED)
    )
    digits = [F.lower(F.hex(name)).alias(name) for name in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    return compared.select(F.nullif("id", F.lit(2**63 - 1)).alias("doc_id"), "n_chars", *digits, "near_edited", "near_next")
