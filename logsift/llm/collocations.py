"""Phrases of two to four words that occur together more often than their parts suggest.

Counts are kept in stripes: every prefix (up to three words, or none) has a
counter of the words that follow it.  Tasks count in stripes of their own, and
the stripes of one prefix are merged counter by counter, each counter under a
key of its own, so that a very common prefix is spread over tasks.  The merged
stripes give all that scores need: how often a phrase occurs, how often its
parts do, and how often its commonest extension does.

A phrase is frequent only if its words and word pairs are.  A first pass over
the texts therefore counts hashes of words and pairs, and marks the frequent
ones in a bitmap of bounded size.  A second pass does the same for longer phrases
of marked parts, and the third counts the marked phrases by their words.  A hash
that two phrases share, or a full bitmap, lets more phrases into the count, but
never loses one.

ASCII letters count as lower-case.  Phrases do not cross ``.,;:!?`` or line
breaks; words are parted by spaces and tabs.  Languages are counted apart; NULL
counts as ``und``.  NULL texts count as empty, and repeated rows count each time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.config import saved

LONGEST = 4
BYTES_AT_ONCE = 1 << 21
BITS_EACH = 16
MOST_BITS = 1 << 30
BITMAP_BITS = 32768
SHORT_WORD = 32
MIX = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of some texts: where they lie in ``data``, their piece and text, and their hashes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    texts: np.ndarray
    hashes: np.ndarray


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(MIX)
    return values ^ (values >> np.uint64(29))


def find_words(texts: pa.Array, seeds: np.ndarray) -> Words:
    """All words of the texts in order; ``seeds`` is added to the hashes of each text's words."""
    lower, kind = np.arange(256, dtype=np.uint8), np.zeros(256, np.uint8)
    lower[65:91] += 32
    kind[[9, 32]] = 1
    kind[[10, 11, 12, 13, *b".,;:!?"]] = 2
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = lower[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]]
    bounds = bounds - bounds[0]
    kinds = kind[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    word = np.concatenate([[False], kinds == 0, [False]])
    starts = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-1]))
    ends = np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:])) + 1
    own = np.searchsorted(bounds, starts, "right") - 1
    pieces = np.searchsorted(np.flatnonzero(kinds == 2), starts) + own
    lengths = ends - starts
    hashes = seeds[own] + lengths.astype(np.uint64)
    at = np.flatnonzero(lengths <= SHORT_WORD)
    for i in range(SHORT_WORD):
        at = at[lengths[at] > i]
        hashes[at] = (hashes[at] ^ data[starts[at] + i]) * np.uint64(MIX)
        hashes[at] ^= hashes[at] >> np.uint64(31)
    at = np.flatnonzero(lengths > SHORT_WORD)
    hashes[at] += np.array([xxhash.xxh64_intdigest(data[starts[i] : ends[i]].tobytes()) for i in at], np.uint64)
    return Words(data, starts, ends, pieces, own, _mixed(hashes))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Languages and texts, some megabytes at a time."""
    for batch in batches:
        langs, texts = batch.columns
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset + 1 : texts.offset + len(texts) + 1].astype(np.int64)
        at = 0
        while at < len(texts):
            before = ends[at - 1] if at else ends[0] - len(texts[0].as_buffer())
            n = max(1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")) - at)
            yield langs.slice(at, n), texts.slice(at, n)
            at += n


def _language_seeds(langs: pa.Array) -> np.ndarray:
    coded = langs.dictionary_encode()
    seeds = np.array([xxhash.xxh64_intdigest(lang.encode()) for lang in coded.dictionary.to_pylist()], np.uint64)
    return seeds[coded.indices.to_numpy()]


def _joined(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    return _mixed(hashes * np.uint64(3) + following)


def _is_marked(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    places = hashes & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 > 0


def marked_phrases(words: Words, bitmap: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Phrases of marked words and pairs: for each length, where they start and their hashes."""
    pair = np.append(words.pieces[1:] == words.pieces[:-1], False)
    pair[pair] = _is_marked(_joined(words.hashes[:-1], words.hashes[1:])[pair[:-1]], bitmap)
    at = np.flatnonzero(_is_marked(words.hashes, bitmap))
    hashes = words.hashes[at]
    yield 1, at, hashes
    for length in range(2, LONGEST + 1):  # a marked pair adds a word to a phrase
        longer = pair[at + length - 2]
        at = at[longer]
        hashes = _joined(hashes[longer], words.hashes[at + length - 1])
        yield length, at, hashes


def _frequent(texts: DataFrame, least: int, marked=None) -> DataFrame:
    """Hashes of all frequent words and pairs, or of the longer phrases that are made of ``marked`` ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, block in _blocks(batches):
            words = find_words(block, _language_seeds(langs))
            if marked is None:
                pairs = np.flatnonzero(words.pieces[1:] == words.pieces[:-1])
                hashes = [words.hashes, _joined(words.hashes[pairs], words.hashes[pairs + 1])]
            else:
                hashes = [own for length, _, own in marked_phrases(words, marked.value) if length > 2]
            found, n = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.RecordBatch.from_pydict({"hash": found.view(np.int64), "n": n})

    counts = texts.mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    return saved(counts.where(F.col("n") >= least).select("hash"))


def _bitmap(hashes: DataFrame) -> np.ndarray:
    bits = BITMAP_BITS
    while bits < min(BITS_EACH * hashes.count(), MOST_BITS):
        bits *= 2
    place = F.col("hash").bitwiseAND(F.lit(bits - 1)) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")
    )
    bitmap = np.zeros((bits // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in parts.toLocalIterator():
        bitmap[row["part"] - 1] = np.frombuffer(row["bitmap"], np.uint8)
    return bitmap.ravel()


def frequent_phrases(texts: DataFrame, least: int) -> np.ndarray:
    """A bitmap, as bytes, of the hashes of all phrases that occur ``least`` times in a language."""
    short = _frequent(texts, least)
    longer = _frequent(texts, least, texts.sparkSession.sparkContext.broadcast(_bitmap(short)))
    return _bitmap(short.unionByName(longer))


def merged_stripes(texts: DataFrame, least: int) -> DataFrame:
    """How often each word follows each prefix: ``lang, prefix, next, n``, if ``least`` times or more.

    The words themselves follow the empty prefix; the number of all words stands under an empty word.
    """
    marked = texts.sparkSession.sparkContext.broadcast(frequent_phrases(texts, least))

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, block in _blocks(batches):
            words = find_words(block, _language_seeds(langs))
            text, langs = words.data.tobytes(), langs.to_pylist()
            totals = Counter()
            for lang, n in zip(langs, np.bincount(words.texts, minlength=len(langs)).tolist()):
                totals[lang] += n
            own, counts = list(totals), list(totals.values())
            prefixes, following = [""] * len(own), [""] * len(own)
            for length, at, hashes in marked_phrases(words, marked.value):
                known = _is_marked(hashes, marked.value)
                _, first, n = np.unique(hashes[known], return_index=True, return_counts=True)
                for i, times in zip(at[known][first].tolist(), n.tolist()):
                    phrase = [text[a:b].decode() for a, b in zip(words.starts[i : i + length], words.ends[i : i + length])]
                    own.append(langs[words.texts[i]])
                    prefixes.append(" ".join(phrase[:-1]))
                    following.append(phrase[-1])
                    counts.append(times)
            yield pa.RecordBatch.from_pydict({"lang": pa.array(own, pa.string()), "prefix": pa.array(prefixes, pa.string()),
                                              "next": pa.array(following, pa.string()), "n": pa.array(counts, pa.int64())})

    each = texts.mapInArrow(stripes, "lang string, prefix string, next string, n bigint")
    merged = each.groupBy("lang", "prefix", "next").agg(F.sum("n").alias("n"))
    return merged.where((F.col("n") >= least) | (F.col("next") == ""))


def collocations(
    documents: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts
    do, ``n`` the number of words of the language.  The score is 2,000,000 x
    a / (l + r), rounded down, for the cut that makes it lowest (ties: the first
    one).  Phrases are left out if a longer one has ``covered`` percent of their
    occurrences or more.  Ties of scores go to the larger ``a``, then to the
    smaller phrase in byte order.
    """
    texts = documents.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    stripes = saved(merged_stripes(texts, least))
    words = stripes.where("next = ''").select("lang", F.col("n").alias("words"))
    known = stripes.where("next <> ''").select("lang", F.ltrim(F.concat_ws(" ", "prefix", "next")).alias("phrase"), "n", "prefix")
    phrases = known.where("prefix <> ''").select("lang", "phrase", F.col("n").alias("a"))
    tail = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    extensions = known.where("prefix like '% %'").select("lang", F.explode(F.array("prefix", tail)).alias("phrase"), "n")
    extended = extensions.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = phrases.join(extended, ["lang", "phrase"], "left").where(
        F.coalesce(F.lit(100) * F.col("longer").cast("decimal(20,0)") < F.lit(covered) * F.col("a").cast("decimal(20,0)"), F.lit(True))
    )
    cuts = kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(F.split("phrase", " ")) - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # first the best of each share of a language, so that no task sorts all of its phrases
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= top).join(words, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score"
    )
