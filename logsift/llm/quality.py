"""Quality rules: a table of thresholds compiled into one projection.

Each rule names a measure of the text and the range it may lie in.
``judge`` computes the measures with built-in functions only and turns the
table into one Boolean column per rule, so documents are judged where they are
read, without a shuffle.

A NULL text has no words, and all its counts are 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.words import words


class Rule(NamedTuple):
    """A document passes if ``low <= measure <= high``; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("mean_word_length", 2.0, 14.0),
    Rule("symbol_ratio", None, 0.05),
    Rule("mark_ratio", None, 0.25),
    Rule("stop_word_ratio", 0.01, None),
    Rule("duplicate_line_ratio", None, 0.4),
)

#: Very common short words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from have in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "au avec dans du elle en est et la le les ou par pas pour que qui sur un une "
    "con del el las los no por se su una y"
).split()

#: The forms counted: a capital may begin a sentence.
STOP_FORMS = [*STOP_WORDS, *(word.capitalize() for word in STOP_WORDS)]

SYMBOLS = "#*$%&|<>"
MARKS = "!?~^=_{}[]\\"
WINDOW = 5


def _occurrences(text: Column, characters: str) -> Column:
    """How often any of these ASCII characters occurs."""
    left = text
    for character in characters:
        left = F.replace(left, F.lit(character), F.lit(""))
    return (F.octet_length(text) - F.octet_length(left)).cast("bigint")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body, or a filter on it, uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def _repeated_starts(windows: Column) -> Column:
    """Ascending positions of the hashes that occur more than once."""
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    repeated = lambda p: F.filter(
        p, lambda e, j: same(F.get(p, j + 1), e) | F.when(j > 0, same(F.get(p, j - 1), e)).otherwise(False)
    )
    return _let(pairs, lambda p: F.sort_array(F.transform(repeated(p), lambda e: e["i"])))


def _repeat_words(words: Column) -> Column:
    """Words inside windows that occur twice or more."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = lambda hs: F.transform(
        F.slice(hs, 1, F.greatest(F.size(hs) - (WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get(hs, i + k) for k in range(1, WINDOW)]),
    )
    covered = lambda starts: F.aggregate(
        F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)))),
        F.lit(0), lambda total, width: total + width,
    )
    # most texts repeat no window, and only the others are sorted
    count = lambda ws: F.when(F.size(F.array_distinct(ws)) < F.size(ws), _let(_repeated_starts(ws), covered)).otherwise(0)
    return _let(hashes, lambda hs: _let(windows(hs), count))


def text_measures(text: Column) -> Column:
    """The counts behind the rules, as a struct.

    n_words, word_chars (characters in words), n_symbols, n_marks (other
    punctuation that prose has little of), n_stop_words, n_lines and
    n_dup_lines (lines with a word; those equal to an earlier one),
    n_repeat_words (words inside five-word windows that occur twice or more in
    the text, the first occurrence included).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = lambda ws, ls: {
        "n_words": F.size(ws),
        "word_chars": F.char_length(F.array_join(ws, "")),
        "n_symbols": _occurrences(text, SYMBOLS),
        "n_marks": _occurrences(text, MARKS),
        "n_stop_words": F.size(F.filter(ws, lambda w: w.isin(STOP_FORMS))),
        "n_lines": F.size(ls),
        "n_dup_lines": F.size(ls) - F.size(F.array_distinct(ls)),
        "n_repeat_words": _repeat_words(ws),
    }
    as_struct = lambda ws, ls: F.struct(*[count.cast("bigint").alias(name) for name, count in counts(ws, ls).items()])
    return _let(words(text), lambda ws: _let(lines, lambda ls: as_struct(ws, ls)))


def verdict(text: Column, rules: tuple[Rule, ...], min_words: int, max_repeat_percent: int) -> Column:
    """Counts, measures and verdict of a text as a struct."""

    def judged(counts: Column) -> Column:
        per = lambda count, of: counts[count] / F.greatest(counts[of], F.lit(1))
        measures = {
            "mean_word_length": per("word_chars", "n_words"),
            "symbol_ratio": per("n_symbols", "word_chars"),
            "mark_ratio": per("n_marks", "word_chars"),
            # one more than counted, so that a short text does not fail for want of a single word
            "stop_word_ratio": (counts["n_stop_words"] + 1) / F.greatest(counts["n_words"], F.lit(1)),
            "duplicate_line_ratio": per("n_dup_lines", "n_lines"),
        }
        outside = lambda value, low, high: (value < (-math.inf if low is None else low)) | (
            value > (math.inf if high is None else high)
        )
        failed = F.array_compact(F.array(*[
            F.when(outside(measures[rule.measure], rule.low, rule.high), F.lit(rule.measure)) for rule in rules
        ]))
        base_failed = (counts["n_words"] < min_words) | (
            counts["n_repeat_words"] * 100 > counts["n_words"] * max_repeat_percent
        )
        shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(
            *[counts[name].alias(name) for name in shown], base_failed.alias("base_failed"),
            (~base_failed & (F.size(failed) == 0)).alias("kept"), failed.alias("failed_rules"),
            *[measure.alias(name) for name, measure in measures.items()],
        )

    return _let(text_measures(text), judged)


def judge(
    documents: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 10, max_repeat_percent: int = 20,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` marks texts that are too short or mostly repeat themselves.
    ``kept`` is true for the others if every rule of the table passes;
    ``failed_rules`` names those that do not.
    """
    judged = verdict(F.col(text_col), rules, min_words, max_repeat_percent)
    return documents.select(F.col(id_col).alias("doc_id"), judged.alias("verdict")).select("doc_id", "verdict.*")


def keep_good(
    documents: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 10, max_repeat_percent: int = 20, text_col: str = "text"
) -> DataFrame:
    """The documents that pass, with all their columns."""
    return documents.where(verdict(F.col(text_col), rules, min_words, max_repeat_percent)["kept"])
