"""Phrase scores, compared with counts of every phrase in plain Python.  The texts are made up."""

import random
import re
from collections import Counter, defaultdict

from logsift.llm import collocations

SCHEMA = "doc_id long, lang string, text string, phrase string, n long, score long"
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_scores(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    result = []
    for lang, found in counts.items():
        phrases = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        scored = []
        for phrase, a in phrases.items():
            inside = lambda longer: any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
            if any(len(q) > len(phrase) and 100 * b >= 80 * a and inside(q) for q, b in phrases.items()):
                continue
            score, k = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


def test_scores_equal_plain_counts(spark):
    draw = random.Random(5)
    words = ["The", "cat", "sat", "on", "a", "mat", "ÉTÉ", "été", "new", "york", "w" * 40, "w" * 41]
    rows = []
    for i in range(150):
        parts = [draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ". ", "\n", " , "]) for _ in range(draw.randrange(60))]
        rows.append((draw.choice(["en", "en", "fr", None, ""]), "".join(parts) + "New York City Hall"))
    rows += [("en", None), ("en", ""), ("en", " .\n "), ("de", "only once"), *rows[:20]]
    table = spark.createDataFrame([(i, lang, text, "x", 1, 2) for i, (lang, text) in enumerate(rows)], SCHEMA)
    for least, top in ((5, 40), (12, 2000)):
        got = collocations.collocations(table, least=least, top=top)
        assert sorted(map(tuple, got.collect())) == plain_scores(rows, least, top)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
