"""The corpus operators on small tables, compared with plain-Python versions.

All texts, chat turns, addresses and credentials here are made up for the tests.
"""

import hashlib
import os
import re
import time

import numpy as np
import pytest

from logsift.llm import bpe, chat, credentials, matches, minhash, mixing, passages, quality, simhash, suffixes, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, words string"
STORY = " ".join(f"word{i % 89}x{i % 7}" for i in range(400))
ODD = [
    (1, STORY), (2, STORY), (3, STORY + " and one more ending"), (4, "short text"), (5, ""), (6, None), (7, " \t\n "),
    (8, "the cat sat on the mat " * 12), (9, "é" * 300 + " " + STORY[:900]), (10, "x" * 5000),
    (11, 'token = "f0ddae3b09ae356cbefecdd3232fa5489bb400d6" in a file'), (None, "a row without an id"),
    (12, "The first line is here.\nIt is a clean and short story of a dog in the park.\n\nIt ends well for all of them."),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, text, "en", f"s{(i or 0) % 3}" if i != 4 else None, 1, 2, "w") for i, text in ODD], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_chat_keeps_only_the_longest_snapshot(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (2, 1, "assistant", "hello"),
             (3, 0, "user", "hi"), (3, 1, "assistant", "hello"), (4, 0, "user", None), (5, 0, None, ""), (6, 0, "user", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for block in (1, 256):
        kept = {}
        for row in chat.format_chats(table, block).orderBy("conv_id", "part").collect():
            kept[row.conv_id] = kept.get(row.conv_id, "") + row.text
        assert sorted(kept) == [2, 4, 5, 6]
        assert kept[2] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    assert chat.format_chats(table.limit(0)).count() == 0


def test_quality_counts_and_verdicts(documents, empty):
    rows = by_id(quality.judge(documents))
    for i, text in ODD:
        own = words(text)
        starts = {}
        for k in range(len(own) - 4):
            starts.setdefault(tuple(own[k : k + 5]), []).append(k)
        covered = {k + j for at in starts.values() if len(at) > 1 for k in at for j in range(5)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(own), sum(map(len, own)), len(covered))
    assert rows[12].kept and not rows[8].kept and rows[8].base_failed and not rows[6].kept
    assert quality.keep_good(documents).columns == documents.columns
    assert 12 in by_id(quality.keep_good(documents)) and quality.judge(empty).count() == 0


def test_warc_records_refer_to_their_response(spark):
    page = '<html lang="en"><head><title>A &amp; B</title></head><body><p>One</p><script>x()</script><a href="/next">Two</a></body></html>'
    rows = [("<urn:uuid:1>", "http://a.example/", "2026-01-01T00:00:00Z", "HTTP/1.1 200 OK", page), (None, None, None, None, None)]
    table = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, http_headers string, payload string")
    found = {(r.warc_type, r.refers_to): r for r in warc.derive_records(table).collect()}
    text, facts = found["conversion", "<urn:uuid:1>"], found["metadata", "<urn:uuid:1>"]
    assert text.content == "One\nTwo" and text.source_digest == facts.source_digest == warc.digest(page.encode())
    assert "title: A & B\r\n" in facts.content and "outlink: http://a.example/next\r\n" in facts.content
    assert found["conversion", None].content == "" and len(found) == 4


def test_warc_fields_of_odd_pages():
    assert warc.title("<TITLE x=1>a <b>b</b></title></title>") == "a <b>b</b>" and warc.title("<title>never ends") is None
    assert warc.language("<html><html class=x lang = 'pt-BR'>") == "pt-BR" and warc.language("<html lang=en") is None
    page = """<a name=x><a href=a>1</a><abbr href=no><A class="b" HREF='b?x=1&amp;y=2'>2<a href="c>d">3</a><a href=//[bad>4<a href="open>5"""
    assert list(warc.links(page, "http://e.example/f/")) == [
        "http://e.example/f/a", "http://e.example/f/b?x=1&y=2", "http://e.example/f/c>d", "//[bad", 'http://e.example/f/"open']
    assert warc.visible_text("a<p class=x>b<i>c</i> 1 < 2 <!-- no --> &lt;<br/>d<script>x</script><em unfinished") == "a\nbc 1 < 2 <\nd <em unfinished"
    assert warc.visible_text(f"&#{'0' * 6000}65; &#{'9' * 6000};") == "A \ufffd"


@pytest.mark.parametrize("part", ["<title>", "<title ", "<html ", "<html lang ", "<a ", "<a href=\"", "<a href=' ", "<p ", "<x ", "<!--", "<script ", "</script ", "&#1"])
@pytest.mark.parametrize("end", ["", "<p>", ">"])
def test_warc_time_is_linear_in_the_page(part, end):
    page = part * (1_000_000 // len(part)) + end  # a made-up page
    start = time.process_time()
    warc.page_fields(page, "http://a.example/", "")
    warc.visible_text(page)
    assert time.process_time() - start < 5


def test_warc_records_of_an_empty_table_and_with_other_columns(spark):
    names = "record_id string, target_uri string, warc_date string, http_headers string, payload string, content string, headers int"
    assert warc.derive_records(spark.createDataFrame([], names)).count() == 0
    rows = warc.derive_records(spark.createDataFrame([("r", "u", "d", "h", "<p>text", "other", 1)] * 2, names)).collect()
    assert sorted(row.content for row in rows) == ["http-header: h\r\n"] * 2 + ["text"] * 2


def test_secrets_live_and_widely_copied(spark, documents, empty):
    found = by_id(credentials.rated_spans(documents).withColumn("spans", credentials.span_list("secrets")))
    assert found[11].spans == "assign:0:49,hex:9:49" and found[6].spans == "" and all(s.live for s in found[11].secrets)
    shared = [(i, "password: examplepassword1", f"owner{i}") for i in range(6)]
    copied = credentials.rated_spans(spark.createDataFrame(shared, "doc_id long, text string, source string")).collect()
    assert not any(s.live for row in copied for s in row.secrets)
    redacted = by_id(credentials.redact_live(documents))
    assert redacted[11].text == '[SECRET]" in a file' and redacted[1].text == STORY and redacted[6].text is None
    assert credentials.redact_live(empty).columns == empty.columns


def test_repeated_passages_are_removed_everywhere(documents, empty):
    rows = by_id(passages.remove_repeated_passages(documents, window=35))
    seen = {}
    for i, text in ODD:
        for k in range(len(words(text)) - 34):
            seen.setdefault(tuple(words(text)[k : k + 35]), []).append((i, k))
    for i, text in ODD:
        gone = {k + j for at in seen.values() if len(at) > 1 for d, k in at if d == i for j in range(35)}
        left = " ".join(w for k, w in enumerate(words(text)) if k not in gone)
        assert (rows[i].n_removed, rows[i].kept_text) == (len(gone), left), i
    assert passages.remove_repeated_passages(empty).count() == 0


def test_strings_that_start_earlier_are_removed(documents, empty):
    rows = by_id(suffixes.remove_copied_strings(documents, length=100))
    seen = set()
    for i, text in sorted(ODD, key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        assert bytes(rows[i].kept) == bytes(b for b, g in zip(data, gone) if not g), i
        assert rows[i].n_spans == len([run for run in bytes(gone).split(b"\0") if run])
    assert suffixes.remove_copied_strings(empty).count() == 0


def test_few_samples_stand_for_all_strings_wherever_they_lie():
    letters = np.random.Generator(np.random.PCG64(1)).integers(97, 123, 100_000, np.uint8).tobytes()
    chosen = lambda text: np.concatenate(list(suffixes.sampler(100)(text)))
    samples, moved = chosen(letters), chosen(letters[:33] + letters)
    assert len(samples) < len(letters) / 20
    assert (samples["last"] - samples["first"] + 1).sum() == len(letters) - 99
    assert set(samples["name"]) <= set(moved["name"])


def test_strings_of_monotonous_texts_and_of_many_copies(spark):
    rows = [(0, "-" * 40_000), (1, "x" + "ab" * 300), (2, "-" * 150 + "ab" * 60)]
    rows += [(i, chr(40 + i) + " one passage that all of these texts share, longer than a hundred bytes" * 2) for i in range(3, 60)]
    found = by_id(suffixes.remove_copied_strings(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(found[i].n_removed, found[i].n_spans) for i in (0, 1, 2)] == [(39_999, 1), (598, 1), (270, 1)]
    assert found[3].n_removed == 0 and all(bytes(found[i].kept) == chr(40 + i).encode() for i in range(4, 60))


@pytest.mark.parametrize("text_bytes, parts", [(1000, 8), (100 * matches.RANGE_TEXT, 100)])
def test_more_text_is_compared_in_more_tasks(spark, capsys, text_bytes, parts):
    texts = spark.createDataFrame([(1, 2, "a")], "id long, mark long, text string")
    matches.repeated_items(texts, lambda row: [], text_bytes).explain()
    assert re.search(rf"ShufflePartitionIdPassThrough[^\n]*\b{parts}\b", capsys.readouterr().out, re.I)


def test_mix_comes_near_the_targets(spark, empty):
    rows = [(i, "w " * (1 + i % 50), None if i % 5 == 0 else f"s{i % 5 > 2}") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(table).toPandas()
    taken = (mixed["copies"] * mixed["size"]).groupby(mixed["target"]).sum()
    assert mixed["copies"].max() <= 3 and abs(taken.sum() / mixed["size"].sum() - 1) < 0.01
    assert all(abs(words / target - 1) < 0.02 for target, words in taken.items())
    assert mixing.mixed_documents(table).count() == mixed["copies"].sum()
    assert mixing.mix(empty).count() == 0


def test_bpe_equals_the_tokenizer_library(documents, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    special = documents.sparkSession.createDataFrame([(90, "a<|endoftext|> b  \n\n  c's ²Ⅷ 日本")], "doc_id long, text string")
    rows = by_id(bpe.decode(bpe.encode(documents.select("doc_id", "text").union(special), path, frequent=20), path))
    for i, text in [*ODD, (90, special.first().text)]:
        assert memoryview(rows[i].ids).cast("I").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].decoded == (text or "")
    assert by_id(bpe.encode(special, path, frequent=20, with_text=True))[90].decoded == special.first().text
    assert bpe.encode(empty, path).count() == 0


def test_simhash_links_and_representatives(documents, empty):
    rows = by_id(simhash.near_duplicates(documents))
    prints = {i: rows[i].fingerprint % 2**64 for i in rows}
    group = {i: {j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3} for i in prints}
    for _ in prints:
        group = {i: set().union(*(group[j] for j in group[i])) for i in group}
    assert all(rows[i].component_id == min(j for j in group[i] if j is not None) for i in prints if group[i] != {None})
    kept = simhash.drop_near_duplicates(documents.union(documents))
    assert kept.count() == len({frozenset(g) for g in group.values()}) and kept.columns == documents.columns
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_covering_masks_ignore_every_three_positions():
    masks = [m % 2**64 for m in simhash.covering_masks(3)]
    assert all(any(not m & (1 << a | 1 << b | 1 << c) for m in masks) for a in range(0, 64, 3) for b in range(64) for c in range(b))


def test_minhash_edits_and_groups(documents, empty):
    rows = by_id(minhash.edited_fingerprints(documents))
    ordered = sorted(ODD, key=lambda row: (row[0] is None, row[0]))
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        text, cut = text or "", len(text or "") // 4
        edited = text[: len(text) - cut] + (following or "")[:cut]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest(), i
    assert rows[1].fingerprint == rows[2].fingerprint and rows[1].near_next == 1.0
    groups = {row.id: row.group_id for row in minhash.near_duplicates(documents).collect()}
    assert groups[1] == groups[2] == groups[3] == 1 and groups[12] == 12 and groups[5] == groups[6] == groups[7]
    assert minhash.edited_fingerprints(empty).count() == 0 and minhash.near_duplicates(empty).count() == 0


def test_minhash_tells_long_texts_apart():
    sign = minhash.signer()
    one, other = (sign(" ".join(f"{name}{i}" for i in range(100_000))) for name in "ab")
    assert (one == other).mean() < 0.05


def test_minhash_finds_pairs_among_texts_on_one_template(spark):
    line = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    texts = [" ".join((line("common", 300), line(f"own{pair}", 28), line(f"{end}{pair}", 13))) for pair in range(200) for end in "ab"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {row.id: row.group_id for row in minhash.near_duplicates(table).collect()}
    assert groups == {i: i - i % 2 for i in range(len(texts))}


def test_minhash_hands_over_pairs_of_one_text_at_a_time():
    cell = [{"root": i, "mark": i, "signature": bytes(128)} for i in range(300)]
    parts = list(minhash.open_pairs(cell, 0.5, 299))
    assert max(len(a) for a, _, _ in parts) < 300
    assert {(a, b) for part in parts for a, b in zip(part[0].tolist(), part[1].tolist())} == {(a, b) for b in range(300) for a in range(b)}


def test_minhash_sketches_never_rule_out_a_link():
    random = np.random.default_rng(5)
    for size in (0, 1, 9, 150, 3_000, 40_000):
        one = np.unique(random.integers(0, 2**64, size, np.uint64))
        others = [np.union1d(one[: len(one) - cut], random.integers(0, 2**64, new, np.uint64)) for cut in range(0, size // 4 + 1, size // 40 + 1) for new in (0, cut, 2 * cut)]
        alike = np.array([len(np.intersect1d(one, other)) >= 0.8 * len(np.union1d(one, other)) for other in others])
        possible = minhash.may_be_alike(np.stack([minhash.sketch(other) for other in others]), minhash.sketch(one), 0.8)
        assert possible[alike].all()


def test_minhash_verifies_few_pairs_of_texts_that_are_not_alike_enough(spark, monkeypatch):
    words = [f"w{i}" for i in range(150)]
    texts = [" ".join(f"own{n}x{i}" if i % 50 == n else word for i, word in enumerate(words)) for n in range(4, 46, 5)]
    verified, verify = [], minhash.verified_links
    monkeypatch.setattr(minhash, "verified_links", lambda rows, pairs, likeness: verified.append(pairs.count()) or verify(rows, pairs, likeness))
    groups = {row.id: row.group_id for row in minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert groups == {i: i for i in range(len(texts))} and sum(verified) < 5


def test_ascii_texts_split_like_any_other():
    import random
    import re

    import regex

    from logsift.llm.bpe import ASCII_PIECES, PIECES

    draw = random.Random(5)
    characters = [*map(chr, range(128)), *" '\n\tstrevlmd19" * 4]
    for _ in range(20_000):
        text = "".join(draw.choices(characters, k=9))  # made-up text of random characters
        assert re.findall(ASCII_PIECES, text, re.ASCII) == regex.findall(PIECES, text), text
