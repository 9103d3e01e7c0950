"""Token files: ids as the tokenizers library gives them, through the files and back."""

import os

import numpy as np
import pytest

from logsift.llm import packing, tokenfiles

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    "A short text, isn't it?", "", None, "  two  spaces\tand a tab \n\n new line ", "naïve café — 東京 12345 ☃",
    "it ends<|endoftext|> and goes on", "x" * 3000, "the cat sat on the mat " * 300, "a b  c\x1cd",
]
SCHEMA = "doc_id long, text string, ids string, part string, start long"


@pytest.mark.parametrize("largest", [1, 2, 300, 50_257, 2**32])
@pytest.mark.parametrize("n", [0, 1, 511, 512, 5_000])
def test_packed_blocks_give_back_their_ids(n, largest):
    ids = np.random.default_rng(n).integers(0, largest, n, dtype=np.uint64).astype(np.uint32)
    ids[n // 2 : n // 2 + 1] = 2**32 - 1  # a far outlier
    starts, packed = packing.pack(ids)
    assert (packing.unpack(np.frombuffer(packed, np.uint8), starts[:-1])[:n] == ids).all()


@pytest.mark.parametrize("ids_per_file", [1, 700, 1 << 24])
def test_files_hold_the_library_ids_in_document_order(spark, tmp_path, ids_per_file):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    rows = [(7 * i % 11, text, "x", "y", 5) for i, text in enumerate(TEXTS)] + [(None, "no id", "x", "y", 5), (3, "twice", "", "", 0), (3, "twice", "", "", 0)]
    folder = str(tmp_path / "tokens")
    tokenfiles.write_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), TOKENIZER, folder, ids_per_file=ids_per_file)
    found = tokenfiles.with_starts(tokenfiles.read_tokens(spark, folder), folder).orderBy("start").collect()
    expected = sorted((-1 if i is None else i, [*library.encode(text or "", add_special_tokens=False).ids, 0]) for i, text, *_ in rows)
    got = [(-1 if row.doc_id is None else row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in found]
    assert sorted(got) == expected and [i for i, _ in got] == [i for i, _ in expected]
    assert [row.start for row in found] == np.cumsum([0, *[len(ids) for _, ids in got[:-1]]]).tolist()


def test_a_window_of_a_file_needs_no_other_block():
    ids = [np.arange(start, start + 900, dtype="<u4").tobytes() for start in (0, 900)]
    file = tokenfiles.TokenFile(tokenfiles.file_bytes(4, 2, [10, 20], ids))
    assert (file.part, file.number, file.documents.tolist(), file.starts.tolist()) == (4, 2, [10, 20], [0, 900])
    for start, end in ((0, 1), (500, 1_300), (1_799, 1_800), (1_000, 5_000), (7, 7)):
        assert file.ids(start, end).tolist() == list(range(start, min(end, 1_800)))


def test_an_empty_table_gives_an_empty_folder(spark, tmp_path):
    folder = str(tmp_path / "tokens")
    tokenfiles.write_tokens(spark.createDataFrame([], SCHEMA), TOKENIZER, folder)
    assert tokenfiles.with_starts(tokenfiles.read_tokens(spark, folder), folder).collect() == []


def test_later_tasks_of_a_process_use_the_words_it_knows():
    assert tokenfiles.encoder(TOKENIZER) is tokenfiles.encoder(TOKENIZER)
