"""Operators of many steps leave no shuffled texts or counts on the disks.  The texts are made-up random words."""

import random
import time
from pathlib import Path

import pytest

from logsift.llm import collocations, minhash


def shuffled_bytes(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return sum(path.stat().st_size for folder in folders for path in Path(folder.getPath()).glob("*/shuffle_*"))


@pytest.mark.parametrize("operator", [minhash.edited_fingerprints, collocations.collocations])
def test_shuffled_data_leave_the_disk_with_their_step(spark, operator):
    draw = random.Random(3)
    texts = [" ".join(f"{draw.getrandbits(40):x}" for _ in range(500)) for _ in range(200)]
    table = spark.createDataFrame([(i, "en", text) for i, text in enumerate(texts)], "doc_id long, lang string, text string")
    before = shuffled_bytes(spark)
    operator(table).collect()
    deadline = time.monotonic() + 20  # files are removed in the background
    while (left := shuffled_bytes(spark) - before) > 100_000 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert left <= 100_000
