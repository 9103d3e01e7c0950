"""Cut the buckets of a hash table into cells of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 4096


def shared_cells(entries: DataFrame, block: int = BLOCK) -> DataFrame:
    """Lists of members (``cell``) in which every two members of a bucket meet.

    ``entries`` has table, key and member, each member once per bucket.  Buckets
    with one member are left out.  A bucket of more than ``block`` members is
    split into blocks, and every pair of blocks becomes a cell, so a crowded
    bucket is shared by many tasks.
    """
    shared = entries.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / F.lit(block))
    return (
        entries.join(shared, ["table", "key"])
        .select(
            "table", "key", "member", F.pmod(F.xxhash64("member"), blocks).alias("own"),
            F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other"),
        )
        .groupBy("table", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("member").alias("cell"))
        .select("cell")
    )
