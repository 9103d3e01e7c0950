"""Whole-table operations: duplicate removal and seeded stratified samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.schema import CURATED_COLUMNS


#: Rows that one task compares; each is held in memory as a whole.
TASK_ROWS = 500_000


def dedupe_events(curated: DataFrame, columns: list[str] = CURATED_COLUMNS) -> DataFrame:
    """One row per set of exact copies (NULLs equal) with ``copies``, its size.

    Rows are dealt out to as many tasks as their number needs before they are
    compared, so no task holds more of a larger table.
    """
    parts = max(int(curated.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-curated.count() // TASK_ROWS))
    return curated.repartition(parts, *columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


DEDUPE_CURATED_EVENTS_SQL = """
SELECT event_ts, index_name, sourcetype, host, source, event, src_ip, user_name, action, http_status, uri,
       bytes_out, latency_ms, severity, count(*) AS copies
FROM curated_events
GROUP BY ALL
"""


def stratified_sample(
    curated: DataFrame,
    fraction: float = 0.01,
    seed: int = 17,
    columns: list[str] = CURATED_COLUMNS,
    block: int = 4096,
) -> DataFrame:
    """Keep each row independently with probability ``fraction``, the same rows at any partition count.

    Rows are drawn by a hash of the seed, the row's values and its copy
    number, so the draw is a function of the data alone.  Exact copies are
    counted first, and a set of ``c`` copies draws copy numbers
    1..c in blocks of ``block`` so even a huge set of copies is spread over
    many tasks.  Each row keeps its own independent draw, so every stratum
    (every sourcetype, NULL included) is sampled at the same rate.
    """
    threshold = F.lit(int(fraction * (1 << 62)))
    row_hash = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns], F.lit(0))

    def kept_between(lo, hi):
        return F.aggregate(
            F.sequence(lo, hi),
            F.lit(0).cast("bigint"),
            lambda acc, i: acc + F.when(F.pmod(F.xxhash64(row_hash, i), F.lit(1 << 62)) < threshold, F.lit(1))
            .otherwise(F.lit(0)).cast("bigint"),
        )

    copies = dedupe_events(curated, columns).withColumnRenamed("copies", "_c")
    small = copies.where(F.col("_c") <= block).withColumn("_k", kept_between(F.lit(1).cast("bigint"), F.col("_c")))
    # large sets of copies are drawn block by block on many tasks
    big = (
        copies.where(F.col("_c") > block)
        .withColumn("_blk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_c") - 1) / F.lit(block)).cast("bigint"))))
        .repartition(F.xxhash64(row_hash, F.col("_blk")))
        .withColumn("_k", kept_between(F.col("_blk") * block + 1, F.least(F.col("_c"), (F.col("_blk") + 1) * block)))
        .drop("_blk")
    )
    drawn = small.unionByName(big).where(F.col("_k") > 0)
    return drawn.select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("_k").cast("int"))).alias("_x")).drop("_x")
