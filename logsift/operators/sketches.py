"""Heavy hitters in one pass with bounded memory, from Spark's mergeable top-k sketches.

A sketch tracks at most ``tracked`` keys and overcounts a key by at most
3.5 / ``tracked`` of all rows, also after sketches are merged.  Sketches are
merged in two steps, so no task gets one from every input split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGED_AT_ONCE = 256


def heavy_hitters(df: DataFrame, column: str, phi: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Keys with at least ``phi`` of all rows by their ``estimate`` (NULL keys ignored).

    Every key with that share is reported: estimates are never too low.
    """
    keys = df.select(F.col(column).alias("key")).where("key is not null")
    share = F.pmod(F.spark_partition_id(), F.lit(MERGED_AT_ONCE))
    parts = keys.groupBy(share.alias("share")).agg(
        F.expr(f"approx_top_k_accumulate(key, {tracked})").alias("sketch"), F.count(F.lit(1)).alias("n")
    )
    # with a key, as without one an empty table would still give a row, for which there is no sketch
    merged = parts.groupBy(F.lit(0).alias("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("n").alias("n")
    )
    top = merged.select("n", F.explode(F.expr(f"approx_top_k_estimate(sketch, {min(tracked, int(2 / phi))})")).alias("top"))
    return top.select(F.col("top.item").alias(column), F.col("top.count").alias("estimate"), "n").where(
        F.col("estimate") >= F.lit(phi) * F.col("n")
    ).drop("n")
