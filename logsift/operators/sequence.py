"""Running offsets within large ordered groups, without one task per group.

Numbering rows within a file (or any group) with one window partitioned by the
group sends a whole group to one task.  A file holding a third of all lines
would then be numbered by a single task.  ``running_offsets`` splits each
group into chunks of consecutive order values, sums the weights per chunk
(a small table), takes prefix sums over the chunk totals, and finishes with a
window over (group, chunk), so no window partition is larger than one chunk.
The prefix sums over chunk totals are themselves computed the same way, one
level up, so even the chunk totals of a huge group are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_offsets(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    weight: Column,
    out: str = "offset",
    chunk_span: int = 4096,
    levels: int = 2,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the earlier rows of the same group.

    ``order_col`` must be a whole number unique within the group; rows are
    chunked by ``order_col div chunk_span``.  Group columns must not be NULL.
    """
    w, chunk, total, base = (f"_w{levels}", f"_chunk{levels}", f"_chunk_w{levels}", f"_base{levels}")
    # one shuffle by (group, chunk) feeds both the chunk totals and the final window,
    # so whatever computes the rows (parsing, say) runs once
    chunked = (
        df.withColumn(w, weight.cast("bigint"))
        .withColumn(chunk, F.floor(F.col(order_col) / F.lit(chunk_span)).cast("bigint"))
        .repartition(*group_cols, chunk)
    )
    totals = chunked.groupBy(*group_cols, chunk).agg(F.sum(w).alias(total))
    if levels > 1:
        totals = running_offsets(totals, group_cols, chunk, F.col(total), base, chunk_span, levels - 1).select(
            *group_cols, chunk, base
        )
    else:
        before = Window.partitionBy(*group_cols).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
        totals = totals.select(*group_cols, chunk, F.coalesce(F.sum(total).over(before), F.lit(0)).alias(base))
    within = Window.partitionBy(*group_cols, chunk).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        chunked.join(totals, [*group_cols, chunk])
        .withColumn(out, F.col(base) + F.coalesce(F.sum(w).over(within), F.lit(0)))
        .drop(w, chunk, base)
    )
