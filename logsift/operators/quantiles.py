"""Exact per-group quantiles from value counts.

``pQ`` is the value at position ``ceil(Q n)`` of the group's ``n`` non-null
values sorted ascending: an actual value, never interpolated.  Ranks are
computed in integer arithmetic, so ``ceil`` is exact.

Nothing here sorts a whole group in one task:

1. the input is reduced to (group, value, count) with a map-side combine, and
   these counts are saved, so the input is scanned once;
2. values fall into order-preserving buckets (``value >> bucket_bits``), and
   the per-bucket totals (a small table) give, for each quantile, the one
   bucket holding its rank and the number of values before it;
3. only those buckets are ranked, each in its own window partition.

Values must be whole numbers (bigint).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.config import ensure_checkpoint_dir


def _rank(n, q) -> object:
    frac = Fraction(q).limit_denominator(10**6)
    return F.floor((n * frac.numerator + (frac.denominator - 1)) / F.lit(frac.denominator)).cast("bigint")


def exact_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    quantiles: dict[str, float | Fraction],
    count_col: str | None = None,
    max_col: str | None = None,
    extra_aggs=None,
    bucket_bits: int = 10,
) -> DataFrame:
    """One row per group (NULL keys are a group): the quantile columns, optional n and max.

    ``extra_aggs(value, rows)`` may return more aggregate columns computed from
    the (value, row count) table, so totals need no second pass over the input.
    """
    ensure_checkpoint_dir(df.sparkSession)
    g = list(group_cols)
    counts = df.groupBy(*g, F.col(value_col).cast("bigint").alias("_v")).agg(F.count(F.lit(1)).alias("_rows")).checkpoint()

    # per-group totals straight from the counts
    totals_aggs = [F.coalesce(F.sum(F.when(F.col("_v").isNotNull(), F.col("_rows"))), F.lit(0)).alias("_n")]
    if max_col:
        totals_aggs.append(F.max("_v").alias(max_col))
    if extra_aggs is not None:
        totals_aggs.extend(extra_aggs(F.col("_v"), F.col("_rows")))
    totals = counts.groupBy(*g).agg(*totals_aggs)

    # buckets of values and the rows before each bucket, per group
    key = F.struct(*[F.col(c) for c in g]) if g else F.struct(F.lit(0).alias("_all"))
    valued = counts.where(F.col("_v").isNotNull()).select(
        key.alias("_k"), "_v", "_rows", F.shiftright(F.col("_v"), bucket_bits).alias("_b")
    )
    buckets = valued.groupBy("_k", "_b").agg(F.sum("_rows").alias("_bc"))
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_before", F.coalesce(F.sum("_bc").over(earlier), F.lit(0))).withColumn(
        "_n", F.sum("_bc").over(Window.partitionBy("_k"))
    )
    targets = buckets.select(
        "_k", "_b", "_before", "_bc",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("q"), _rank(F.col("_n"), q).alias("r")) for name, q in quantiles.items()
        ])).alias("_t"),
    ).where((F.col("_t.r") > F.col("_before")) & (F.col("_t.r") <= F.col("_before") + F.col("_bc")))
    targets = targets.select("_k", "_b", "_before", F.col("_t.q").alias("_q"), F.col("_t.r").alias("_r"))

    # rank only inside the target buckets
    inside = valued.join(targets, ["_k", "_b"])
    upto = Window.partitionBy("_k", "_b", "_q").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = (
        inside.withColumn("_cum", F.col("_before") + F.sum("_rows").over(upto))
        .where(F.col("_cum") >= F.col("_r"))
        .groupBy("_k").agg(*[F.min(F.when(F.col("_q") == name, F.col("_v"))).alias(name) for name in quantiles])
    )
    picked = picked.select(*[F.col(f"_k.{c}").alias(c) for c in g], *quantiles.keys()) if g else picked.drop("_k")

    # every group from the totals, quantiles where the group has values
    value_cols = list(quantiles)
    total_cols = [c for c in totals.columns if c not in g]
    left = totals.select(*g, *total_cols, *[F.lit(None).cast("bigint").alias(c) for c in value_cols])
    right = picked.select(*g, *[F.lit(None).cast(totals.schema[c].dataType).alias(c) for c in total_cols], *value_cols)
    merged = left.unionByName(right).groupBy(*g).agg(*[F.max(c).alias(c) for c in total_cols + value_cols])
    out = [*g, *value_cols]
    if count_col:
        merged = merged.withColumn(count_col, F.col("_n").cast("bigint"))
        out.append(count_col)
    if max_col:
        out.append(max_col)
    if extra_aggs is not None:
        out.extend(c for c in total_cols if c not in ("_n", max_col))
    return merged.select(*out)
