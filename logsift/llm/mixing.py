"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the corpus by its weight, but no more than
``max_repeat`` times what it holds.  Within a source every document expects the
same number of copies, target over size.  These expectations are summed along
the documents in order of length, one random offset per source is added, and a
document is emitted once for each whole number that its stretch of the sum
crosses.  Length order spreads the chosen documents over all lengths, so the
words taken come near the target.

Expectations are whole numbers of 1/2^24, so the sums are exact in any order
and reruns agree.  The running sum goes over slices of a source first and over
the rows of a slice afterwards; no task holds a whole source.

NULL is a source like any other and comes last.  Documents without words cost
nothing and are taken like the rest.  Repeated rows are sampled one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.config import ensure_checkpoint_dir
from logsift.llm.words import row_key, word_count

UNIT_BITS = 24
UNIT = 2**UNIT_BITS
WEIGHTS = (1, 2, 3)
SLICES = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeat: int = 3) -> DataFrame:
    """Words to take from each source (``source``, ``source_size``, ``target``).

    Sources in code-point order get the weights in turn.  A source's target
    stops at ``max_repeat`` times its size, and what is left over is shared
    again by weight.  Sorted by how soon they fill up, the full sources come
    first; the level that the others reach is the largest one found on the way.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    capped = per_source.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * max_repeat).alias("cap"))
    left = lambda column, total: F.sum(total).over(everything) - F.coalesce(F.sum(column).over(before), F.lit(0))
    level = capped.withColumn("level", left("cap", "source_size") / left("weight", "weight"))
    return level.select(
        "source", "source_size",
        F.least(F.col("cap").cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def mix(
    documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeat: int = 3, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How many copies of each document the mix takes.

    Columns: doc_id, size (words), source_size, target (of its source), copies.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sizes = documents.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    ).checkpoint()  # the texts are read once
    targets = source_targets(sizes, weights, max_repeat).withColumnRenamed("source", "of_source")
    slices = ["source", "length_class", "slice"]
    expected = sizes.join(targets, sizes["source"].eqNullSafe(targets["of_source"])).select(
        "doc_id", "source", "size", "source_size", "target",
        F.coalesce(F.round(F.try_divide("target", "source_size") * UNIT), F.lit(0)).cast("bigint").alias("expected"),
        F.floor(F.log2(F.col("size") + 1) * 16).alias("length_class"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SLICES)).alias("slice"),
    )
    earlier = Window.partitionBy("source").orderBy("length_class", "slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = expected.groupBy(*slices).agg(F.sum("expected").alias("sum")).select(
        *[F.col(c).alias(f"at_{c}") for c in slices], F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy(*slices).orderBy("size", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "source"), F.lit(UNIT))
    end = F.col("start") + F.col("inside") + offset
    same_slice = expected["source"].eqNullSafe(F.col("at_source"))
    for c in slices[1:]:
        same_slice = same_slice & (expected[c] == F.col(f"at_{c}"))
    return (
        expected.withColumn("inside", F.sum("expected").over(inside))
        .join(starts, same_slice)
        .select(
            "doc_id", "size", "source_size", "target",
            (F.shiftright(end, UNIT_BITS) - F.shiftright(end - F.col("expected"), UNIT_BITS)).alias("copies"),
        )
    )


def mixed_documents(
    documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeat: int = 3, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with all its columns."""
    rows = documents.select(
        F.struct("*").alias("document"), row_key(id_col, text_col).alias("key"),
        F.col(text_col).alias("text"), F.col(source_col).alias("source"),
    )
    copies = (
        mix(rows, weights, max_repeat, seed, id_col="key").groupBy(F.col("doc_id").alias("key"))
        .agg(F.sum("copies").alias("copies")).where("copies > 0")
    )
    return (
        rows.select("document", "key").dropDuplicates(["key"]).join(copies, "key")
        .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("document.*")
    )
