"""Cluster vectors around centroids, with the dimensions dealt out over tasks.

The vectors are cut into slices of some dimensions, and each slice of a block
of rows is a row of its own in a stored table.  In every round, tasks measure the
distance of their slices to the same dimensions of all centroids; the parts of
one block of rows are added up, and each vector goes to the nearest centroid.
The numbers of these centroids go back to the slices, which sum up their own
dimensions for the next centroids.  Neither a vector nor a centroid is ever
needed whole in a task, so both may be very wide.  What reaches the driver is
one sum for each centroid and dimension.

Components are whole numbers, ``floor(scale * x)``, and all arithmetic is exact,
so results do not depend on how rows are dealt out.  Rows are kept apart even if
ids or vectors repeat.  Vectors of another length, or with NULL, NaN or infinite
components, are left out; no vector at all gives no rows.  Components beyond
2^26 raise an error, as squared distances might pass 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.config import new_run_dir

ROWS = 4096
SLICE = 32
LARGEST = 2**26


def _whole(vector: str, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def _usable(vector: str, dims: int) -> Column:
    """Whether the vector has ``dims`` components, all of them finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce((F.size(vector) == dims) & F.forall(vector, finite), F.lit(False))


def first_centroids(kept: DataFrame, k: int, salt: str) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes; rows without an id come last."""
    mark = F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), 256)
    return [row["vector"] for row in kept.orderBy(mark.asc_nulls_last(), "vector").limit(k).select("vector").collect()]


def _fewest_bytes(values: np.ndarray, kind: str) -> tuple[int, bytes]:
    """The numbers in as few bytes each as the largest one needs; how many these are."""
    size = next(s for s in (2, 4, 8) if values.size == 0 or np.abs(values).max() < 2 ** (8 * s - 1))
    return size, values.astype(f"<{kind}{size}").tobytes()


def _matrix(data: pa.Scalar, size: int, width: int) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), f"<i{size}").reshape(-1, width).astype(np.int64)


def store_slices(kept: DataFrame, folder: str, dims: int, width: int) -> None:
    """Write ``block, slice, size, data`` (a matrix of rows by dimensions) and, with slice 0, the ids of the rows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                ids, vectors = (column.slice(at, ROWS) for column in (batch["id"], batch["vector"]))
                values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
                if np.abs(values).max() > LARGEST:
                    raise ValueError(f"vectors have components beyond {LARGEST}")
                for number, first in enumerate(range(0, dims, width)):
                    size, data = _fewest_bytes(values[:, first : first + width], "i")
                    own = pa.ListArray.from_arrays([0, 0 if number else len(ids)], ids[:0] if number else ids)
                    yield pa.RecordBatch.from_arrays([*map(pa.array, ([block], [number], [size], [data])), own],
                                                     ["block", "slice", "size", "data", "ids"])
                block += 1

    id_type = kept.schema["id"].dataType.simpleString()
    kept.mapInArrow(cut, f"block bigint, slice bigint, size bigint, data binary, ids array<{id_type}>").write.parquet(folder)


def nearest(slices: DataFrame, centroids: np.ndarray, width: int) -> DataFrame:
    """The nearest centroid of each row of each block (ties: the smaller number): ``block, clusters, distances``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, number, size, data in zip(*(batch[name] for name in ("block", "slice", "size", "data"))):
                own = centroids[:, number.as_py() * width : (number.as_py() + 1) * width]
                rows = _matrix(data, size.as_py(), own.shape[1])
                part = np.stack([((rows - centroid) ** 2).sum(axis=1) for centroid in own], axis=1)
                least = part.min(axis=1)
                out_size, rest = _fewest_bytes(part - least[:, None], "i")
                yield pa.RecordBatch.from_pydict({"block": [block.as_py()], "size": [out_size], "rest": [rest],
                                                  "least": [least.astype("<i8").tobytes()]})

    def add(parts: pa.Table) -> pa.Table:
        total = sum(
            _matrix(rest, size.as_py(), len(centroids)) + _matrix(least, 8, 1)
            for size, rest, least in zip(*(parts[name] for name in ("size", "rest", "least")))
        )
        best = total.argmin(axis=1)
        return pa.table({"block": parts["block"][:1], "clusters": [best], "distances": [total[np.arange(len(best)), best]]})

    parts = slices.mapInArrow(measure, "block bigint, size bigint, rest binary, least binary")
    return parts.groupBy("block").applyInArrow(add, "block bigint, clusters array<bigint>, distances array<bigint>")


def moved(slices: DataFrame, assigned: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """The centroids of these clusters, rounded down; one without vectors stays."""
    k, dims = centroids.shape

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for number, size, data, clusters in zip(*(batch[name] for name in ("slice", "size", "data", "clusters"))):
                own = sums[:, number.as_py() * width : (number.as_py() + 1) * width]
                clusters = clusters.values.to_numpy()
                np.add.at(own, clusters, _matrix(data, size.as_py(), own.shape[1]))
                if number.as_py() == 0:
                    counts += np.bincount(clusters, minlength=k)
        table = np.column_stack([sums, counts])
        cluster, column = np.nonzero(table)
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "column": column, "total": table[cluster, column]})

    numbers = F.explode(F.lit([*range(-(-dims // width))]).cast("array<bigint>"))
    to_slices = assigned.select("block", "clusters", numbers.alias("slice"))
    sums = slices.join(to_slices, ["block", "slice"]).select("slice", "size", "data", "clusters")
    totals = sums.mapInArrow(sum_up, "cluster bigint, column bigint, total bigint").groupBy("cluster", "column")
    found = {(row[0], row[1]): int(row[2]) for row in totals.agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()}
    result = centroids.copy()
    for cluster in range(k):
        if count := found.get((cluster, dims)):
            result[cluster] = [found.get((cluster, column), 0) // count for column in range(dims)]
    return result


def cluster(
    vectors: DataFrame, dims: int, k: int, rounds: int, scale: int = 256, salt: str = "", width: int = SLICE,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, list[list[int]]]:
    """Each usable vector with its cluster after ``rounds`` rounds, and the final centroids.

    The rows have ``id, cluster, distance`` (squared).  Clusters are numbered in
    the order of their first centroids (``first_centroids``).
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "clusters")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    kept = rows.where(_usable("vector", dims)).select("id", _whole("vector", scale).alias("vector"))
    centroids = np.array(first_centroids(kept, k, salt), np.int64).reshape(-1, dims)
    store_slices(kept, f"{folder}/slices", dims, width)
    stored = spark.read.parquet(f"{folder}/slices")
    if not len(centroids):
        return kept.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), []
    # dealt out once: each round only sends distances and cluster numbers
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slices = stored.drop("ids").repartition(parts, "block", "slice").persist(StorageLevel.DISK_ONLY)
    try:
        for _ in range(rounds):
            centroids = moved(slices, nearest(slices, centroids, width), centroids, width)
        ids = stored.where("slice = 0").select("block", "ids")
        final = nearest(slices, centroids, width).join(ids, "block")
        each = final.select(F.inline(F.arrays_zip("ids", "clusters", "distances"))).toDF("id", "cluster", "distance")
        each.withColumn("cluster", F.col("cluster").cast("int")).write.parquet(f"{folder}/assigned")
    finally:
        slices.unpersist()
    return spark.read.parquet(f"{folder}/assigned"), centroids.tolist()


def centroid_digest(centroid: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
