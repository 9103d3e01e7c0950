"""Shared pieces of the streaming jobs: batch folders and latest-value views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Replace ``root/batch_id=N`` with ``df``: a replayed batch overwrites, never appends."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    full = schema + ", batch_id bigint"
    try:
        return spark.read.schema(full).option("basePath", root).parquet(root)
    except Exception as exc:  # nothing published yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def latest_per_key(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The value columns from the highest ``batch_id`` of each key (NULL keys included)."""
    picked = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return picked.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_available(query_builder, checkpoint: str, spark: SparkSession | None = None,
                  state_partitions: int | None = None):
    """Process everything available now and block until done (a refresh); returns the query.

    ``state_partitions`` sets the number of state-store partitions of a
    stateful query.  It only takes effect when the checkpoint is new; later
    runs keep the number recorded there.
    """
    previous = None
    if state_partitions and spark is not None:
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        if previous is not None:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    if query.exception() is not None:
        raise query.exception()
    return query


def ddl(schema) -> str:
    """A ``StructType`` as a DDL column list."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
