"""Connected components of the account-address graph.

Accounts and addresses are vertices; an edge joins an account to each address
it used.  Labels start as the account's own name and spread as minimums:
each address takes the smallest label of its accounts, then each account the
smallest label of its addresses, and then the label of its label (pointer
jumping, so long chains shrink by half each round), until no label changes.  Every round is a
pair of joins and grouped minimums over the distinct edges (map-side combined,
so a scanner address with thousands of accounts is not one task), and the
labels are checkpointed to the shared checkpoint folder each round to keep
the plan short.  The result depends only on the fixed point, not on how many
rounds it took.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.config import ensure_checkpoint_dir


def _known(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "-") & (F.col(col) != "")


def user_ip_components(curated: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(curated.sparkSession)
    edges = curated.where(_known("user_name") & _known("src_ip")).select("user_name", "src_ip").distinct()
    edges = edges.checkpoint(eager=True)
    labels = edges.select("user_name", F.col("user_name").alias("label")).distinct()
    while True:  # labels only fall, so this ends
        ip_label = edges.join(labels, "user_name").groupBy("src_ip").agg(F.min("label").alias("label"))
        spread = edges.join(ip_label, "src_ip").groupBy("user_name").agg(F.min("label").alias("label"))
        # pointer jumping: a label is itself an account, so take its label too; chains halve each round
        hop = spread.select(F.col("user_name").alias("_l"), F.col("label").alias("_ll"))
        new_labels = spread.join(hop, spread["label"] == hop["_l"], "left").select(
            "user_name", F.least(F.col("label"), F.coalesce(F.col("_ll"), F.col("label"))).alias("label")
        ).checkpoint(eager=True)
        changed = new_labels.join(labels.withColumnRenamed("label", "_old"), "user_name").where(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = new_labels
        if changed == 0:
            break
    sizes_users = labels.groupBy("label").agg(F.count(F.lit(1)).alias("users"))
    sizes_ips = edges.join(labels, "user_name").select("label", "src_ip").distinct().groupBy("label").agg(
        F.count(F.lit(1)).alias("ips")
    )
    return labels.join(sizes_users, "label").join(sizes_ips, "label").select(
        "user_name", F.col("label").alias("component_id"), "users", "ips"
    )
