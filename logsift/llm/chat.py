"""Chat formatting: keep the longest snapshot of each logged conversation and render it.

Chat services often log the whole conversation again after every turn, so one
dialogue appears as many conversations, each a prefix of the next.  Every turn
gets a rolling hash of the conversation up to and including it.  A
conversation whose full hash is also the hash of a shorter part of another one
is only a snapshot, and an anti-join removes it.  What is left is rendered for
training.

The rolling hash is the exclusive-or of one 64-bit hash per turn (two
independent ones, 128 bits in all), and each turn's hash covers its number, so
order matters.  Exclusive-or can be summed per block of turns first: a
conversation with a third of all turns is hashed by many tasks.

Odd rows: turns that are repeated as a whole count once.  Different turns with
the same number stand together, ordered by role and text.  A NULL number comes
last.  A NULL conversation id is an id like any other.  NULL roles render as
``unknown`` and NULL texts as empty, but they hash differently from those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAST_TURN = 2**63 - 1


def _hashes() -> list[Column]:
    given = [F.coalesce(F.col("role"), F.lit("")), F.col("role").isNull(),
             F.coalesce(F.col("text"), F.lit("")), F.col("text").isNull()]
    return [F.xxhash64(F.lit(salt), F.col("turn"), *given) for salt in (1, 2)]


def _turns(conversations: DataFrame, block_turns: int) -> DataFrame:
    first, second = _hashes()
    return (
        conversations.select("conv_id", F.coalesce(F.col("turn").cast("bigint"), F.lit(LAST_TURN)).alias("turn"), "role", "text")
        .distinct()
        .withColumns({"block": F.floor(F.col("turn") / F.lit(block_turns)).cast("bigint"), "h1": first, "h2": second})
    )


def _blocks(turns: DataFrame) -> DataFrame:
    """Per block of turns: hash and count of all earlier blocks, and of the whole conversation."""
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    totals = turns.groupBy("conv_id", "block").agg(
        F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"), F.count(F.lit(1)).alias("n")
    )
    return totals.select(
        "conv_id", "block",
        *[F.coalesce(F.bit_xor(x).over(before), F.lit(0)).alias(f"before_{x}") for x in ("x1", "x2")],
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before_n"),
        *[F.bit_xor(x).over(whole).alias(f"all_{x}") for x in ("x1", "x2")],
        F.sum("n").over(whole).alias("all_n"),
    )


def _inner_prefixes(turns: DataFrame, blocks: DataFrame) -> DataFrame:
    """Length and hash of every part of a conversation that ends before its last turn, each once."""
    so_far = Window.partitionBy("conv_id", "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, 0)
    rolling = turns.select(
        "conv_id", "block",
        *[F.bit_xor(h).over(so_far).alias(h) for h in ("h1", "h2")], F.count(F.lit(1)).over(so_far).alias("n"),
    )
    b = blocks.withColumnsRenamed({"conv_id": "b_conv", "block": "b_block"})
    return (
        rolling.join(b, rolling["conv_id"].eqNullSafe(b["b_conv"]) & (rolling["block"] == b["b_block"]))
        .select(
            (F.col("n") + F.col("before_n")).alias("n"),
            F.col("h1").bitwiseXOR(F.col("before_x1")).alias("x1"),
            F.col("h2").bitwiseXOR(F.col("before_x2")).alias("x2"),
            "all_n",
        )
        .where(F.col("n") < F.col("all_n"))
        .select("n", "x1", "x2")
        .distinct()
    )


def maximal_conversations(conversations: DataFrame, block_turns: int = 256) -> DataFrame:
    """Ids of the conversations that are no prefix of another one (``conv_id``, ``n_turns``).

    Of equal conversations the smallest id stays.
    """
    turns = _turns(conversations, block_turns)
    blocks = _blocks(turns)
    whole = (
        blocks.groupBy("all_n", "all_x1", "all_x2")
        .agg(F.min("conv_id").alias("conv_id"))
        .withColumnsRenamed({"all_n": "n", "all_x1": "x1", "all_x2": "x2"})
    )
    return whole.join(_inner_prefixes(turns, blocks), ["n", "x1", "x2"], "left_anti").select(
        "conv_id", F.col("n").alias("n_turns")
    )


def format_chats(conversations: DataFrame, block_turns: int = 256) -> DataFrame:
    """Render the maximal conversations with one marked-up block per turn.

    A conversation becomes one row for each ``block_turns`` turn numbers
    (``part``, from 0), so no row grows with the length of a conversation; the
    texts of its parts joined in order are the whole conversation.

    Columns: conv_id, part, n_turns (of the whole conversation), text.
    """
    kept = maximal_conversations(conversations, block_turns).withColumnRenamed("conv_id", "kept_id")
    turns = _turns(conversations, block_turns)
    rendered = F.transform(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))),
        lambda t: F.concat(
            F.lit("<|im_start|>"), F.coalesce(t["role"], F.lit("unknown")), F.lit("\n"),
            F.coalesce(t["text"], F.lit("")), F.lit("<|im_end|>\n"),
        ),
    )
    parts = Window.partitionBy("conv_id").orderBy("block")
    return (
        turns.join(kept, turns["conv_id"].eqNullSafe(kept["kept_id"]))
        .groupBy("conv_id", "n_turns", "block")
        .agg(F.array_join(rendered, "").alias("text"))
        .select("conv_id", (F.row_number().over(parts) - 1).cast("bigint").alias("part"), "n_turns", "text")
    )
