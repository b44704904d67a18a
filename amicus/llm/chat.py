"""Training text from logged conversations that were saved again after every turn.

A log that snapshots a growing conversation holds all its beginnings beside the whole. Rolling
hashes over the turns tell which conversations are a beginning of a longer one, or equal to
another; anti-joins leave the longest, and these are rendered with role marks.

Turns are numbered and hashed with running sums over ranges of sorted rows, with the sums of
earlier ranges carried over, so that one huge conversation is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amicus.llm.storage import staged

PREFIX = ["position", "hash_1", "hash_2", "hash_3", "hash_4"]


def _running(rows: DataFrame, sums: dict[str, Column], order: list[str]) -> DataFrame:
    """Add running sums per conversation, this row included; ``range_no`` follows the order."""
    local = Window.partitionBy("range_no", "conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    valued = rows.withColumns({f"{n}_value": c for n, c in sums.items()})
    carried = (valued.groupBy("range_no", "conv_id").agg(*[F.sum(f"{n}_value").alias(f"{n}_total") for n in sums])
               .select(F.col("range_no").alias("carried_range"), F.col("conv_id").alias("carried_id"),
                       *[F.coalesce(F.sum(f"{n}_total").over(earlier), F.lit(0)).alias(f"{n}_before") for n in sums]))
    same = (F.col("range_no") == F.col("carried_range")) & F.col("conv_id").eqNullSafe(F.col("carried_id"))
    return (valued.withColumns({f"{n}_here": F.sum(f"{n}_value").over(local) for n in sums})
            .join(carried, same).select(*rows.columns, *[(F.col(f"{n}_here") + F.col(f"{n}_before")).alias(n)
                                                         for n in sums]))


def turn_prefixes(conversations: DataFrame) -> DataFrame:
    """Every turn with its position from 1, the hash of all turns up to it, and their length.

    Rows equal in all of ``conv_id``, ``turn``, ``role`` and ``text`` count once. Turns follow
    ``turn``, null first, then role and text. Rows without ``conv_id`` form one conversation.
    """
    order = ["turn", "role", "text"]
    turns = conversations.select("conv_id", *order).distinct()
    ranged = turns.repartitionByRange("conv_id", *order).withColumn("range_no", F.spark_partition_id())
    numbered = _running(staged(ranged, "turns"), {"position": F.lit(1).cast("long")}, order)

    def halves(seed: int) -> list[Column]:
        h = F.xxhash64(F.lit(seed), "position", F.isnull("role"), "role", F.isnull("text"), "text")
        return [h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32)]

    sums = dict(zip(PREFIX[1:], [*halves(1), *halves(2)], strict=True))
    sums["chars"] = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    return staged(_running(numbered, sums, ["position"]), "prefixes")


def longest_conversations(prefixes: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that no longer one begins with; of equal ones the smallest."""
    lengths = prefixes.groupBy("conv_id").agg(F.max("position").alias("n_turns")) \
        .withColumnRenamed("conv_id", "whole_id")
    ended = prefixes.select("conv_id", *PREFIX).join(lengths, F.col("conv_id").eqNullSafe(F.col("whole_id")))
    whole = ended.where("position = n_turns").groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"))
    beginnings = ended.where("position < n_turns").select(*PREFIX).distinct()
    return whole.join(beginnings, PREFIX, "left_anti").select("conv_id", F.col("position").alias("n_turns"))


def render_conversations(conversations: DataFrame, part_chars: int = 1 << 20) -> DataFrame:
    """``conv_id``, ``n_turns``, ``part`` and ``text`` of each conversation that is no beginning of another.

    A turn is rendered as ``<|role|>``, a line break, its text and ``<|end|>``; a null role reads
    ``unknown`` and a null text is empty. A conversation of more than ``part_chars`` characters
    comes in several parts, numbered from 0, cut between turns. Other columns are ignored.
    """
    prefixes = turn_prefixes(conversations)
    longest = longest_conversations(prefixes).withColumnRenamed("conv_id", "whole_id")
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"),
                    F.coalesce("text", F.lit("")), F.lit("<|end|>\n"))
    before = F.col("chars") - F.coalesce(F.length("text"), F.lit(0))
    turns = prefixes.join(longest, F.col("conv_id").eqNullSafe(F.col("whole_id"))).select(
        "conv_id", "n_turns", F.floor(before / part_chars).cast("int").alias("part"),
        F.struct("position", line.alias("line")).alias("turn"))
    in_order = F.array_sort(F.collect_list("turn"))
    return turns.groupBy("conv_id", "n_turns", "part").agg(F.array_join(in_order["line"], "").alias("text"))
