"""Mix document sources to target weights over equal output shards.

Built from DataFrame operations alone. Each source's documents are laid end to
end in a random order, again and again where its target exceeds its size, and
cut into blocks of equal word count. A splitting tree hands the blocks out:
the number of blocks that each source gives to a group of shards is divided
between the two halves of the group by drawing blocks without replacement, so
the counts follow the multivariate hypergeometric law and always add up. Each
shard then takes its own blocks of every source and shuffles them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups of documents whose words are summed before the running total; no source is ever in one task.
BUCKETS = 1024
BLOCKS_PER_SHARD = 32
#: Parts that each shard of the mixed documents is written in.
SLICES = 256


def text_size(text: str | Column = "text") -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources take the weights in turn, by code point with null last, and share
    the total size by weight. No target exceeds ``most_repeats`` times its
    source's size. What is cut off goes to the others by weight: with the sources
    in order of limit per weight, those at the front reach their limit and the
    rest share what is left.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((rank - 1) % len(weights) + 1).cast("int"))
    sizes = sizes.withColumn("weight", turn).withColumn("limit", (most_repeats * F.col("source_size")).cast("double"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    sizes = sizes.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    share = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return sizes.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(share * F.col("weight"))).drop("limit", "level", "full", "weight")


def shard_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Split each source's number of blocks among the shards.

    ``quotas`` has ``pool`` and ``blocks``; the result has a row per pool and
    shard. Every level of the tree draws the left half's share of all blocks.
    """
    nodes = quotas.select(F.lit(0).alias("low"), F.lit(shards).alias("high"), "pool", "blocks")
    while shards > 1:
        width = F.col("high") - F.col("low")
        middle = F.col("low") + F.floor(width / 2).cast("int")
        slots = nodes.select("*", F.explode(F.sequence(F.lit(1), F.col("blocks").cast("int"))).alias("slot")).where("blocks > 0")
        group = Window.partitionBy("low", "high")
        drawn = F.row_number().over(group.orderBy(F.xxhash64(F.lit(seed), "low", "high", "pool", "slot"), "pool", "slot"))
        goes_left = drawn * width <= F.count("*").over(group) * (middle - F.col("low"))
        halves = slots.select("pool", F.when(goes_left, F.col("low")).otherwise(middle).alias("low"), F.when(goes_left, middle).otherwise(F.col("high")).alias("high"))
        nodes = halves.groupBy("low", "high", "pool").agg(F.count("*").alias("blocks"))
        shards = (shards + 1) // 2
    return nodes.select("pool", F.col("low").alias("shard"), "blocks")


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3, shards: int = 16, seed: int = 0) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` and ``places``.

    ``places`` lists a shard for each copy that the mix takes; it is empty for
    documents left out and never longer than ``most_repeats``. A source's taken
    words differ from its target by at most half a document. Null and empty
    texts have size 0. Repeated rows count as separate documents. Columns of
    these names that the input has are replaced. The same input and seed give
    the same mix.
    """
    added = ["size", "source_size", "target", "places"]
    docs = docs.drop(*added)
    ticket = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.withColumns({"size": text_size(), "_ticket": ticket, "_pool": F.coalesce(F.concat(F.lit("s"), "source"), F.lit("n"))})
    sized = sized.withColumn("_bucket", F.pmod("_ticket", F.lit(BUCKETS)))

    buckets = sized.groupBy("_pool", "_bucket").agg(F.first("source").alias("source"), F.sum("size").alias("words"))
    sizes = buckets.groupBy("_pool").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, most_repeats)
    block = F.greatest(F.sum("source_size").over(Window.partitionBy()) / (shards * BLOCKS_PER_SHARD), F.lit(1.0))
    targets = targets.withColumn("_block", block)
    quotas = shard_quotas(targets.select(F.col("_pool").alias("pool"), F.ceil(F.col("target") / F.col("_block")).alias("blocks")), shards, seed)
    upto = F.sum("blocks").over(Window.partitionBy("pool").orderBy("shard"))
    ends = quotas.withColumn("upto", upto).groupBy("pool").agg(F.array_sort(F.collect_list(F.struct("upto", "shard"))).alias("_ends"))
    targets = targets.join(ends.withColumnRenamed("pool", "_pool"), "_pool", "left").drop("source")

    earlier = Window.partitionBy("_pool").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select("_pool", "_bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("_start"))
    order = Window.partitionBy("_pool", "_bucket").orderBy("_ticket", "doc_id", "size")
    laid = sized.join(starts.join(targets, "_pool"), ["_pool", "_bucket"])
    middle = F.col("_start") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    laps = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda lap: F.col("_middle") + lap * F.col("source_size"))
    taken = F.filter(laps, lambda at: at < F.col("target"))
    place = F.transform(taken, lambda at: F.element_at(F.filter("_ends", lambda end: end["upto"] > F.floor(at / F.col("_block"))), 1)["shard"])
    return laid.withColumn("_middle", middle).withColumn("places", place).select(*docs.columns, *added)


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3, shards: int = 16, seed: int = 0) -> DataFrame:
    """The mixed documents, copies included, dealt to shards and shuffled within each.

    A shard is written in ``SLICES`` random parts, so that none is a single task.
    """
    planned = plan_mix(docs, weights, most_repeats, shards, seed)
    copies = planned.select(*docs.columns, F.posexplode("places").alias("_copy", "_shard"))
    copies = copies.withColumn("_order", F.xxhash64(F.lit(seed + 1), "doc_id", "_copy"))
    slot = F.pmod(F.xxhash64("_order"), F.lit(SLICES))
    return copies.withColumn("_slice", slot).repartition("_shard", "_slice").sortWithinPartitions("_shard", "_slice", "_order").select(*docs.columns)
