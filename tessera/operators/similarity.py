"""Items that the same users like."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import lookup_join

# Items are counted against each other in blocks of about this many.
PART_ITEMS = 1000


def shared_users(likes: DataFrame, part_items: int = PART_ITEMS) -> DataFrame:
    """``(item, other, shared)``: users of both items, once for each pair that has any.

    ``likes`` holds distinct ``(user, item)`` rows.  Items are dealt into blocks, and
    one task counts all pairs between two blocks.  So its memory is bounded by the
    blocks, however many items and users there are, and no pairs are shuffled.
    """
    blocks = max(1, -(-likes.select("item").distinct().count() // part_items))
    lists = likes.groupBy("user", F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block")).agg(F.collect_list("item").alias("items"))
    others = lists.select("user", F.col("block").alias("other_block"), F.col("items").alias("others"))
    met = lists.join(others, "user").where("block <= other_block").select("block", "other_block", "items", "others")
    pairs = met.repartition(blocks * (blocks + 1) // 2, "block", "other_block") \
        .select("block", "other_block", F.explode("items").alias("item"), "others") \
        .select("block", "other_block", "item", F.explode("others").alias("other"))
    return pairs.where("block < other_block OR item < other").groupBy("block", "other_block", "item", "other") \
        .agg(F.count(F.lit(1)).alias("shared")).select("item", "other", "shared")


def similar_items(likes: DataFrame, k: int, part_items: int = PART_ITEMS) -> DataFrame:
    """Each item's ``k`` most similar others: ``(item, rank, other, shared, similarity)``.

    Similarity is the number of users who like both items over those who like at least
    one.  Ties go to the pair with more shared users, then to the smaller item.
    """
    users = likes.groupBy("item").agg(F.count(F.lit(1)).alias("users"))
    # Items carry their number of users along, so that the many pairs needn't look it up.
    counted = lookup_join(likes, users, "item", "inner").select("user", F.struct("item", "users").alias("item"))
    pairs = shared_users(counted, part_items)
    similarity = F.col("shared") / (F.col("item.users") + F.col("other.users") - F.col("shared"))
    both = pairs.select("shared", similarity.alias("similarity"), F.explode(F.array(
        F.struct(F.col("item.item").alias("item"), F.col("other.item").alias("other")),
        F.struct(F.col("other.item").alias("item"), F.col("item.item").alias("other")))).alias("pair"))
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), F.desc("shared"), F.asc("other"))
    return both.select("pair.*", "shared", "similarity").withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= k).select("item", "rank", "other", "shared", "similarity")
