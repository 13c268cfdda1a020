"""Online auction bid reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import int_div
from tessera.operators.stats import describe_column, size_stats
from tessera.session import fresh_path
from tessera.sources.sinks import write_parquet
from tessera.sources.tables import read_table


def bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "auction_bids")


def activity_summary(bid_rows: DataFrame, key: str = "auctionid") -> DataFrame:
    """One row: total bids, distinct auctions, most and fewest bids on one
    auction and bids per auction truncated toward zero.  Two aggregation levels
    in one plan replace four separate actions."""
    per_auction = bid_rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    summary = per_auction.agg(
        F.sum("n").cast("bigint").alias("total_bids"),
        F.count(F.lit(1)).alias("auctions"),
        F.max("n").alias("max_bids"),
        F.min("n").alias("min_bids"),
    )
    return summary.withColumn("avg_bids", int_div("total_bids", "auctions").cast("bigint"))


def auction_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the bids as Parquet, then summarise bidding activity from the copy."""
    path = write_parquet(bids(spark, tables_dir), fresh_path(spark, "auction-bids"))
    return activity_summary(spark.read.parquet(path))


AUCTION_ACTIVITY_SUMMARY_SQL = """
WITH per AS (SELECT auctionid, count(*) AS n FROM auction_bids GROUP BY auctionid)
SELECT CAST(sum(n) AS BIGINT) AS total_bids, count(*) AS auctions, max(n) AS max_bids,
       min(n) AS min_bids, CAST(sum(n) // count(*) AS BIGINT) AS avg_bids FROM per
"""


def bids_per_auction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of bids per item type and auction."""
    return bids(spark, tables_dir).groupBy("item", "auctionid").agg(
        F.count(F.lit(1)).alias("bids"))


BIDS_PER_AUCTION_SQL = """
SELECT item, auctionid, count(*) AS bids FROM auction_bids GROUP BY item, auctionid
"""


def auction_bid_count_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest, mean and largest number of bids per item type and auction."""
    return size_stats(bids_per_auction(spark, tables_dir), "bids", "bids")


AUCTION_BID_COUNT_STATS_SQL = """
WITH per AS (SELECT item, auctionid, count(*) AS bids FROM auction_bids GROUP BY 1, 2)
SELECT min(bids) AS min_bids, avg(bids) AS avg_bids, max(bids) AS max_bids FROM per
"""


def bid_stats_per_auction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest, highest and mean bid per item type and auction."""
    return bids(spark, tables_dir).groupBy("item", "auctionid").agg(
        F.min("bid").alias("min_bid"),
        F.max("bid").alias("max_bid"),
        F.avg(F.col("bid").cast("double")).alias("avg_bid"),
    )


BID_STATS_PER_AUCTION_SQL = """
SELECT item, auctionid, min(bid) AS min_bid, max(bid) AS max_bid,
       avg(CAST(bid AS DOUBLE)) AS avg_bid
FROM auction_bids GROUP BY item, auctionid
"""


def auction_item_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item type: distinct auctions, bids, and bid rows whose final price
    exceeds 200.  Counted per (item, auction) first, so the distinct count needs
    no extra expansion of the input."""
    per_auction = bids(spark, tables_dir).groupBy("item", "auctionid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("price") > 200).alias("over"),
    )
    return per_auction.groupBy("item").agg(
        F.count(F.lit(1)).alias("auctions"),
        F.sum("n").cast("bigint").alias("bids"),
        F.sum("over").cast("bigint").alias("bids_over_200"),
    )


AUCTION_ITEM_OVERVIEW_SQL = """
SELECT item, count(DISTINCT auctionid) AS auctions, count(*) AS bids,
       count(*) FILTER (WHERE price > 200) AS bids_over_200
FROM auction_bids GROUP BY item
"""


def item_price_describe(spark: SparkSession, tables_dir: str, item: str = "console") -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of the final
    price over the bids on one item type."""
    rows = bids(spark, tables_dir).where(F.col("item") == item)
    return describe_column(rows, F.col("price")).select(
        "n", "mean", "stddev", F.col("min").alias("min_price"), F.col("max").alias("max_price"))


ITEM_PRICE_DESCRIBE_SQL = """
SELECT count(price) AS n, avg(CAST(price AS DOUBLE)) AS mean,
       stddev_samp(CAST(price AS DOUBLE)) AS stddev,
       min(CAST(price AS DOUBLE)) AS min_price, max(CAST(price AS DOUBLE)) AS max_price
FROM auction_bids WHERE item = 'console'
"""
