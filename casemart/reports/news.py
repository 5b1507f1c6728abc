"""News popularity reports. Categories are grouped by name, with null names mapped to 'unknown'."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    desc_nulls_last,
    month,
    rank,
    try_divide,
    year,
    zeroifnull,
)

from casemart.catalog import job
from casemart.functions.times import month_start
from casemart.functions.vocabulary import UNKNOWN, is_deleted
from casemart.operators.groups import top_per_key
from casemart.plans.news_facts import build_category_lookup, with_category
from casemart.sources.tables import keyed, read_tables


@job
def category_likes_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each category's monthly likes, with its share, rank and month-over-month change."""
    news, categories = read_tables(spark, source_dir, "news", "categories")
    totals_by_id = news.groupBy(
        month_start("created_at").alias("created_month"), "category_id"
    ).agg(count("*").alias("news_items"), F.sum("total_likes").alias("likes"))
    monthly_totals = (
        totals_by_id.join(
            build_category_lookup(categories).fillna(UNKNOWN), "category_id"
        )
        .groupBy("created_month", "category")
        .agg(
            F.sum("news_items").alias("news_items"),
            zeroifnull(F.sum("likes")).alias("likes"),
        )
    )
    month_window = Window.partitionBy("created_month")
    month_index = year("created_month") * 12 + month("created_month")
    previous_month_window = (
        Window.partitionBy("category").orderBy(month_index).rangeBetween(-1, -1)
    )
    return monthly_totals.withColumns(
        {
            "share": try_divide("likes", F.sum("likes").over(month_window)),
            "likes_rank": rank().over(month_window.orderBy(desc("likes"))).cast("long"),
            "likes_change": col("likes") - F.sum("likes").over(previous_month_window),
        }
    )


@job
def top_news_per_category(
    spark: SparkSession, source_dir: str, places: int = 5
) -> DataFrame:
    """List the most liked news items of each category, with their authors."""
    news, categories, admins = read_tables(
        spark, source_dir, "news", "categories", "admins"
    )
    categorized_news = with_category(news.filter(~is_deleted()), categories).fillna(
        UNKNOWN, "category"
    )
    top_news = top_per_key(
        categorized_news,
        ["category"],
        [desc_nulls_last("total_likes"), asc("id")],
        places,
    )
    authors = keyed(admins, "admin_id", col("name").alias("admin_name"))
    return top_news.join(authors, "admin_id", "left").select(
        "category",
        "place",
        col("id").alias("news_id"),
        "title",
        "total_likes",
        "admin_name",
    )
