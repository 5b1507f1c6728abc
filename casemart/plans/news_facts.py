"""The news fact table: one row per news item, with the least and most liked categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from casemart.operators.joins import attach_totals, small_lookup_join
from casemart.sources.tables import keyed
from casemart.warehouse.layouts import NEWS_FACTS


def build_category_lookup(categories: DataFrame) -> DataFrame:
    return keyed(categories, "category_id", col("name").alias("category"))


def with_category(
    news: DataFrame, categories: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the name of each item's category as `category`."""
    return small_lookup_join(
        news, build_category_lookup(categories), "category_id", how, spread_by="id"
    )


def filter_by_known_admin(news: DataFrame, admins: DataFrame) -> DataFrame:
    admin_ids = keyed(admins, "admin_id")
    return small_lookup_join(news, admin_ids, "admin_id", "left_semi", spread_by="id")


def sum_likes_by_category(news: DataFrame, categories: DataFrame) -> DataFrame:
    """Sum `likes` per category name, merging duplicate names and omitting those with no news."""
    likes_by_id = news.groupBy("category_id").agg(F.sum("total_likes").alias("likes"))
    likes_with_names = likes_by_id.join(
        build_category_lookup(categories), "category_id"
    )
    return likes_with_names.groupBy("category").agg(F.sum("likes").alias("likes"))


def get_least_and_most_liked_categories(
    news: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return one row with the least and most liked categories, or none if no news has a category.

    Categories are ordered by likes, then name, with nulls first; the first and last are returned.
    """
    sort_key = struct("likes", "category")
    min_max_df = sum_likes_by_category(news, categories).agg(
        F.min(sort_key).alias("least"), F.max(sort_key).alias("most")
    )
    return min_max_df.filter(isnotnull("least")).selectExpr(
        "least.category AS least_followed_category",
        "least.likes AS least_followed_category_likes",
        "most.category AS most_followed_category",
        "most.likes AS most_followed_category_likes",
    )


def get_latest_created_at(news: DataFrame) -> DataFrame:
    return news.agg(F.max("created_at").alias("last_created_news"))


def compute_news_totals(news: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one row with the least and most liked categories and the latest creation time.

    The result is empty if no news item has a category.
    """
    return attach_totals(
        get_least_and_most_liked_categories(news, categories),
        get_latest_created_at(news),
    )


def with_news_totals(
    df: DataFrame, news: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add the global news totals to every row. The result is empty if there are no totals."""
    totals = compute_news_totals(news, categories).withColumn("has_totals", lit(True))
    return attach_totals(df, totals).filter("has_totals").drop("has_totals")


def build_news_facts(
    news: DataFrame, categories: DataFrame, admins: DataFrame
) -> DataFrame:
    """Build fact rows, without `updated_at`, for news whose author exists, categorized or not."""
    news_keys = keyed(filter_by_known_admin(news, admins), "news_id", "admin_id")
    return with_news_totals(news_keys, news, categories).select(
        *NEWS_FACTS.staged_schema.names
    )
