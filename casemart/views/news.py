"""Intermediate transformations used to build the news fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casemart.catalog import job
from casemart.defaults import RUN_DATE
from casemart.plans import news_facts
from casemart.sources.tables import keyed, read_table, read_tables
from casemart.warehouse.layouts import NEWS_FACTS
from casemart.warehouse.star import with_snapshot_timestamp


@job
def news_with_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return news items that have a matching category, along with the category name."""
    joined_df = news_facts.with_category(
        *read_tables(spark, source_dir, "news", "categories")
    )
    return joined_df.select("id", "category", "title", "total_likes")


@job
def news_with_admin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return news items whose author exists in the admins table."""
    matched_df = news_facts.filter_by_known_admin(
        *read_tables(spark, source_dir, "news", "admins")
    )
    return matched_df.select("admin_id", "id", "title")


@job
def news_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the keys of news items with a known admin, renamed by position to match the fact schema."""
    keys_df = news_with_admin(spark, source_dir).select("admin_id", "id")
    return keys_df.toDF(*NEWS_FACTS.schema.names[:2])


@job
def stamped_news_keys(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Add the snapshot timestamp to the news fact keys."""
    return with_snapshot_timestamp(news_fact_keys(spark, source_dir), run_date)


@job
def category_likes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum likes by category name."""
    return news_facts.sum_likes_by_category(
        *read_tables(spark, source_dir, "news", "categories")
    )


@job
def least_liked_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the category with the fewest likes, breaking ties by name ascending."""
    min_max_df = news_facts.get_least_and_most_liked_categories(
        *read_tables(spark, source_dir, "news", "categories")
    )
    return min_max_df.select("least_followed_category", "least_followed_category_likes")


@job
def most_liked_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the category with the most likes, breaking ties by name descending."""
    min_max_df = news_facts.get_least_and_most_liked_categories(
        *read_tables(spark, source_dir, "news", "categories")
    )
    return min_max_df.select("most_followed_category", "most_followed_category_likes")


@job
def last_created_news(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the creation timestamp of the latest news item."""
    return news_facts.get_latest_created_at(read_table(spark, source_dir, "news"))


@job
def news_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the single row of global aggregates shared by all news facts."""
    return news_facts.compute_news_totals(
        *read_tables(spark, source_dir, "news", "categories")
    )


@job
def news_with_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the global aggregates to every news item."""
    news_df, categories_df = read_tables(spark, source_dir, "news", "categories")
    return news_facts.with_news_totals(
        keyed(news_df, "news_id"), news_df, categories_df
    )
