"""Builders for the five dimensions. Soft-deleted rows are retained with their `deleted_at`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from casemart.functions.phones import is_local, parse_phone_number
from casemart.functions.times import in_date_range
from casemart.functions.vocabulary import warehouse_id
from casemart.plans.news_facts import with_category
from casemart.sources.tables import read_for_load
from casemart.warehouse.layouts import (
    DIM_ADMINS,
    DIM_COMPLAINTS,
    DIM_NEWS,
    DIM_STEPS,
    DIM_USERS,
    TableLayout,
)
from casemart.warehouse.validation import LoadRefused, conform_to_schema


def filter_valid_phones(accounts: DataFrame, strict: bool = False) -> DataFrame:
    """Return the accounts that have a valid phone number, with the number parsed as an integer.

    Accounts with a missing or foreign number are always dropped. Those with an unparseable local
    number are dropped too, unless `strict` is set, which raises `LoadRefused` instead.
    """
    parsed_phone = parse_phone_number("telephone_number")
    if strict and (
        invalid_count := accounts.filter(
            is_local("telephone_number") & parsed_phone.isNull()
        ).count()
    ):
        raise LoadRefused(
            f"{invalid_count} local phone numbers do not convert to an integer"
        )
    return accounts.withColumn("telephone_number", parsed_phone).filter(
        isnotnull("telephone_number")
    )


def build_dim_complaints(complaints: DataFrame) -> DataFrame:
    return conform_to_schema(
        complaints.withColumn("id", warehouse_id("id")), DIM_COMPLAINTS.schema
    )


def build_dim_steps(steps: DataFrame) -> DataFrame:
    return conform_to_schema(
        steps.withColumn("complaint_id", warehouse_id("complaint_id")), DIM_STEPS.schema
    )


def build_dim_users(users: DataFrame, strict_phones: bool = False) -> DataFrame:
    return conform_to_schema(
        filter_valid_phones(users, strict_phones), DIM_USERS.schema
    )


def build_dim_admins(admins: DataFrame, strict_phones: bool = False) -> DataFrame:
    return conform_to_schema(
        filter_valid_phones(admins, strict_phones), DIM_ADMINS.schema
    )


def build_dim_news(news: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the news dimension with category names, dropping items with no matching category."""
    return conform_to_schema(with_category(news, categories), DIM_NEWS.schema)


def build_dimension(
    spark: SparkSession,
    source_dir: str,
    layout: TableLayout,
    first_day: date | None = None,
    last_day: date | None = None,
    strict_phones: bool = False,
) -> DataFrame:
    """Build a dimension from the source rows last updated within a date range."""
    changed_df = read_for_load(spark, source_dir, layout.name).filter(
        in_date_range("updated_at", first_day, last_day)
    )
    builders = {
        DIM_COMPLAINTS: lambda: build_dim_complaints(changed_df),
        DIM_STEPS: lambda: build_dim_steps(changed_df),
        DIM_USERS: lambda: build_dim_users(changed_df, strict_phones),
        DIM_ADMINS: lambda: build_dim_admins(changed_df, strict_phones),
        DIM_NEWS: lambda: build_dim_news(
            changed_df, read_for_load(spark, source_dir, "categories")
        ),
    }
    return builders[layout]()
