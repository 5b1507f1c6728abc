"""Classify news and complaints into the same categories so that they can be compared."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, lower

from casemart.catalog import job
from casemart.defaults import TRAINING_END
from casemart.functions.text import words
from casemart.functions.times import in_date_range
from casemart.learning.features import terms_of, vectorizer
from casemart.plans.news_facts import with_category
from casemart.runtime import cached
from casemart.sources.tables import read_tables


@job
def classify_by_news_category(
    spark: SparkSession, source_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict a news category for newer news and all complaints with a naive Bayes text classifier.

    The model is trained on the titles of news created before `training_end`.
    """
    news, categories, complaints = read_tables(
        spark, source_dir, "news", "categories", "complaints"
    )
    news = with_category(news, categories, "left").withColumn(
        "known_category", lower("category")
    )
    complaints = complaints.withColumn("known_category", lit(None).cast("string"))
    is_new = in_date_range("created_at", training_end)
    inference_df = _extract_text_features(news.filter(is_new), "news", "title").union(
        _extract_text_features(complaints, "complaints", "description")
    )

    with cached(
        _extract_text_features(
            news.filter(~is_new & isnotnull("category")), "news", "title"
        )
    ) as train_df:
        if train_df.isEmpty():
            scored_df, category = inference_df, lit(None).cast("string")
        else:
            indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(
                train_df
            )
            stages = [vectorizer(), NaiveBayes(modelType="complement")]
            scored_df = (
                Pipeline(stages=stages)
                .fit(indexer.transform(train_df))
                .transform(inference_df)
            )
            category = lit(indexer.labels)[col("prediction").cast("int")]
    return scored_df.select(
        "source_table", "row_id", "known_category", category.alias("predicted_category")
    )


def _extract_text_features(df: DataFrame, table_name: str, text_col: str) -> DataFrame:
    return df.filter(col(text_col).rlike("[A-Za-z]")).select(
        lit(table_name).alias("source_table"),
        col("id").cast("string").alias("row_id"),
        "known_category",
        terms_of(words(text_col)).alias("terms"),
    )
