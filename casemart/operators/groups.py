"""Per-group row selection. Each operator prunes groups before the shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `place`.

    Filtering directly on the row number lets Spark plan a partial `WindowGroupLimit`: each input
    partition shuffles at most `limit` rows per key, regardless of skew.
    This applies to limits up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("place", row_number).filter(col("place") <= limit)
    return top_rows.withColumn("place", col("place").cast("long"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Tied rows should be exact duplicates."""
    return top_per_key(df, keys, [desc(column) for column in order_by], 1).drop("place")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
