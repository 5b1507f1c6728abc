"""Joins that keep partitions balanced when join keys are skewed.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
Most lookups here are aggregates on the join key, which AQE does not split, so hot keys are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from casemart.operators.groups import top_per_key
from casemart.operators.ordered import OrderedGroups, last_known, next_known
from casemart.operators.skew import HotKeys, find_hot_keys

BROADCAST_LIMIT_SETTING = "spark.casemart.broadcast.maxBytes"
"""Session config key for the maximum measured size, in bytes, of a broadcast lookup."""

DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Salts hash to arbitrary partitions, so several per chunk are needed for an even distribution.
SALTS_PER_CHUNK = 8


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `df` to a `lookup` of any size that has only a few rows per key, salting hot keys.

    Rows with a hot key are salted by the hash of `spread_by`, a column that varies within the key.
    The matching lookup rows are replicated once per salt, and more frequent keys get more salts.
    Pass `hot` if the hot keys are already known or are cheaper to sample from another DataFrame.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined as {how!r}")
    if (
        df.schema[key].dataType.simpleString()
        != lookup.schema[key].dataType.simpleString()
    ):
        raise TypeError(f"{key} must have the same type on both sides")
    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        return df.join(lookup, key, how)
    n_salts = (hot.pieces_of(key) - 1) * SALTS_PER_CHUNK + 1
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), n_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def small_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner", *, spread_by: str
) -> DataFrame:
    """Broadcast `lookup` if its measured size is within the limit, otherwise use a salted join."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    lookup_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if lookup_bytes <= max_bytes:
        return df.join(broadcast(lookup), key, how)
    return lookup_join(df, lookup, key, how, spread_by=spread_by)


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of the single-row `totals` to every row, or nulls if `totals` is empty.

    Uses a scalar subquery, which is computed once and avoids a join.
    """
    with_totals = df.withColumn(
        "_totals", totals.select(struct(*totals.columns)).scalar()
    )
    return with_totals.select(*df.columns, "_totals.*")


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    *,
    row_order: tuple[str, str],
    version_order: tuple[str, str],
    name: str,
    forward: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the latest version of each row's key at or before its timestamp, as the struct `name`.

    With `forward`, use the earliest version at or after that timestamp. `row_order` and
    `version_order` each name a timestamp column and an integer tiebreaker. Both sides are unioned
    into one timeline per key and versions are forward- or backfilled along it, so each row matches
    at most one version.
    """
    row_time, row_tiebreaker = row_order
    version_time, version_tiebreaker = version_order
    sort_fn, fill_fn = (asc, next_known) if forward else (desc, last_known)
    deduplicated_versions = top_per_key(
        versions.dropna(subset=key),
        [key, version_time],
        [sort_fn(version_tiebreaker)],
        1,
    )
    version_struct = struct(*(column for column in versions.columns if column != key))
    # On equal timestamps, `_side` puts the version first in the fill direction so that it matches.
    version_events = deduplicated_versions.select(
        key,
        col(version_time).alias("_at"),
        lit(1 if forward else -1).alias("_side"),
        version_struct.alias("_version"),
    )
    row_events = df.withColumns({"_at": col(row_time), "_side": lit(0)})
    hot = (
        find_hot_keys(df.select(key).union(versions.select(key)), key)
        if hot is None
        else hot
    )
    events = row_events.unionByName(version_events, allowMissingColumns=True)
    timeline = OrderedGroups.of(events, [key], ["_at", "_side", row_tiebreaker], hot)
    matched = timeline.with_columns(**{name: fill_fn(col("_version"))}).rows
    return matched.filter("_side = 0").select(*df.columns, name)
