"""Skew detection: find the hot keys that have too many rows for one task.

The result only affects how work is partitioned. Operators return the same rows whichever keys are
marked hot, so a sample is enough, and it may come from a cheaper DataFrame with the same keys.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when, xxhash64

MIN_ROWS_CONFIG_KEY = "spark.casemart.hotKey.minRows"
"""Session setting: keys with no more rows than this are never split."""

DEFAULT_MIN_ROWS = 10_000
SAMPLED_ROWS_AT_THRESHOLD = 100
SPLITS_PER_PARTITION = 4
MAX_SPLITS = 8192
SAMPLE_SEED = 17


@dataclass(frozen=True)
class HotKeys:
    """The split count per hot key hash (`pieces`) and the target rows per split (`piece_rows`)."""

    pieces: Mapping[int, int] = field(default_factory=dict)
    piece_rows: int = DEFAULT_MIN_ROWS

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def contains(self, *keys: str) -> Column:
        """Return whether a row's key is hot."""
        return _hash_in(keys, self.pieces)

    def pieces_of(self, *keys: str) -> Column:
        """Return the split count for a row's key, rounded up to a power of two, or 1 if not hot."""
        hashes_by_splits = defaultdict(list)
        for key_hash, num_splits in self.pieces.items():
            hashes_by_splits[1 << (num_splits - 1).bit_length()].append(key_hash)
        cases = (
            when(_hash_in(keys, hashes), splits)
            for splits, hashes in hashes_by_splits.items()
        )
        return coalesce(*cases, lit(1))


def _hash_in(keys: Iterable[str], hashes: Iterable[int]) -> Column:
    """Build the IN predicate as SQL text, so thousands of hashes reach the JVM in one call."""
    columns = ", ".join(f"`{key}`" for key in keys)
    return expr(f"xxhash64({columns}) IN ({', '.join(map(str, hashes))})")


def find_hot_keys(df: DataFrame, *keys: str) -> HotKeys:
    """Estimate which keys hold more than a quarter of an average shuffle partition.

    The table is modelled as at most `MAX_SPLITS` equal splits. At most that many keys can exceed
    the split size, so the result is bounded regardless of data volume.
    """
    conf = df.sparkSession.conf
    min_rows = int(conf.get(MIN_ROWS_CONFIG_KEY, str(DEFAULT_MIN_ROWS)))
    num_splits = min(
        SPLITS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")), MAX_SPLITS
    )
    fraction = min(1.0, SAMPLED_ROWS_AT_THRESHOLD / min_rows)

    top_key_counts = (
        df.select(xxhash64(*keys).alias("key_hash"))
        .sample(fraction, SAMPLE_SEED)
        .rollup("key_hash")
        .count()
        .filter(col("count") > min_rows * fraction)
        .orderBy(desc("count"))
        .take(num_splits + 1)
    )
    estimated_sizes = {key_hash: count / fraction for key_hash, count in top_key_counts}
    total_rows = estimated_sizes.pop(None, 0)
    rows_per_split = max(min_rows, math.ceil(total_rows / num_splits))
    splits_by_hash = {
        key_hash: math.ceil(size / rows_per_split)
        for key_hash, size in estimated_sizes.items()
    }
    return HotKeys(
        {key_hash: count for key_hash, count in splits_by_hash.items() if count > 1},
        rows_per_split,
    )
