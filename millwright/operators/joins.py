"""Skew-tolerant joins for data in which one machine can account for a large share of the rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.schemas import KEY, READING_ORDER
from millwright.session import (
    checkpoint_frame,
    get_shuffle_partitions,
    get_tuning_value,
)

# Expected number of sampled rows per full salt bucket. Sampling only affects partitioning, not the result.
_SAMPLES_PER_SALT_BUCKET = 50


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. The key columns come from `left`."""
    right_aliases = {key: f"matched_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    how: str = "inner",
    on: Sequence[str] = (KEY,),
    spread_by: Sequence[str] = READING_ORDER,
    fact_bytes: int = 256,
) -> DataFrame:
    """Join a large table to a per-machine dimension table, such as the scalers (inner and left joins only).

    The dimension grows with the fleet, so it is broadcast only if its estimated size is within the session's broadcast
    threshold; `fact_bytes` is an upper bound on the size of one dimension row, excluding its keys. Otherwise skewed
    keys are salted by `spread_by`. `dimension` is evaluated twice, so materialise it if it is expensive to compute.
    """
    on = list(on)
    if can_broadcast(dimension, on, fact_bytes):
        return df.join(F.broadcast(dimension), on, how)
    return join_salted(df, dimension, how, on, spread_by)


def join_salted(
    df: DataFrame,
    dimension: DataFrame,
    how: str,
    on: list[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Run a shuffle join that salts skewed keys and replicates their dimension rows to every salt bucket."""
    skewed_keys = F.broadcast(_find_skewed_keys(df, on))
    num_buckets = F.coalesce("lanes", F.lit(1))
    salted = df.join(skewed_keys, on, "left").withColumn(
        "lane", F.pmod(F.xxhash64(*spread_by), num_buckets)
    )
    replicated = dimension.join(skewed_keys, on, "left").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        salted.drop("lanes")
        .join(replicated.drop("lanes").hint("merge"), [*on, "lane"], how)
        .drop("lane")
    )


def upsert_range_partitioned(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `target` with null-safe key matching, and range-partition the result by `keys`.

    A single shuffle both matches and orders the keys. Target rows with a skewed key (caused by a stuck clock, for
    example) are salted by `spread_by`, and an update that replaces them is replicated to every salt bucket.
    """
    skewed_keys = F.broadcast(
        checkpoint_frame(_find_skewed_keys(target, keys, sampled=True))
    )
    num_buckets = F.coalesce("lanes", F.lit(1))
    is_new = F.col("is_new")
    old = null_safe_join(target, skewed_keys, keys, "left").withColumn(
        "lane", F.pmod(F.xxhash64(*keys, *spread_by), num_buckets)
    )
    new = null_safe_join(updates, skewed_keys, keys, "left").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    combined = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    has_new = F.max(is_new).over(Window.partitionBy(*keys, "lane"))
    flagged = combined.repartitionByRange(*keys, "lane").withColumn("has_new", has_new)
    return flagged.filter(~F.col("has_new") | (is_new & (F.col("lane") == 0))).select(
        target.columns
    )


def can_broadcast(dimension: DataFrame, on: Sequence[str], fact_bytes: int) -> bool:
    """Check whether the size of the keys plus `fact_bytes` per row is within the session's broadcast threshold."""
    threshold = (
        dimension.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold < 0:
        return False
    (estimated_bytes,) = dimension.agg(
        F.sum(F.octet_length(F.concat_ws("", *on)) + fact_bytes)
    ).first()
    return (estimated_bytes or 0) <= threshold


def _find_skewed_keys(
    df: DataFrame, on: Sequence[str], sampled: bool = False
) -> DataFrame:
    """Return the most frequent keys and their salt bucket counts (`lanes`).

    The limit is one key per shuffle partition, so any key it excludes has fewer rows than an average partition.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bucket_rows = get_tuning_value(df.sparkSession, "laneRows")
    if sampled and bucket_rows > _SAMPLES_PER_SALT_BUCKET:
        df = df.sample(_SAMPLES_PER_SALT_BUCKET / bucket_rows, seed=0)
        bucket_rows = _SAMPLES_PER_SALT_BUCKET
    top_keys = (
        df.groupBy(*on)
        .count()
        .filter(F.col("count") > bucket_rows)
        .orderBy(F.desc("count"), *on)
        .limit(num_partitions)
    )
    return top_keys.select(
        *on,
        F.least(F.ceil(F.col("count") / bucket_rows), F.lit(16 * num_partitions)).alias(
            "lanes"
        ),
    )
