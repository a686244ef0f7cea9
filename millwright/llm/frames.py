"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Callable, Mapping, Sequence
from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.session import checkpoint_frame, get_tuning_value

BROADCAST_BYTES_SETTING = "spark.millwright.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Only this many of the most frequent join keys are salted. Any other key has less than 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 50_000


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def apply_preserving_columns(
    df: DataFrame,
    columns_by_alias: Mapping[str, str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a transform that filters or updates rows, and return exactly the original columns.

    The transform sees the columns in `columns_by_alias` under their aliases. All others get temporary names to avoid
    collisions.
    """
    aliases = {name.lower(): alias for alias, name in columns_by_alias.items()}
    temp_names = [
        aliases.get(name.lower(), f"_own{i}") for i, name in enumerate(df.columns)
    ]
    return transform(df.toDF(*temp_names)).select(temp_names).toDF(*df.columns)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave every other character unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if a lambda inside `body` references it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(size: Column, step: int = 1) -> Column:
    """Return the array equivalent of `range(0, size, step)`."""
    return F.when(size > 0, F.sequence(F.lit(0), size - 1, F.lit(step))).otherwise(
        F.array().cast("array<int>")
    )


def map_sliding_windows(
    values: Column, width: int, func: Callable[..., Column]
) -> Column:
    """Apply `func` to every sliding window of `width` consecutive array elements."""
    return bind_once(
        values,
        lambda array: F.transform(
            index_range(F.size(array) - (width - 1)),
            lambda start: func(*(F.get(array, start + i) for i in range(width))),
        ),
    )


def smallest(*values: Column) -> Column:
    """Return the minimum of one or more columns."""
    return F.least(*values) if len(values) > 1 else values[0]


def row_key(id_column: str, text_column: str) -> Column:
    """Hash id and text into a non-null key that distributes duplicate texts and distinguishes texts that share an id."""
    return F.xxhash64(F.col(id_column), F.col(text_column))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the size of `df`, serialized as JSON, is within the session's `BROADCAST_BYTES_SETTING`."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return size_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join, and add a broadcast hint only if it is small enough.

    Otherwise make it the build side of a shuffle hash join, which avoids sorting the texts on the other side.
    """
    checkpointed_df = checkpoint_frame(df)
    return (
        F.broadcast(checkpointed_df)
        if fits_broadcast(checkpointed_df)
        else checkpointed_df.hint("shuffle_hash")
    )


def lookup_join(
    df: DataFrame, keys: Sequence[Column], lookup_df: DataFrame, output_column: str
) -> DataFrame:
    """Add as `name` the last column of `facts`, whose other columns are a unique key. It is null without a match."""
    *key_names, value_name = (
        unique_column_name(df, f"fact{i}_") for i in range(len(lookup_df.columns))
    )
    join_conditions = [
        key == F.col(key_name) for key, key_name in zip(keys, key_names, strict=True)
    ]
    joined_df = df.join(lookup_df.toDF(*key_names, value_name), join_conditions, "left")
    return joined_df.withColumn(output_column, F.col(value_name)).drop(
        *key_names, value_name
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Inner join to `lookup_df`, salting skewed keys. Its `n_rows` column must hold each key's row count in `df`.

    Rows with a hot key are salted by a hash of `salt_by`, and the matching lookup rows are replicated for each salt.
    """
    salt_count = F.ceil(
        F.col("n_rows") / get_tuning_value(df.sparkSession, "laneRows")
    ).alias("lanes")
    hot_keys_df = (
        lookup_df.select(key, salt_count)
        .filter("lanes > 1")
        .distinct()
        .orderBy(F.desc("lanes"), key)
        .limit(MAX_SALTED_KEYS)
    )
    hot_keys_df = F.broadcast(hot_keys_df)
    n_salts = F.coalesce("lanes", F.lit(1))
    salted_df = df.join(hot_keys_df, key, "left").withColumn(
        "lane", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("lanes")
        .join(replicated_df.drop("lanes"), [key, "lane"])
        .drop("lane")
    )


def assign_span_groups(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a group id, `run`, shared by the overlapping or adjacent `[start, stop)` spans of each key."""
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn("opens", F.col("start") > previous_max_stop)
    return flagged_df.withColumn("run", F.count_if("opens").over(window)).drop("opens")


def merge_overlapping_spans(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent `[start, stop)` spans into one sorted `spans` array per document key."""
    span = F.struct(F.min("start").alias("start"), F.max("stop").alias("stop"))
    merged_df = (
        assign_span_groups(spans_df, keys).groupBy(*keys, "run").agg(span.alias("span"))
    )
    return merged_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def covered(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
