"""Chat formatting with deduplication of cumulative snapshots, using only Spark SQL functions.

A service that logs every request stores the same conversation many times, each snapshot one exchange longer. Training
on all snapshots would repeat the early turns, so only conversations that are not a prefix of another are rendered.

Conversations are processed in blocks of consecutive turns, so no task has to hold a very long conversation, even if
all its rows have the same turn number.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millwright.llm.frames import broadcast_if_small
from millwright.operators.joins import join_dimension
from millwright.session import checkpoint_frame

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"

_BLOCK_KEY = ["conv_id", "block"]
_MAX_TURN = 2**63 - 1
# Prefixes are compared by two independent 64-bit hashes and their length.
_HASH_COLUMNS = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, `after_role`, text, `closing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    learned_role: str = "assistant"


CHATML = ChatTemplate()


def format_chats(
    turns: DataFrame, template: ChatTemplate = CHATML, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Render the maximal conversations in a log with the columns `conv_id`, `turn`, `role` and `text`.

    Returns one row per part of about `part_turns` turns, which is nearly always one row per conversation. The columns
    are `conv_id`, `part_no` (1-based), `n_parts`, `n_copies` (the number of identical logged conversations), `n_turns`,
    `text`, `learned_spans` (the `[start, stop)` character spans of the template's `learned_role`, including closing
    markers) and `quotes_marks`, which flags that a turn contains template markers and could be read as several turns.

    Conversations are compared by their ordered roles and texts, ignoring the turn numbers themselves. Among duplicates,
    the smallest id is kept. Duplicate rows count once. Distinct rows with the same turn number are all kept, ordered by
    hash, and null turn numbers sort last. A null role becomes `unknown` and a null text becomes empty. Rows with a null
    `conv_id` are dropped. Other columns are ignored, and texts are never truncated or escaped.
    """
    blocked_turns = _assign_blocks(_clean_turns(turns, part_turns), part_turns)
    maximal_turns = blocked_turns.join(
        broadcast_if_small(
            _find_maximal_conversation_blocks(blocked_turns, part_turns)
        ),
        _BLOCK_KEY,
    )
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", F.hex("digest"), "role", "text"))
    ).alias("turns")
    parts = maximal_turns.groupBy("conv_id", "part_no", "n_parts", "n_copies").agg(
        sorted_turns
    )
    return parts.select(
        "conv_id",
        "part_no",
        "n_parts",
        "n_copies",
        F.size("turns").alias("n_turns"),
        F.array_join(
            F.transform("turns", lambda turn: _render_turn(turn, template)), ""
        ).alias("text"),
        _compute_loss_spans(F.col("turns"), template).alias("learned_spans"),
        F.exists(
            "turns", lambda turn: _contains_template_markers(turn, template)
        ).alias("quotes_marks"),
    )


def _clean_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN))
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = F.coalesce("text", F.lit(""))
    return turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.floor(turn / part_turns).alias("stretch"),
        turn.alias("turn"),
        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )


def _assign_blocks(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add a `block` column that increases with `turn` and `digest`, with at most about `2 * part_turns` rows per block.

    Each bucket of turn numbers (`stretch`) is one block unless ties make it skewed. Digests are uniformly distributed,
    so a row's digest approximates its rank among its ties, and a skewed bucket can be split without sorting it.
    """
    bucket_key = ["conv_id", "stretch"]
    is_skewed = F.col("count") > 2 * part_turns
    if turns.groupBy(bucket_key).count().filter(is_skewed).isEmpty():
        return turns.withColumnRenamed("stretch", "block")
    turns = turns.distinct()
    bucket_window = Window.partitionBy(bucket_key)
    turn_counts = turns.groupBy(*bucket_key, "turn").agg(F.count("*").alias("n_tied"))
    turn_counts = turn_counts.withColumns(
        {
            "n_before": F.sum("n_tied").over(bucket_window.orderBy("turn"))
            - F.col("n_tied"),
            "count": F.sum("n_tied").over(bucket_window),
        }
    )
    skewed_counts = checkpoint_frame(
        turn_counts.filter(is_skewed).select("conv_id", "turn", "n_before", "n_tied")
    )
    digest_quantile = (
        F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("double") / 2**48
    )
    sub_bucket = F.coalesce(
        F.floor((F.col("n_before") + digest_quantile * F.col("n_tied")) / part_turns),
        F.lit(0),
    )
    joined = join_dimension(
        turns, skewed_counts, "left", on=["conv_id", "turn"], spread_by=["digest"]
    )
    return joined.withColumn(
        "block", F.struct("stretch", sub_bucket.alias("piece"))
    ).drop("stretch", "n_before", "n_tied")


def _find_maximal_conversation_blocks(turns: DataFrame, part_turns: int) -> DataFrame:
    """Return the blocks of conversations that neither prefix a longer one nor duplicate one with a smaller id."""
    prefixes = checkpoint_frame(_compute_prefix_hashes(turns))
    fingerprint_key = ["position", *_HASH_COLUMNS]
    duplicate_groups = prefixes.filter("is_last").groupBy(*fingerprint_key)
    deduplicated = duplicate_groups.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    maximal = deduplicated.join(
        prefixes.filter("NOT is_last").select(fingerprint_key).distinct(),
        fingerprint_key,
        "left_anti",
    )
    blocks = prefixes.groupBy(*_BLOCK_KEY).agg(
        F.floor((F.min("position") - 1) / part_turns).alias("part")
    )
    conversation_window = Window.partitionBy("conv_id")
    return (
        blocks.join(maximal.select("conv_id", "n_copies"), "conv_id")
        .withColumn("part_no", F.dense_rank().over(conversation_window.orderBy("part")))
        .withColumn("n_parts", F.max("part_no").over(conversation_window))
        .drop("part")
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's `position` and prefix hash, the cumulative XOR of the (position, digest) hashes up to it."""
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("turn", "digest")
    distinct_turns = turns.select(*_BLOCK_KEY, "turn", "digest").distinct()
    block_sizes = distinct_turns.groupBy(*_BLOCK_KEY).agg(F.count("*").alias("size"))
    offsets = block_sizes.select(
        *_BLOCK_KEY,
        F.coalesce(F.sum("size").over(_preceding_blocks_window()), F.lit(0)).alias(
            "offset"
        ),
        F.sum("size").over(Window.partitionBy("conv_id")).alias("n_turns"),
    )
    indexed_turns = distinct_turns.join(offsets, _BLOCK_KEY).withColumn(
        "position", F.col("offset") + F.row_number().over(block_window)
    )
    turn_hashes = indexed_turns.withColumns(
        {
            column: F.xxhash64(F.lit(column), "position", "digest")
            for column in _HASH_COLUMNS
        }
    )
    block_hashes = turn_hashes.groupBy(*_BLOCK_KEY).agg(
        *(F.bit_xor(column).alias(column) for column in _HASH_COLUMNS)
    )
    preceding_hashes = block_hashes.select(
        *_BLOCK_KEY,
        *(
            F.coalesce(
                F.bit_xor(column).over(_preceding_blocks_window()), F.lit(0)
            ).alias(f"{column}_in")
            for column in _HASH_COLUMNS
        ),
    )
    return turn_hashes.join(preceding_hashes, _BLOCK_KEY).select(
        *_BLOCK_KEY,
        "position",
        (F.col("position") == F.col("n_turns")).alias("is_last"),
        *(
            F.bit_xor(column)
            .over(block_window)
            .bitwiseXOR(F.col(f"{column}_in"))
            .alias(column)
            for column in _HASH_COLUMNS
        ),
    )


def _preceding_blocks_window() -> WindowSpec:
    return (
        Window.partitionBy("conv_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _render_turn_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(F.lit(template.opening), turn["role"], F.lit(template.after_role))


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        _render_turn_header(turn, template), turn["text"], F.lit(template.closing)
    )


def _contains_template_markers(turn: Column, template: ChatTemplate) -> Column:
    markers = F.lit(
        [
            marker.strip()
            for marker in (template.opening, template.closing)
            if marker.strip()
        ]
    ).cast("array<string>")
    return F.exists(
        markers,
        lambda marker: turn["role"].contains(marker) | turn["text"].contains(marker),
    )


def _compute_loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start, stop = (
            acc["size"] + F.length(render(turn, template))
            for render in (_render_turn_header, _render_turn)
        )
        appended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(turn["role"] == template.learned_role, appended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(stop.alias("size"), spans.alias("spans"))

    initial_value = F.struct(F.lit(0), F.array()).cast(
        "struct<size: int, spans: array<struct<start: int, stop: int>>>"
    )
    return F.aggregate(turns, initial_value, accumulate_spans)["spans"]
