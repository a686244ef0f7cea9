"""Byte-level BPE encoding and decoding, implemented as SQL queries on an in-process DuckDB in each Spark task.

Texts are pre-tokenized into words with a regex, and each distinct word is merged once per task. No text is shuffled.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from millwright.llm.batches import (
    CHUNK_SIZE,
    BatchKernel,
    add_columns,
    slice_by_weight,
    flatten_bytes,
    value_lengths,
    sizes_to_offsets,
    broadcast_value,
)

# Pre-tokenization regex of the public 50k byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The `regex` package recognises them, but tiktoken 0.14 treats them as
# symbols, so the pre-tokenizer here does the same.
RECENT_UNICODE_CHARACTERS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)

# The vocabulary is broadcast to every executor, so its size is capped.
MAX_VOCABULARY_BYTES = 64 * 2**20
# The recursive query scans the whole word once per merge. Longer words use an equivalent heap-based algorithm.
MAX_RECURSIVE_BYTES = 1024

_WORD_CACHE_SIZE = 500_000
_ROWS_PER_QUERY = 2**17

# Each row is a token covering the bytes [start, stop); tokens of different words are never adjacent. A token's id is
# its rank. Rank, start and length are packed into one integer, so min() selects a word's leftmost minimum-rank pair.
BPE_MERGE_SQL = """
WITH RECURSIVE state(word, start, stop, token, settled) AS (
    SELECT word, start, start + 1, token, false FROM single_bytes
    UNION ALL (
        WITH best AS (
            SELECT l.word, min((m.rank::BIGINT << 36) | (l.start::BIGINT << 12) | (r.stop - l.start)) AS pair
            FROM state l
            JOIN state r ON r.start = l.stop
            JOIN merges m ON m.left_token = l.token AND m.right_token = r.token
            WHERE NOT l.settled AND NOT r.settled
            GROUP BY l.word
        ), chosen AS (
            SELECT word, (pair >> 36)::INT AS token, ((pair >> 12) & 16777215)::INT AS start,
                   start + (pair & 4095)::INT AS stop
            FROM best
        )
        SELECT s.word, s.start, if(s.start = c.start, c.stop, s.stop), if(s.start = c.start, c.token, s.token),
               c.word IS NULL
        FROM state s LEFT JOIN chosen c ON c.word = s.word
        WHERE NOT s.settled AND s.stop IS DISTINCT FROM c.stop
    )
)
SELECT word, token FROM state WHERE settled ORDER BY start
"""

DECODE_TOKENS_SQL = """
SELECT t.piece, unhex(string_agg(v.hex, '' ORDER BY t.position)) AS bytes
FROM token_rows t JOIN vocabulary v ON v.token = t.token
GROUP BY t.piece ORDER BY t.piece
"""


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes ordered by rank (which is also the token id) and the pre-tokenization regex."""

    tokens: Sequence[bytes]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if sum(len(token) + 8 for token in self.tokens) > MAX_VOCABULARY_BYTES:
            raise ValueError("the vocabulary is too large to send to every executor")
        if len({token for token in self.tokens if len(token) == 1}) < 256:
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a vocabulary from a driver-local file with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if set(tokens_by_rank) != set(range(len(tokens_by_rank))):
            raise ValueError(f"the ranks in {path} must count up from 0 without gaps")
        return cls(
            tuple(tokens_by_rank[rank] for rank in range(len(tokens_by_rank))), pattern
        )

    def merge_table(self) -> pa.Table:
        """Return every token pair whose concatenation is also a token, with the rank of the merged token."""
        ranks = {token: rank for rank, token in enumerate(self.tokens)}
        pairs = [
            (ranks[token[:split_idx]], ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        ]
        return pa.table(
            list(np.array(pairs, np.int32).reshape(-1, 3).T),
            ["left_token", "right_token", "rank"],
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Tokenize the text and add a `token_ids` column.

    There are no special tokens, and a word that is already in the vocabulary maps directly to its token without
    merging. Null or empty text yields no tokens, text is never truncated, and duplicate rows are preserved. Letters
    and digits are classified according to Unicode 16 (see `RECENT_UNICODE_CHARACTERS`).
    """
    return _apply_codec(
        docs,
        vocabulary,
        text_column,
        "token_ids array<int>",
        lambda codec, texts: [codec.encode(texts)],
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column with the concatenated token bytes.

    The value is empty for a null or empty list, and null if any id is null or out of vocabulary.
    """
    return _apply_codec(
        df,
        vocabulary,
        ids_column,
        "decoded binary",
        lambda codec, ids: [codec.decode(ids)],
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Run `encode` followed by `decode` in a single Python worker."""

    def round_trip(codec: BpeCodec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return _apply_codec(
        docs,
        vocabulary,
        text_column,
        "token_ids array<int>, decoded binary",
        round_trip,
    )


def _apply_codec(
    df: DataFrame,
    vocabulary: Vocabulary,
    column: str,
    added_schema: str,
    kernel: BatchKernel,
) -> DataFrame:
    get_codec_args = broadcast_value(
        df.sparkSession,
        (vocabulary.tokens, vocabulary.merge_table(), vocabulary.pattern),
    )
    return add_columns(
        df,
        [column],
        added_schema,
        lambda: partial(kernel, BpeCodec(*get_codec_args())),
        2 * CHUNK_SIZE,
    )


class BpeCodec:
    """Per-task BPE encoder and decoder that holds a DuckDB connection and a cache of recently tokenized words."""

    def __init__(self, tokens: Sequence[bytes], merges: pa.Table, pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._byte_tokens = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.from_arrow(merges).create("merges")
        vocab_columns = {
            "token": np.arange(len(tokens), dtype=np.int32),
            "hex": [token.hex() for token in tokens],
        }
        self._db.from_arrow(pa.table(vocab_columns)).create("vocabulary")
        self._whole_words = pa.array(tokens, pa.binary()), _to_list_array(
            np.ones(len(tokens), int), vocab_columns["token"]
        )
        self._words, self._word_tokens = self._whole_words

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        recent_unicode_mask = pc.match_substring_regex(
            texts, RECENT_UNICODE_CHARACTERS
        ).to_pylist()
        words_per_text = [
            pa.array(
                self._split((text or b"").decode(errors="replace"), has_recent_unicode),
                pa.binary(),
            )
            for text, has_recent_unicode in zip(
                texts.cast(pa.large_binary()).to_pylist(), recent_unicode_mask
            )
        ]
        words = pa.concat_arrays(words_per_text).dictionary_encode()
        tokens = self._tokens_of(words.dictionary).take(words.indices)
        text_offsets = tokens.offsets.to_numpy()[
            sizes_to_offsets([len(text_words) for text_words in words_per_text])
        ]
        return _to_list_array(np.diff(text_offsets), tokens.flatten())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = ids.flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(value_lengths(ids))
        is_valid = (tokens >= 0) & (tokens < len(self._whole_words[0]))
        tokens = np.where(is_valid, tokens, 0).astype(np.int32)
        row_indices = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(offsets))
        decoded = [bytearray() for _ in range(len(ids))]
        for start in range(0, len(tokens), _ROWS_PER_QUERY):
            batch = slice(start, start + _ROWS_PER_QUERY)
            positions = np.arange(len(tokens[batch]), dtype=np.int32)
            result = self._query(
                DECODE_TOKENS_SQL,
                "token_rows",
                piece=row_indices[batch],
                position=positions,
                token=tokens[batch],
            )
            for row_idx, data in zip(result["piece"], result["bytes"]):
                decoded[row_idx] += data
        return pa.array(
            decoded,
            pa.binary(),
            mask=np.bincount(row_indices[~is_valid], minlength=len(ids)) > 0,
        )

    def _split(self, text: str, has_recent_unicode: bool) -> list[str]:
        if not has_recent_unicode:
            return self._pattern.findall(text, concurrent=False)
        masked_text = regex.sub(
            RECENT_UNICODE_CHARACTERS, "\N{REPLACEMENT CHARACTER}", text
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]

    def _tokens_of(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > len(self._ranks) + _WORD_CACHE_SIZE:
            self._words, self._word_tokens = self._whole_words
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        is_long = value_lengths(words) > MAX_RECURSIVE_BYTES
        for mask, merge_fn in (
            (~is_long, self._merge_recursively),
            (is_long, self._merge_long),
        ):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            if len(cache_misses):
                cache_indices[cache_misses] = len(self._words) + np.arange(
                    len(cache_misses)
                )
                self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
                self._word_tokens = pa.concat_arrays(
                    [self._word_tokens, *merge_fn(words.take(cache_misses))]
                )
        return self._word_tokens.take(cache_indices)

    def _merge_recursively(self, words: pa.Array) -> Iterator[pa.ListArray]:
        for batch in slice_by_weight(value_lengths(words), _ROWS_PER_QUERY):
            data, offsets = flatten_bytes(words[batch])
            word_indices = np.repeat(
                np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
            )
            starts = np.arange(len(data), dtype=np.int32) + word_indices
            merged = self._query(
                BPE_MERGE_SQL,
                "single_bytes",
                word=word_indices,
                start=starts,
                token=self._byte_tokens[data],
            )
            yield _to_list_array(
                np.bincount(merged["word"], minlength=len(offsets) - 1), merged["token"]
            )

    def _merge_long(self, words: pa.Array) -> Iterator[pa.ListArray]:
        for word in words.to_pylist():
            yield pa.array([_merge_by_heap(word, self._ranks)], pa.list_(pa.int32()))

    def _query(
        self, statement: str, table: str, **columns: np.ndarray
    ) -> dict[str, np.ndarray]:
        self._db.register("incoming", pa.table(columns))
        self._db.execute(f"CREATE OR REPLACE TABLE {table} AS FROM incoming")
        return self._db.execute(statement).fetchnumpy()


def _merge_by_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the leftmost minimum-rank pair until no mergeable pair remains, in O(n log n) time."""
    stop_by_start = list(range(1, len(word) + 1))
    start_by_stop = list(range(-1, len(word)))
    heap: list[tuple[int, int, int, int]] = []

    def push_pair(mid: int) -> None:
        if (
            0 < mid < len(word)
            and (merged := word[start_by_stop[mid] : stop_by_start[mid]]) in ranks
        ):
            heapq.heappush(
                heap, (ranks[merged], start_by_stop[mid], mid, stop_by_start[mid])
            )

    for mid in range(len(word)):
        push_pair(mid)
    while heap:
        _, start, mid, stop = heapq.heappop(heap)
        if stop_by_start[start] == mid and stop_by_start[mid] == stop:
            stop_by_start[start], start_by_stop[stop], stop_by_start[mid] = (
                stop,
                start,
                0,
            )
            push_pair(start)
            push_pair(stop)
    return [ranks[word[start:stop]] for start, stop in enumerate(stop_by_start) if stop]


def _to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)
