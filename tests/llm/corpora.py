"""Shared test helpers for building synthetic corpora and checking results."""

import random
from collections.abc import Iterable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a `(doc_id, text)` DataFrame with at most three partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def generate_text(n_words: int, seed: int, vocab_size: int = 10**6) -> str:
    """Generate a string of random words. Duplicate words are rare at the default vocabulary size."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(n_words))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns plus one whose name requires quoting, each with its own name as a literal value."""
    return df.withColumns({name: F.lit(name) for name in (*names, "odd.name")})


def digest(data: str | bytes) -> str:
    """Return the SHA-256 digest as a lowercase hex string."""
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def find_contiguous_ranges(positions: set[int]) -> list[tuple[int, int]]:
    """Return the maximal contiguous ranges `[start, stop)` in a set of integers."""
    starts, ends = (
        [pos for pos in sorted(positions) if pos + step not in positions]
        for step in (-1, 1)
    )
    return [(start, end + 1) for start, end in zip(starts, ends)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs in a Python worker."""
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
