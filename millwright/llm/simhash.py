"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonring filtering.

The pigeonring principle (Qin and Xiao, VLDB 2018): arrange the m segments of two fingerprints in a ring. If they differ
in at most d bits, there is a start segment from which every chain of l segments differs in at most l * d / m bits.

The principle is applied twice. For candidate generation, it determines which sets of segments can be the first equal
ones in such a chain, so fingerprints share a bucket only if they match on one of these sets. Within a bucket, a pair is
pruned at the first chain that exceeds its bit budget, and only the remaining pairs get the full Hamming distance check.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.batches import (
    add_columns,
    slice_by_weight,
    expand_ranges,
    flatten_bytes,
    map_arrow_batches,
    sizes_to_offsets,
    run_start_mask,
    split_words,
)
from millwright.llm.components import connected_components
from millwright.llm.frames import (
    apply_preserving_columns,
    broadcast_if_small,
    salted_join,
)
from millwright.session import checkpoint_frame

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Buckets with more fingerprints than this are split further before pairwise comparison.
_MAX_BRUTE_FORCE_SIZE = 256
_PAIRS_PER_BATCH = 2**16
# Approximate sample size per tile for estimating bucket sizes. The estimate affects the plan, not the result.
_SAMPLES_PER_TILE = 100


@dataclass(frozen=True)
class SegmentRing:
    """A ring of `max_distance + equal_segments` segments. Near duplicates match on at least `equal_segments` of them.

    Increasing `equal_segments` makes buckets smaller but replicates each fingerprint to more of them. The default gives
    35 tables with 27-bit keys, which limits a bucket to a few hundred unrelated fingerprints at 50 billion documents.
    """

    max_distance: int = 4
    equal_segments: int = 3

    def __post_init__(self) -> None:
        if (
            self.max_distance < 0
            or self.equal_segments < 1
            or self.size > FINGERPRINT_BITS
        ):
            raise ValueError(
                "a ring needs a distance of 0 or more, an equal segment, and a bit for each segment"
            )

    @property
    def size(self) -> int:
        """The number of segments."""
        return self.max_distance + self.equal_segments

    def budgets(self) -> list[int]:
        """Return the maximum Hamming distance allowed for chains of 1, 2, ... segments."""
        return [
            length * self.max_distance // self.size
            for length in range(1, self.size + 1)
        ]

    def segments_from(self, start: int) -> list[int]:
        """Return the bit masks of all segments in ring order, beginning at `start`."""
        boundaries = [
            1 << FINGERPRINT_BITS * i // self.size for i in range(self.size + 1)
        ]
        masks = [high - low for low, high in zip(boundaries, boundaries[1:])]
        return masks[start:] + masks[:start]

    def tables(self) -> list[tuple[int, int]]:
        """Return (chain start, key mask) for each hash table, one per start and set of equal segments within budget."""
        layouts = [
            equal_indices
            for equal_indices in combinations(range(self.size), self.equal_segments)
            if all(
                np.cumsum([i not in equal_indices for i in range(self.size)])
                <= self.budgets()
            )
        ]
        return [
            (start, sum(self.segments_from(start)[i] for i in equal_indices))
            for start in range(self.size)
            for equal_indices in layouts
        ]


DEFAULT_SEGMENT_RING = SegmentRing()


def add_fingerprints(
    docs: DataFrame, shingle_words: int = 4, text_column: str = "text"
) -> DataFrame:
    """Add `fingerprint`, a SimHash long with the bits that are set in more than half of the text's shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is `shingle_words` consecutive words joined by
    spaces (or all the words of a shorter text), hashed with XXH64. A null or blank text has fingerprint 0.
    """
    return add_columns(
        docs,
        [text_column],
        "fingerprint long",
        lambda: partial(_compute_fingerprints, shingle_words),
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    ring: SegmentRing = DEFAULT_SEGMENT_RING,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Only ids and fingerprints are shuffled, and identical fingerprints are deduplicated before comparison. Null and
    blank texts all share fingerprint 0 and therefore one component. Duplicate rows are preserved. Each id should
    identify one text; otherwise it merges the components in which it is the minimum id for a fingerprint. A row with
    a null id contributes no edges and has a null `component_id`.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    fingerprints = checkpoint_frame(add_fingerprints(texts, shingle_words).drop("text"))
    valid_id_df = fingerprints.filter("doc_id IS NOT NULL")
    null_id_df = fingerprints.filter("doc_id IS NULL")
    by_fingerprint = valid_id_df.groupBy("fingerprint")
    nodes = checkpoint_frame(
        by_fingerprint.agg(F.min("doc_id").alias("node"), F.count("*").alias("n_rows"))
    )
    roots = connected_components(find_spanning_edges(nodes, ring))
    labelled = salted_join(
        valid_id_df, nodes.join(roots, "node", "left"), "fingerprint", F.col("doc_id")
    )
    components = labelled.select(
        "doc_id", "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return components.unionByName(null_id_df, allowMissingColumns=True)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    ring: SegmentRing = DEFAULT_SEGMENT_RING,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows with the minimum id in each near-duplicate group, unchanged. Rows with a null id are also kept."""

    def deduplicate(df: DataFrame) -> DataFrame:
        duplicates = group_near_duplicates(df, shingle_words, ring).filter(
            "doc_id != component_id"
        )
        return df.join(
            broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
        )

    return apply_preserving_columns(
        docs, {"doc_id": id_column, "text": text_column}, deduplicate
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    ring: SegmentRing = DEFAULT_SEGMENT_RING,
    tile_rows: int = 100_000,
) -> DataFrame:
    """Return `node` pairs with the same connectivity as all pairs of distinct `fingerprint`s within `ring.max_distance`.

    Each task reduces its matches to a spanning forest, so the output size is linear in the input. To handle skew, a
    bucket with more than about `tile_rows` fingerprints is split into tiles, and each tile pair is compared separately.
    """
    masks = (
        np.array([mask for _, mask in ring.tables()], np.uint64).view(np.int64).tolist()
    )
    entries = fingerprints.select(
        "node", "fingerprint", F.posexplode(F.lit(masks)).alias("table_no", "mask")
    )
    entries = entries.withColumn(
        "bucket", F.xxhash64("table_no", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )

    sample_interval = max(1, tile_rows // _SAMPLES_PER_TILE)
    sampled = entries.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_interval)) == 0
    ).groupBy("bucket")
    skewed_buckets = sampled.agg(
        F.ceil(F.count("*") * sample_interval / tile_rows).alias("tiles")
    ).filter("tiles > 1")
    n_tiles = F.coalesce("tiles", F.lit(1))
    tile_id = F.pmod(F.hash("fingerprint"), n_tiles)
    cell_id = F.xxhash64("bucket", F.least(tile_id, "met"), F.greatest(tile_id, "met"))
    cells = (
        entries.join(broadcast_if_small(skewed_buckets), "bucket", "left")
        .withColumn("met", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .select(cell_id.alias("cell"), "table_no", "fingerprint", "node")
    )
    node_type = fingerprints.schema["node"].dataType.simpleString()
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell", "node")
    return map_arrow_batches(
        sorted_cells,
        partial(_find_cell_edges, ring=ring),
        f"node {node_type}, other {node_type}",
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    words, row_indices = split_words(pc.ascii_lower(texts))
    word_bytes, offsets = flatten_bytes(
        pc.binary_join_element_wise(words.cast(pa.binary()), b"", b" ")
    )
    n_words = np.bincount(row_indices, minlength=len(texts))
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    shingle_starts = expand_ranges(sizes_to_offsets(n_words)[:-1], n_shingles)
    byte_slices = map(
        slice,
        offsets[shingle_starts].data,
        (offsets[shingle_starts + np.repeat(widths, n_shingles)] - 1).data,
    )
    shingles = map(word_bytes.tobytes().__getitem__, byte_slices)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        np.uint64,
        len(shingle_starts),
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    has_shingles = n_shingles > 0
    for bit in range(FINGERPRINT_BITS):
        votes = np.add.reduceat(
            hashes >> bit & 1, sizes_to_offsets(n_shingles[has_shingles])[:-1]
        )
        fingerprints[has_shingles] |= (2 * votes > n_shingles[has_shingles]).astype(
            np.uint64
        ) << bit
    return [fingerprints.view(np.int64)]


def _find_cell_edges(
    batches: Iterable[pa.RecordBatch], ring: SegmentRing
) -> Iterator[pa.RecordBatch]:
    chain_masks = np.array(
        [list(accumulate(ring.segments_from(start))) for start, _ in ring.tables()],
        np.uint64,
    ).T
    for batch in _rebatch_by_cell(batches):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        table_ids = batch["table_no"].to_numpy()
        parents = np.arange(len(batch))
        for left, right in _iter_candidate_pairs(
            fingerprints,
            np.arange(len(batch)),
            batch["cell"].to_numpy(),
            ring.max_distance,
        ):
            diff_bits = fingerprints[left] ^ fingerprints[right]
            # The last chain spans the whole ring, so its budget is the full Hamming distance check.
            for chain_mask, budget in zip(chain_masks, ring.budgets()):
                within_budget = (
                    np.bitwise_count(diff_bits & chain_mask[table_ids[left]]) <= budget
                )
                left = left[within_budget]
                right = right[within_budget]
                diff_bits = diff_bits[within_budget]
            _union_pairs(parents, left, right)
        children = np.flatnonzero(parents != np.arange(len(batch)))
        yield pa.record_batch(
            {
                "node": batch["node"].take(children),
                "other": batch["node"].take(parents[children]),
            }
        )


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by cell so that no cell is split across batches."""
    pending = []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        if last_cell_start := np.searchsorted(cells, cells[-1]):
            yield pa.concat_batches([*pending, batch[:last_cell_start]])
            pending = []
        pending.append(batch[last_cell_start:])
    if pending:
        yield pa.concat_batches(pending)


def _iter_candidate_pairs(
    fingerprints: np.ndarray, indices: np.ndarray, keys: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs of `indices` with equal `keys`, in batches of bounded size.

    `keys` must be sorted. Every same-key pair within `max_distance` is included.
    """
    bucket_starts = np.flatnonzero(run_start_mask(keys))
    sizes = np.diff(bucket_starts, append=len(indices))
    for bucket in np.flatnonzero(sizes > _MAX_BRUTE_FORCE_SIZE):
        bucket_indices = indices[
            bucket_starts[bucket] : bucket_starts[bucket] + sizes[bucket]
        ]
        for subkeys in _refine_bucket_keys(fingerprints[bucket_indices], max_distance):
            key_order, sizes[bucket] = np.argsort(subkeys), 0
            yield from _iter_candidate_pairs(
                fingerprints,
                bucket_indices[key_order],
                subkeys[key_order],
                max_distance,
            )
    positions = expand_ranges(bucket_starts, sizes)
    pair_counts = np.repeat(bucket_starts + sizes, sizes) - positions - 1
    for chunk in slice_by_weight(pair_counts, _PAIRS_PER_BATCH):
        yield np.repeat(indices[positions[chunk]], pair_counts[chunk]), indices[
            expand_ranges(positions[chunk] + 1, pair_counts[chunk])
        ]


def _refine_bucket_keys(
    fingerprints: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Return sub-bucket keys for an oversized bucket by splitting its varying bits into `max_distance + 1` segments.

    Any pair within `max_distance` matches on at least one segment. Returns an empty list if splitting would not at
    least halve the number of pairs to compare.
    """
    varying_mask = int(np.bitwise_or.reduce(fingerprints ^ fingerprints[0]))
    bits = [1 << bit for bit in range(FINGERPRINT_BITS) if varying_mask >> bit & 1]
    segments = [
        fingerprints & np.uint64(sum(bits[start :: max_distance + 1]))
        for start in range(max_distance + 1)
    ]
    n_pairs = sum((np.unique_counts(segment).counts ** 2).sum() for segment in segments)
    return segments if 2 * n_pairs <= len(fingerprints) ** 2 else []


def _union_pairs(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's trees in place, in a union-find forest where parents have lower indices than their children."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes
