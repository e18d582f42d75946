"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

The Hamming distance from each fingerprint to a set of fixed pivots is precomputed. By the triangle
inequality, the difference between two fingerprints' distances to any pivot is a lower bound on
their own distance. Pairs whose lower bound exceeds the threshold are pruned, and only the
remaining candidates are compared exactly.

Pivot filtering alone would still consider every pair in the corpus, so fingerprints are compared
only within tiles. Close fingerprints match on some blocks of bits, which serve as blocking keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    nullif,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from vicinal.errors import InvalidArgument
from vicinal.kernels.arrays import flatten_lists
from vicinal.llm.components import connected_components
from vicinal.llm.rows import or_empty, row_key, unique_column_name
from vicinal.plans.joins import (
    prepare_semi_join_keys,
    lookup_join,
    salted_join,
    semi_join,
)
from vicinal.plans.scratch import materialize

BITS = 64
SEED = 42

_MAX_ID = (1 << 63) - 1
_MAX_VOTES_PER_CHUNK = 1 << 15
_MAX_PAIRS_PER_CHUNK = 1 << 16
_TARGET_RANDOM_COLLISIONS = 64
_MAX_MATCHING_BLOCKS = 3


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of ``text`` by a bitwise majority vote over its word shingle hashes.

    A bit is set if it is set in more than half of the XXH64 hashes. ASCII letters are lowercased
    and words are split on ASCII whitespace. A text shorter than ``shingle_words`` words forms a
    single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _MAX_VOTES_PER_CHUNK):
        bits = np.unpackbits(
            hashes[start : start + _MAX_VOTES_PER_CHUNK].view(np.uint8)
        )
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    num_pivots: int = 32,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row; the fingerprint is a signed long.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and ``component_id`` is
    the smallest ``doc_id`` in the connected component. The search is exact regardless of
    ``num_pivots`` and ``tile_rows``, the slice size used to split skewed buckets.

    Null, empty and blank texts have fingerprint 0 and are linked normally, as are rows with a null
    id. A group with only null ids has a null ``component_id``. Duplicate ids do not link rows.
    """
    grouped = _assign_components(
        docs, shingle_words, max_distance, num_pivots, tile_rows
    )
    min_id = least(nullif("component.id", lit(_MAX_ID)), "row.id")
    return grouped.select(
        col("row.id").alias("doc_id"), "fingerprint", min_id.alias("component_id")
    )


def keep_one_per_group(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    num_pivots: int = 32,
    tile_rows: int = 1024,
) -> DataFrame:
    """Deduplicate each group of :func:`near_duplicate_groups` to one row with the smallest id.

    If the keys of the dropped rows can be broadcast, only rows with duplicate keys have their
    texts shuffled.
    """
    grouped = _assign_components(
        docs, shingle_words, max_distance, num_pivots, tile_rows
    )
    key_counts = materialize(grouped.groupBy("component", "row").count())
    first_row = F.min(struct(isnull("row.id"), "row", "count")).alias("first")
    representatives = materialize(
        key_counts.groupBy("component")
        .agg(first_row)
        .select("first.row", "first.count")
    )
    excluded_keys = materialize(
        key_counts.join(representatives.where("count = 1"), "row", "left_anti").select(
            "row"
        )
    )
    key_col = unique_column_name(docs, "row")
    keyed = docs.withColumn(key_col, row_key("text"))
    unique_rows = keyed.join(
        prepare_semi_join_keys(excluded_keys.toDF(key_col)), key_col, "left_anti"
    )
    duplicate_rows = semi_join(
        keyed, representatives.where("count > 1").select(col("row").alias(key_col))
    )
    return unique_rows.union(duplicate_rows.dropDuplicates([key_col])).drop(key_col)


def find_close_pairs(
    fingerprints: np.ndarray, tile_ids: np.ndarray, max_distance: int, num_pivots: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for fingerprints in the same tile within ``max_distance``.

    Each tile is sorted by distance to the first pivot, so pairs that this pivot rules out are
    never generated.
    """
    pivots = np.array(
        [xxh64_intdigest(b"pivot", seed) for seed in range(num_pivots)], np.uint64
    )
    values = fingerprints.view(np.uint64)
    pivot_table = np.stack([np.bitwise_count(values ^ pivot) for pivot in pivots]).view(
        np.int8
    )
    sort_keys = tile_ids * (2 * BITS + 1) + pivot_table[0]
    order = np.argsort(sort_keys)
    sort_keys, pivot_table, values = (
        sort_keys[order],
        pivot_table.take(order, axis=1),
        values[order],
    )
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")
    left = np.arange(len(sort_keys))
    for offset in count(1):
        left = left[left + offset < window_ends[left]]
        if not len(left):
            return
        lower_bound = np.abs(
            pivot_table.take(left, axis=1) - pivot_table.take(left + offset, axis=1)
        ).max(axis=0)
        candidates = left[lower_bound <= max_distance]
        distance = np.bitwise_count(values[candidates] ^ values[candidates + offset])
        verified = candidates[distance <= max_distance]
        yield order[verified], order[verified + offset]


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    num_pivots: int,
    tile_rows: int,
) -> DataFrame:
    """Return ``(row, fingerprint, component)`` per row, searching only distinct fingerprints."""
    if (
        min(shingle_words, num_pivots, tile_rows) < 1
        or not 0 <= max_distance < BITS // 2
    ):
        raise InvalidArgument("sizes must be positive, and max_distance from 0 to 31")

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in encoded], pa.int64()
        )

    fingerprint_col = fingerprint_udf(or_empty("text")).alias("fingerprint")
    rows = materialize(docs.select(row_key("text").alias("row"), fingerprint_col))
    min_id = coalesce(F.min("row.id"), lit(_MAX_ID)).alias("id")
    distinct = rows.groupBy("fingerprint").agg(min_id)
    nodes = materialize(distinct.select(struct("id", "fingerprint").alias("node")))

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, tile_ids = flatten_lists(batch["members"])
            values = members.field("fingerprint").to_numpy()
            roots = _find_roots(
                len(members),
                find_close_pairs(values, tile_ids, max_distance, num_pivots),
            )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {"a": members.take(non_roots), "b": members.take(roots[non_roots])}
            )

    node_type = "struct<id: long, fingerprint: long>"
    edges = _build_tiles(nodes, max_distance, tile_rows).mapInArrow(
        build_edges, f"a {node_type}, b {node_type}"
    )
    components = nodes.join(connected_components(edges), "node", "left").select(
        "node.fingerprint", coalesce("component", "node").alias("component")
    )
    return salted_join(rows, components, "fingerprint", "row")


def _build_tiles(nodes: DataFrame, max_distance: int, tile_rows: int) -> DataFrame:
    """Group nodes into tiles of up to about ``2 * tile_rows`` so every close pair shares a tile.

    A skewed bucket is split into slices, and each pair of its slices forms one tile.
    """
    masks = _block_masks(nodes.count(), max_distance)
    fingerprint_col = col("node.fingerprint")
    buckets = (xxhash64(lit(mask), fingerprint_col.bitwiseAND(mask)) for mask in masks)
    bucketed = nodes.select("node", explode(array(*buckets)).alias("bucket"))
    slice_counts = bucketed.groupBy("bucket").agg(
        expr(f"int(ceil(count(*) / {tile_rows})) AS slices")
    )
    skewed_buckets = materialize(slice_counts.where("slices > 2"))
    sliced = lookup_join(bucketed, skewed_buckets, "bucket", "node", "left").fillna(
        {"slices": 1}
    )
    slice_pairs = sliced.selectExpr(
        "node",
        "bucket",
        "int(pmod(xxhash64(node), slices)) AS own",
        "slices",
        "explode(sequence(0, slices - 1)) AS other",
    ).where("own != other OR slices = 1")
    grouped = slice_pairs.groupBy(
        "bucket", least("own", "other"), greatest("own", "other")
    )
    tiles = grouped.agg(collect_list("node").alias("members"))
    return tiles.where("size(members) > 1").select("members")


def _block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bitmasks such that every close pair is equal under at least one mask.

    Larger inputs use more and wider masks to limit random bucket collisions.
    """
    for num_matching in range(1, _MAX_MATCHING_BLOCKS + 1):
        num_blocks = max_distance + num_matching
        if (
            num_fingerprints
            <= _TARGET_RANDOM_COLLISIONS << BITS * num_matching // num_blocks
        ):
            break
    masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    unsigned_masks = [sum(subset) for subset in combinations(masks, num_matching)]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _find_roots(
    num_nodes: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Map each index to the smallest index in its component, using union-find.

    This lets the caller emit one edge per member instead of one per pair.
    """
    roots = np.arange(num_nodes)
    pending = []
    num_pending = 0
    for batch in pairs:
        pending.append(np.stack(batch))
        num_pending += len(batch[0])
        if num_pending > max(num_nodes, _MAX_PAIRS_PER_CHUNK):
            roots = _union_pairs(roots, np.hstack(pending))
            pending = []
            num_pending = 0
    return _union_pairs(roots, np.hstack(pending)) if pending else roots


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        pair_roots = roots[pairs]
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
