"""Exact top-k inner product search over the posting lists of one shard.

Uses block-max pruning (Mallia et al., 2024) to skip blocks. Each list's minimum and maximum
weights in a block of consecutive positions give an upper bound on every score in that block.
Blocks are scored in descending order of upper bound, until all remaining bounds fall below the
current ``k``-th best score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vicinal.kernels.arrays import (
    flatten_lists,
    lengths,
    sizes_to_offsets,
    lookup_indices,
    concat_ranges,
    whole,
)
from vicinal.kernels.masks import MaskFn
from vicinal.kernels.measures import SCORE_STEP, round_scores
from vicinal.kernels.selection import QUERY_BLOCK_SIZE
from vicinal.plans.numbering import SHARD_SIZE

# Computes posting weights from the stored numeric fields, passed as keyword arguments.
WeightFn = Callable[..., np.ndarray]

BLOCK_SIZE = 8

_BLOCKS_PER_SHARD = SHARD_SIZE // BLOCK_SIZE
_WAVE_GROWTH = 3


class Ranking(NamedTuple):
    """A query's top-k positions and rounded scores, with its total and scored posting counts."""

    positions: np.ndarray
    scores: np.ndarray
    postings: int
    scored: int


class BlockedPostingLists:
    """Weighted posting lists split into blocks. A *run* is the part of one list in one block."""

    def __init__(self, lists: pa.Array, weights: np.ndarray) -> None:
        positions, list_ids = flatten_lists(lists)
        sort_keys = list_ids * SHARD_SIZE + positions.to_numpy()
        order = np.argsort(sort_keys, kind="stable")
        sort_keys = sort_keys[order]
        self._slots = sort_keys % BLOCK_SIZE
        self._weights = weights[order]
        self._starts = np.flatnonzero(np.diff(sort_keys // BLOCK_SIZE, prepend=-1))
        self._sizes = np.diff(self._starts, append=len(sort_keys))
        self._blocks = sort_keys[self._starts] // BLOCK_SIZE % _BLOCKS_PER_SHARD
        self._highs = np.maximum.reduceat(self._weights, self._starts)
        self._lows = np.minimum.reduceat(self._weights, self._starts)
        self._first_runs = np.searchsorted(
            self._starts, sizes_to_offsets(lengths(lists))
        )

    def rank(
        self,
        lists: np.ndarray,
        query_weights: np.ndarray,
        k: int,
        min_score: float,
        allowed: np.ndarray,
    ) -> Ranking:
        """Return the top ``k`` ``allowed`` positions that score at least ``min_score``.

        Ties are broken by the lower position.
        """
        run_counts = self._first_runs[lists + 1] - self._first_runs[lists]
        runs = concat_ranges(self._first_runs[lists], run_counts)
        query_weights = np.repeat(query_weights, run_counts)
        blocks = self._blocks[runs]
        allowed = allowed.reshape(_BLOCKS_PER_SHARD, BLOCK_SIZE)
        run_bounds = np.maximum(
            query_weights * self._highs[runs], query_weights * self._lows[runs]
        ).clip(0)
        block_bounds = (
            np.bincount(blocks, run_bounds, _BLOCKS_PER_SHARD) * (1 + 1e-12)
            + SCORE_STEP
        )
        candidate_blocks = np.flatnonzero(
            np.bincount(blocks, minlength=_BLOCKS_PER_SHARD) * allowed.any(axis=1)
        )
        pending = candidate_blocks[
            np.argsort(-block_bounds[candidate_blocks], kind="stable")
        ]
        positions = np.empty(0, np.int64)
        scores = np.empty(0)
        num_scored = 0
        batch_size = k
        while len(pending := pending[block_bounds[pending] >= min_score]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * _WAVE_GROWTH
            index_in_batch = np.full(_BLOCKS_PER_SHARD, -1)
            index_in_batch[batch] = np.arange(len(batch))
            batch_runs = np.flatnonzero(index_in_batch[blocks] >= 0)
            run_sizes = self._sizes[runs[batch_runs]]
            posting_ids = concat_ranges(self._starts[runs[batch_runs]], run_sizes)
            slots = (
                np.repeat(index_in_batch[blocks[batch_runs]], run_sizes) * BLOCK_SIZE
                + self._slots[posting_ids]
            )
            products = (
                np.repeat(query_weights[batch_runs], run_sizes)
                * self._weights[posting_ids]
            )
            batch_scores = round_scores(
                np.bincount(slots, products, len(batch) * BLOCK_SIZE)
            )
            has_match = np.bincount(slots, minlength=len(batch_scores)) > 0
            hits = np.flatnonzero(
                has_match & allowed[batch].ravel() & (batch_scores >= min_score)
            )
            positions = np.concatenate(
                [positions, batch[hits // BLOCK_SIZE] * BLOCK_SIZE + hits % BLOCK_SIZE]
            )
            scores = np.concatenate([scores, batch_scores[hits]])
            top_k = np.lexsort((positions, -scores))[:k]
            positions = positions[top_k]
            scores = scores[top_k]
            num_scored = num_scored + len(posting_ids)
            min_score = scores[-1] if len(top_k) == k else min_score
        return Ranking(positions, scores, int(self._sizes[runs].sum()), num_scored)


def rank_shard(
    queries: pa.Table,
    shard_data: pa.Table,
    weight_fn: WeightFn,
    masks: Mapping[str, MaskFn],
) -> pa.Table:
    """Rank one shard for queries ``(k, floor, vector)``, returning ``(query_id, k, shard, *Ranking)``.

    ``shard_data`` contains the posting lists ``(value, positions, details)``. Additional rows may
    list ``removed`` positions or, if an ``eligible`` column exists, the only eligible positions
    along with their filter values.
    """
    lists = shard_data.filter(shard_data["value"].is_valid())
    details = pa.Table.from_struct_array(lists["details"])
    flat_details = {
        name: whole(details[name]).flatten() for name in details.column_names
    }
    posting_weights = weight_fn(
        **{
            name: np.asarray(values, np.float64)
            for name, values in flat_details.items()
        }
    )
    blocked_lists = BlockedPostingLists(whole(lists["positions"]), posting_weights)
    terms = whole(queries["vector"]).flatten()
    offsets = sizes_to_offsets(lengths(queries["vector"]))
    list_ids = lookup_indices(terms.field("key"), whole(lists["value"]))
    weights = terms.field("value").to_numpy().astype(np.float64)
    limits = zip(queries["k"].to_pylist(), queries["floor"].to_pylist())
    rankings = []
    for row, ((k, min_score), allowed) in enumerate(
        zip(limits, _iter_filter_masks(queries, shard_data, masks))
    ):
        matched_terms = offsets[row] + np.flatnonzero(
            list_ids[offsets[row] : offsets[row + 1]] >= 0
        )
        rankings.append(
            blocked_lists.rank(
                list_ids[matched_terms], weights[matched_terms], k, min_score, allowed
            )
        )
    query_columns = {name: queries[name] for name in ("query_id", "k", "shard")}
    return pa.table(
        query_columns | dict(zip(Ranking._fields, map(list, zip(*rankings))))
    )


def _iter_filter_masks(
    queries: pa.Table, shard_data: pa.Table, masks: Mapping[str, MaskFn]
) -> Iterator[np.ndarray]:
    """Yield a boolean mask per query marking the shard positions it may return."""
    if "eligible" not in shard_data.column_names:
        live_mask = np.ones(SHARD_SIZE, bool)
        live_mask[whole(shard_data["removed"]).flatten().to_numpy()] = False
        yield from [live_mask] * len(queries)
        return
    eligible = whole(shard_data["eligible"]).flatten()
    for start in range(0, len(queries), QUERY_BLOCK_SIZE):
        query_block = queries.slice(start, QUERY_BLOCK_SIZE)
        passes_filters = np.ones((len(query_block), len(eligible)), bool)
        for name, mask_fn in masks.items():
            passes_filters &= mask_fn(whole(query_block[name]), eligible.field(name))
        allowed = np.zeros((len(query_block), SHARD_SIZE), bool)
        allowed[:, eligible.field("position").to_numpy()] = passes_filters
        yield from allowed
