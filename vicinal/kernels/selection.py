"""Reduce a stream of document blocks to each query's best matches, or to its match counts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vicinal.kernels.arrays import elements, offsets, positions_in, steps, whole
from vicinal.kernels.masks import Mask, overlaps
from vicinal.kernels.measures import SCORE_STEP, Measure, round_scores

# The largest cost matrix held at one time.
BLOCK_QUERIES = 256
BLOCK_DOCUMENTS = 4096
# Groups smaller than this are scored together and told apart by a mask.
_SMALL_GROUP = 128
# A block is copied without its idle rows and columns if that leaves at most this share of it.
_WORTH_COPYING = 0.7

Meeting = tuple[np.ndarray, pa.Table, pa.Table, np.ndarray | None]


def best_matches(
    queries: pa.Table,
    blocks: Iterable[pa.Table],
    measure: Measure,
    masks: Mapping[str, Mask],
) -> Iterator[pa.Table]:
    """``(query_id, k, hits)``: each query's ``k`` lowest ``(cost, pk)``, costs rounded."""
    wanted = queries["k"].to_numpy().astype(np.int64)
    bounds = np.full(len(queries), np.finfo(np.float64).max)
    found = []
    pending = 0
    patience = max(2 * wanted.sum(), 10_000)
    for rows, asked, documents, allowed in _meetings(queries, blocks, masks):
        costs = measure(asked, documents)
        if allowed is not None:
            costs = np.where(allowed, costs, np.inf)
        keep, bounds[rows] = _shortlist(
            costs, wanted[rows], bounds[rows], documents["pk"]
        )
        row, column = np.divmod(np.flatnonzero(keep), len(documents))
        scores = round_scores(costs[row, column])
        keys = documents["pk"].take(column)
        found.append(pa.table({"row": rows[row], "score": scores, "pk": keys}))
        pending += len(row) + 1
        if pending > patience:
            found = [_leaders(found, wanted, bounds)]
            pending = 0
    if found:
        best = _leaders(found, wanted, bounds)
        answered, sizes = np.unique(best["row"].to_numpy(), return_counts=True)
        pairs = whole(
            pc.make_struct(best["score"], best["pk"], field_names=["cost", "pk"])
        )
        owners = queries.select(["query_id", "k"]).take(answered)
        yield owners.append_column(
            "hits", pa.ListArray.from_arrays(offsets(sizes), pairs)
        )


def match_counts(
    queries: pa.Table, blocks: Iterable[pa.Table], masks: Mapping[str, Mask]
) -> Iterator[pa.Table]:
    """``(query_id, label, matches)``: the summed ``weight`` of the passing rows per ``label``."""
    in_order = (block.sort_by("label") for block in blocks)
    for _, asked, documents, allowed in _meetings(queries, in_order, masks):
        if allowed is None:
            allowed = np.ones((len(asked), len(documents)), bool)
        starts = np.flatnonzero(np.diff(documents["label"].to_numpy(), prepend=-1))
        labels = documents["label"].to_numpy()[starts]
        sums = np.add.reduceat(allowed * documents["weight"].to_numpy(), starts, axis=1)
        row, column = np.nonzero(sums)
        owners = asked["query_id"].take(row)
        yield pa.table(
            {"query_id": owners, "label": labels[column], "matches": sums[row, column]}
        )


def _meetings(
    queries: pa.Table, blocks: Iterable[pa.Table], masks: Mapping[str, Mask]
) -> Iterator[Meeting]:
    """Query rows, those queries, documents and the allowed pairs (None: all), block by block."""
    for askers, run, mixed in _runs(queries, blocks):
        for first in range(0, len(askers), BLOCK_QUERIES):
            rows = askers[first : first + BLOCK_QUERIES]
            asked = queries.take(rows)
            for start in range(0, len(run), BLOCK_DOCUMENTS):
                documents = run.slice(start, BLOCK_DOCUMENTS)
                allowed = (
                    overlaps(asked["groups"], whole(documents["group"]))
                    if mixed
                    else None
                )
                for name, mask in masks.items():
                    passing = mask(whole(asked[name]), whole(documents[name]))
                    allowed = passing if allowed is None else allowed & passing
                if allowed is None:
                    yield rows, asked, documents, None
                elif allowed.any():
                    yield _narrowed(rows, asked, documents, allowed)


def _narrowed(
    rows: np.ndarray, asked: pa.Table, documents: pa.Table, allowed: np.ndarray
) -> Meeting:
    """A block without the queries and documents that are in no allowed pair."""
    asking = allowed.any(axis=1)
    passing = allowed.any(axis=0)
    if asking.mean() * passing.mean() > _WORTH_COPYING:
        return rows, asked, documents, allowed
    kept = allowed[asking][:, passing]
    return rows[asking], asked.filter(asking), documents.filter(passing), kept


def _runs(
    queries: pa.Table, blocks: Iterable[pa.Table]
) -> Iterator[tuple[np.ndarray, pa.Table, bool]]:
    """Runs of documents, the queries that look into their groups, and whether groups are mixed."""
    if "groups" not in queries.column_names:
        yield from ((np.arange(len(queries)), block, False) for block in blocks)
        return
    groups, askers = elements(queries["groups"])
    known = pc.unique(groups)
    asked = positions_in(groups, known)
    askers = askers[np.argsort(asked, kind="stable")]
    asked = np.sort(asked)
    for block in blocks:
        codes = positions_in(block["group"], known)
        order = np.argsort(codes, kind="stable")[np.count_nonzero(codes < 0) :]
        block, codes = block.take(order), codes[order]
        starts = np.unique(np.searchsorted(codes, codes[::_SMALL_GROUP]))
        for start, end in zip(starts, [*starts[1:], len(codes)]):
            low, high = codes[start], codes[end - 1]
            first, last = np.searchsorted(asked, np.array([low, high + 1], asked.dtype))
            yield np.unique(askers[first:last]), block.slice(
                start, end - start
            ), low != high


def _shortlist(
    costs: np.ndarray, wanted: np.ndarray, bounds: np.ndarray, keys: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """The entries that can still reach a query's top k, and each query's tightened bound."""
    keep = costs <= bounds[:, None]
    if np.count_nonzero(keep) <= 2 * wanted.sum():
        return keep, bounds
    crowded = np.count_nonzero(keep, axis=1) > wanted
    for k in np.unique(wanted[crowded]):
        rows = np.flatnonzero(crowded & (wanted == k))
        block = costs[rows]
        cutoff = round_scores(np.partition(block, k - 1, axis=1)[:, k - 1])
        bounds[rows] = np.minimum(bounds[rows], _just_above(cutoff))
        keep[rows] = block <= bounds[rows, None]
        # Copies tie by the thousand; only those with the first keys can be among the best.
        tied = np.count_nonzero(keep[rows], axis=1) > 2 * k
        if tied.any():
            by_key = pc.sort_indices(
                pa.table({"pk": keys}), [("pk", "ascending")]
            ).to_numpy()
            at_cutoff = round_scores(block[tied][:, by_key]) == cutoff[tied, None]
            keep[np.ix_(rows[tied], by_key)] &= ~at_cutoff | (
                at_cutoff.cumsum(axis=1) <= k
            )
    return keep, bounds


def _leaders(found: list[pa.Table], wanted: np.ndarray, bounds: np.ndarray) -> pa.Table:
    """The best of the shortlisted entries; lowers the ``bounds`` of queries that have enough."""
    ranked = pa.concat_tables(found).combine_chunks()
    ranked = ranked.sort_by([(name, "ascending") for name in ("row", "score", "pk")])
    rows = ranked["row"].to_numpy()
    rank = steps(np.bincount(rows)) + 1
    last = rank == wanted[rows]
    bounds[rows[last]] = _just_above(ranked["score"].to_numpy()[last])
    return ranked.filter(rank <= wanted[rows])


def _just_above(scores: np.ndarray) -> np.ndarray:
    """A bound that admits every cost whose rounded value is the score."""
    return scores + SCORE_STEP + np.abs(scores) * 1e-14
