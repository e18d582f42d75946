"""Sets of positions within a shard, each stored as a short list or a Spark bitmap."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from vicinal.kernels.arrays import (
    flatten_lists,
    lengths,
    sizes_to_offsets,
    concat_ranges,
    whole,
)
from vicinal.plans.numbering import SHARD_SIZE

_MAX_BITS_PER_CHUNK = 1 << 21


class SetTable:
    """A table of ``(value, shard, positions, bitmap)`` rows, indexed by document number."""

    def __init__(self, sets: pa.Table) -> None:
        self._values = whole(sets["value"])
        shards = sets["shard"].to_numpy()
        positions, set_rows = flatten_lists(sets["positions"])
        doc_numbers = shards[set_rows] * SHARD_SIZE + positions.to_numpy()
        order = np.argsort(doc_numbers, kind="stable")
        self._numbers = doc_numbers[order]
        self._listing = set_rows[order]
        bitmap_rows = np.flatnonzero(sets["bitmap"].is_valid())
        self._mapping = bitmap_rows[np.argsort(shards[bitmap_rows], kind="stable")]
        self._shards = shards[self._mapping]
        bitmaps = b"".join(sets["bitmap"].take(self._mapping).to_pylist())
        self._bytes = np.frombuffer(bitmaps, np.uint8).reshape(-1, SHARD_SIZE // 8)
        max_bitmaps_per_shard = np.unique(self._shards, return_counts=True)[1].max(
            initial=1
        )
        self._step = max(1, _MAX_BITS_PER_CHUNK // max_bitmaps_per_shard)

    def held(self, doc_numbers: np.ndarray) -> pa.ListArray:
        """Return, for each document number, the values whose sets contain it."""
        row, entry_idx = _match_sorted(doc_numbers, self._numbers)
        rows, set_rows = [row], [self._listing[entry_idx]]
        for start in range(0, len(doc_numbers), self._step):
            shards, positions = np.divmod(
                doc_numbers[start : start + self._step], SHARD_SIZE
            )
            row, bitmap_idx = _match_sorted(shards, self._shards)
            is_set = (
                self._bytes[bitmap_idx, positions[row] >> 3] >> (positions[row] & 7) & 1
                == 1
            )
            rows.append(start + row[is_set])
            set_rows.append(self._mapping[bitmap_idx[is_set]])
        rows = np.concatenate(rows)
        set_rows = np.concatenate(set_rows)
        values = self._values.take(set_rows[np.argsort(rows, kind="stable")])
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(rows, minlength=len(doc_numbers))), values
        )


def intersect_sets(groups: pa.Array) -> pa.ListArray:
    """Intersect the ``(positions, bitmap)`` sets in each group. Groups must be non-empty."""
    sets = whole(groups).flatten()
    offsets = sizes_to_offsets(lengths(groups))
    intersections = []
    for start, end in zip(offsets, offsets[1:]):
        common = _get_positions(sets[start])
        for other in sets[start + 1 : end]:
            if other["bitmap"].is_valid:
                common = common[_unpack_bitmap(other)[common]]
            else:
                common = np.intersect1d(
                    common, _get_positions(other), assume_unique=True
                )
        intersections.append(common)
    return pa.array(intersections, pa.list_(pa.int16()))


def _unpack_bitmap(position_set: pa.StructScalar) -> np.ndarray:
    packed = np.frombuffer(position_set["bitmap"].as_buffer(), np.uint8)
    return np.unpackbits(packed, bitorder="little").view(bool)


def _get_positions(position_set: pa.StructScalar) -> np.ndarray:
    if position_set["bitmap"].is_valid:
        return np.flatnonzero(_unpack_bitmap(position_set)).astype(np.int16)
    return position_set["positions"].values.to_numpy()


def _match_sorted(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.searchsorted(sorted_keys, keys, "left")
    sizes = np.searchsorted(sorted_keys, keys, "right") - starts
    return np.repeat(np.arange(len(keys)), sizes), concat_ranges(starts, sizes)
