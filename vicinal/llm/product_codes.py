"""Compress embeddings to one byte per subvector with product quantization (Jégou et al., 2011).

All arithmetic uses integers, so codebooks and codes do not depend on partitioning. Each training
round is one scan: tasks find each subvector's nearest centroid by equal-average search and shuffle
only the partial sums per centroid.

The functions read ``(vec_id, embedding)`` and ignore other columns. Vectors that are null or
contain a null, NaN or infinity are skipped. Each vector length has its own codebooks, and vectors
that do not split evenly into subvectors are zero-padded. Duplicate rows and ids are each counted
and encoded. Empty input gives no codebooks and no codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, size
from pyspark.sql.types import ArrayType, DoubleType, StructType

from vicinal.errors import InvalidArgument
from vicinal.functions.checks import all_finite
from vicinal.kernels.arrays import lengths, to_list_array, to_matrix
from vicinal.llm.buffers import from_bytes
from vicinal.llm.equal_average import find_nearest_entries
from vicinal.plans.ranking import top_per_key
from vicinal.plans.sizing import CENTRE_BYTES

# Components are clipped to this magnitude so that their sums fit in a 38-digit decimal.
_MAX_COMPONENT = 2**62
_LONG_LIMIT = 2**63
_SUMS_SCHEMA = "dims int, slot int, total decimal(38, 0), members long"


@dataclass(frozen=True)
class ProductQuantizerConfig:
    """Settings for splitting and encoding vectors.

    :param parts: number of equal-width contiguous subvectors, which is also the code size in bytes.
    :param entries: number of centroids per codebook; smaller only if there are fewer vectors.
    :param rounds: number of k-means iterations over all vectors.
    :param scale: fixed-point scale; a component ``x`` becomes the integer ``floor(scale * x)``.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        if min(self.parts, self.scale) < 1 or not 1 <= self.entries <= 256:
            raise InvalidArgument(
                "codes need parts, a positive scale and 1 to 256 entries"
            )

    def width(self, dims: int) -> int:
        """Return the subvector width for vectors of length ``dims``."""
        return max(1, -(-dims // self.parts))

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Split equal-length vectors into an integer array of shape ``(parts, vectors, width)``."""
        limit = _MAX_COMPONENT / self.scale
        matrix = to_matrix(vectors)
        scaled = np.floor(self.scale * matrix.clip(-limit, limit)).astype(np.int64)
        width = self.width(scaled.shape[1])
        padded = np.pad(scaled, [(0, 0), (0, self.parts * width - scaled.shape[1])])
        return np.ascontiguousarray(
            padded.reshape(len(scaled), self.parts, width).swapaxes(0, 1)
        )


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids for each vector length, with shape ``(parts, entries, width)``."""

    shape: ProductQuantizerConfig
    by_length: Mapping[int, np.ndarray]

    def digest(self) -> str:
        """Return the SHA-256 of all components as comma-separated decimals, by vector length."""
        flat_codebooks = (
            self.by_length[dims].ravel().tolist() for dims in sorted(self.by_length)
        )
        serialized = ",".join(
            str(component) for codebook in flat_codebooks for component in codebook
        )
        return hashlib.sha256(serialized.encode()).hexdigest()

    def assign(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign the subvectors of equal-length vectors to their nearest centroids.

        Returns the subvectors, the centroid indices by subspace, and each vector's squared error.
        """
        dims = len(vectors[0])
        if dims not in self.by_length:
            raise InvalidArgument(
                f"there are no codebooks for vectors of length {dims}"
            )
        subvectors, centroids = self.shape.cut(vectors), self.by_length[dims]
        max_diff = 2 * int(max(np.abs(subvectors).max(), np.abs(centroids).max()))
        width = subvectors.shape[2]
        if max_diff**2 * width * max(width, len(centroids)) >= _LONG_LIMIT:
            # Python integers are slow, but avoid overflow in the rare batch with huge components.
            subvectors, centroids = subvectors.astype(object), centroids.astype(object)
        nearest = [
            find_nearest_entries(subspace, codebook)
            for subspace, codebook in zip(subvectors, centroids)
        ]
        assignments = np.stack([result.entries for result in nearest])
        return subvectors, assignments, sum(result.distances for result in nearest)


def train_codebooks(
    embeddings: DataFrame, config: ProductQuantizerConfig = ProductQuantizerConfig()
) -> Codebooks:
    """Train codebooks with k-means over all vectors, seeded from those with the smallest ids.

    Null ids sort last, and ties are broken by vector. Each centroid is updated to the floor of the
    mean of its subvectors; centroids of empty clusters are unchanged.
    """
    vectors = _filter_finite_embeddings(embeddings, "vec_id")
    distinct_dims = [
        dims for (dims,) in vectors.select(size("embedding")).distinct().collect()
    ]
    required_bytes = (
        8 * config.parts * config.entries * sum(map(config.width, distinct_dims))
    )
    if required_bytes > CENTRE_BYTES.of(vectors.sparkSession):
        raise InvalidArgument(
            f"the codebooks need {required_bytes} bytes, more than {CENTRE_BYTES.key}"
        )
    order_by = [asc_nulls_last("vec_id"), "embedding"]
    seed_table = top_per_key(
        vectors, [size("embedding")], order_by, config.entries
    ).toArrow()
    seeds = _group_by_dims(seed_table.sort_by("rank").combine_chunks().to_batches())
    codebooks = Codebooks(
        config, {dims: config.cut(rows["embedding"]) for dims, rows in seeds}
    )
    for _ in range(config.rounds if distinct_dims else 0):
        codebooks = _update_codebooks(vectors.select("embedding"), codebooks)
    return codebooks


def encode_vectors(
    embeddings: DataFrame, codebooks: Codebooks, *passthrough_cols: str
) -> DataFrame:
    """Encode vectors as ``(vec_id, *passthrough_cols, dims, code, error)`` without a shuffle.

    ``code`` has one byte per subvector: the index of its nearest centroid, the lowest on a tie.
    ``error`` is the sum of the squared distances, or null if that overflows a long.
    """
    vectors = _filter_finite_embeddings(embeddings, "vec_id", *passthrough_cols)
    get_codebooks = _broadcast_codebooks(vectors, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dims, rows in _group_by_dims(batches):
            _, assignments, errors = get_codebooks().assign(rows["embedding"])
            offsets = np.arange(len(rows) + 1) * len(assignments)
            codes = from_bytes(assignments.T.astype(np.uint8).ravel(), offsets).cast(
                pa.binary()
            )
            fits_long = np.asarray(errors < _LONG_LIMIT, bool)
            nullable_errors = pa.array(
                np.where(fits_long, errors, 0).astype(np.int64), mask=~fits_long
            )
            output = rows.drop_columns("embedding")
            output = output.append_column("dims", np.full(len(rows), dims, np.int32))
            yield output.append_column("code", codes).append_column(
                "error", nullable_errors
            )

    base_schema = StructType(list(vectors.drop("embedding").schema))
    return vectors.mapInArrow(
        encode,
        base_schema.add("dims", "integer").add("code", "binary").add("error", "long"),
    )


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Reconstruct approximate ``(vec_id, embedding)`` rows from :func:`encode_vectors` output."""
    get_codebooks = _broadcast_codebooks(codes, codebooks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        config = get_codebooks().shape
        by_length = get_codebooks().by_length
        for batch in batches:
            for dims in batch["dims"].unique().to_pylist():
                rows = batch.filter(batch["dims"].to_numpy() == dims)
                assignments = np.frombuffer(
                    b"".join(rows["code"].to_pylist()), np.uint8
                )
                subvectors = by_length[dims][
                    np.arange(config.parts), assignments.reshape(len(rows), -1)
                ]
                # Components were floored, so decode to the midpoint of each quantization interval.
                decoded = (
                    subvectors.reshape(len(rows), -1)[:, :dims] + 0.5
                ) / config.scale
                yield pa.record_batch(
                    {"vec_id": rows["vec_id"], "embedding": to_list_array(decoded)}
                )

    schema = StructType([codes.schema["vec_id"]]).add(
        "embedding", ArrayType(DoubleType())
    )
    return codes.select("vec_id", "dims", "code").mapInArrow(decode, schema)


def _filter_finite_embeddings(embeddings: DataFrame, *columns: str) -> DataFrame:
    return embeddings.select(*columns, "embedding").where(all_finite("embedding"))


def _broadcast_codebooks(
    df: DataFrame, codebooks: Codebooks
) -> Callable[[], Codebooks]:
    """Broadcast the codebooks and return a getter for them.

    Only the arrays are broadcast, so executors can deserialize them without this package.
    """
    config = codebooks.shape
    broadcast = df.sparkSession.sparkContext.broadcast(codebooks.by_length)
    return lambda: Codebooks(config, broadcast.value)


def _group_by_dims(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        sizes = lengths(batch["embedding"])
        yield from (
            (dims, batch.filter(sizes == dims)) for dims in np.unique(sizes).tolist()
        )


def _update_codebooks(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration. ``slot`` indexes the flattened codebooks of one vector length."""
    get_codebooks = _broadcast_codebooks(vectors, codebooks)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums_by_dims, counts_by_dims = {}, {}
        for dims, rows in _group_by_dims(batches):
            subvectors, assignments, _ = get_codebooks().assign(rows["embedding"])
            shape = get_codebooks().by_length[dims].shape
            sums = np.zeros(shape, subvectors.dtype)
            counts = np.zeros(shape, np.int64)
            for i, (subspace, centroid_ids) in enumerate(zip(subvectors, assignments)):
                np.add.at(sums[i], centroid_ids, subspace)
                counts[i] = np.bincount(centroid_ids, minlength=shape[1])[:, None]
            sums_by_dims[dims] = sums_by_dims.get(dims, 0) + sums.astype(object)
            counts_by_dims[dims] = counts_by_dims.get(dims, 0) + counts
        for dims, counts in counts_by_dims.items():
            slots = np.flatnonzero(counts).astype(np.int32)
            columns = {
                "dims": np.full(len(slots), dims, np.int32),
                "slot": slots,
                "total": pa.array(
                    sums_by_dims[dims].ravel()[slots].tolist(), pa.decimal128(38)
                ),
                "members": counts.ravel()[slots],
            }
            yield pa.record_batch(columns)

    by_slot = vectors.mapInArrow(compute_partial_sums, _SUMS_SCHEMA).groupBy(
        "dims", "slot"
    )
    updated = {
        dims: centroids.copy() for dims, centroids in codebooks.by_length.items()
    }
    for dims, slot, total, count in by_slot.agg(
        F.sum("total"), F.sum("members")
    ).collect():
        updated[dims].flat[slot] = int(total) // count
    return replace(codebooks, by_length=updated)
