"""Binary vector codecs: 16-, 32- and 64-bit floats, and 8- and 4-bit scalar quantization."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa

from vicinal.kernels.arrays import lengths, sizes_to_offsets, steps, whole

FLOAT_TYPES = {"fp16": "<f2", "fp32": "<f4", "fp64": "<f8"}
BITS = {"int4": 4, "int8": 8, "fp16": 16, "fp32": 32, "fp64": 64}
# The quantized code that a vector's maximum absolute value maps to.
QUANTIZATION_LEVELS = {"int8": 127, "int4": 7}
# The smallest magnitude that overflows to infinity in IEEE half precision.
FP16_OVERFLOW = 65520

# Decodes a column of equal-length vectors, in any encoding, to a matrix with one row per vector.
Decoder = Callable[[pa.Array | pa.ChunkedArray], np.ndarray]


def pack(vectors: pa.Array, codec: str) -> pa.StructArray:
    """Encode non-empty, finite vectors of any dimension as ``(dims, scale, codes)``.

    A vector that would overflow half precision is divided by a power of two, stored as its scale.
    """
    values, dims = _flatten_vectors(vectors)
    if codec in FLOAT_TYPES:
        scale = np.ones(len(dims))
        if codec == "fp16":
            scale = 2.0 ** np.maximum(
                np.frexp(_max_abs_per_vector(values, dims) / FP16_OVERFLOW)[1], 0
            )
            values = values / np.repeat(scale, dims)
        data = values.astype(FLOAT_TYPES[codec])
        byte_sizes = dims * data.itemsize
    else:
        data, max_abs = _quantize_symmetric(values, dims, QUANTIZATION_LEVELS[codec])
        scale = max_abs / QUANTIZATION_LEVELS[codec]
        byte_sizes = dims
    if codec == "int4":
        byte_sizes = (dims + 1) // 2
        nibbles = np.zeros(2 * byte_sizes.sum(), np.uint8)
        nibbles[_nibble_indices(dims)] = data.view(np.uint8) & 0x0F
        data = nibbles[0::2] << 4 | nibbles[1::2]
    buffers = [None, pa.py_buffer(sizes_to_offsets(byte_sizes)), pa.py_buffer(data)]
    codes = pa.Array.from_buffers(pa.binary(), len(dims), buffers)
    return pa.StructArray.from_arrays([dims, scale, codes], ["dims", "scale", "codes"])


def unpack(packed: pa.StructArray, codec: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened, unscaled values of all vectors and the dimension of each vector."""
    codes = packed.field("codes")
    dims = packed.field("dims").to_numpy()
    _, offsets, payload = codes.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(codes.type) else np.int32
    start, end = np.frombuffer(offsets, offset_type, codes.offset + len(codes) + 1)[
        [codes.offset, -1]
    ]
    data = np.frombuffer(payload[start:end], FLOAT_TYPES.get(codec, np.int8))
    if codec == "int4":
        data = np.stack([data >> 4, (data << 4) >> 4], axis=1).ravel()
        if (dims % 2).any():
            data = data[_nibble_indices(dims)]
    return data, dims


def unpack_matrix(packed: pa.Array | pa.ChunkedArray, codec: str) -> np.ndarray:
    """Decode equal-length packed vectors to a float64 matrix with one row per vector."""
    packed = whole(packed)
    matrix = unpack(packed, codec)[0].astype(np.float64).reshape(len(packed), -1)
    if codec in (*QUANTIZATION_LEVELS, "fp16"):
        matrix *= packed.field("scale").to_numpy()[:, None]
    return matrix


def make_decoder(codec: str) -> Decoder:
    return partial(unpack_matrix, codec=codec)


def reconstruction_error(
    vectors: pa.Array, codec: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and maximum of each vector's absolute reconstruction errors.

    Both are infinite for a vector that overflows the codec.
    """
    values, dims = _flatten_vectors(vectors)
    if codec in FLOAT_TYPES:
        with np.errstate(over="ignore"):
            reconstructed = values.astype(FLOAT_TYPES[codec])
    else:
        codes, max_abs = _quantize_symmetric(values, dims, QUANTIZATION_LEVELS[codec])
        reconstructed = codes * np.repeat(max_abs, dims) / QUANTIZATION_LEVELS[codec]
    errors = np.abs(values - reconstructed)
    starts = sizes_to_offsets(dims)[:-1]
    return np.add.reduceat(errors, starts), np.maximum.reduceat(errors, starts)


def _flatten_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return whole(vectors).flatten().to_numpy().astype(np.float64), lengths(vectors)


def _max_abs_per_vector(values: np.ndarray, dims: np.ndarray) -> np.ndarray:
    return np.maximum.reduceat(np.abs(values), sizes_to_offsets(dims)[:-1])


def _quantize_symmetric(
    values: np.ndarray, dims: np.ndarray, max_code: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return symmetric codes, rounded half away from zero, and each vector's max absolute value."""
    max_abs = _max_abs_per_vector(values, dims)
    scaled = max_code * values / np.repeat(np.where(max_abs > 0, max_abs, 1.0), dims)
    return (scaled + np.copysign(0.5, scaled)).astype(np.int8), max_abs


def _nibble_indices(dims: np.ndarray) -> np.ndarray:
    """Return the nibble index of each coordinate, with every vector aligned to a byte boundary."""
    return np.repeat(sizes_to_offsets(dims + dims % 2)[:-1], dims) + steps(dims)
