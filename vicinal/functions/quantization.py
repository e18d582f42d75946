"""Column expressions for packed vectors: half precision, 8-bit or 4-bit codes, or plain floats."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, floor, greatest, lit, log2, rint, when

from vicinal.functions.vectors import ColumnOrName
from vicinal.kernels import codecs
from vicinal.kernels.arrays import sizes_to_offsets, whole

QUANTIZATIONS = ("fp16", "int8", "int4")
PACKED_TYPE = "struct<dims: int, scale: double, codes: binary>"


def round_to_half(value: Column) -> Column:
    """Round to the nearest half-precision value (ties to even) and return it as a float."""
    exponent = greatest(floor(log2(F.abs(value))), lit(-14))
    step = F.pow(lit(2.0), exponent - 10)
    rounded = (rint(value / step) * step).cast("float")
    return when(F.abs(value) < codecs.FP16_OVERFLOW, rounded).otherwise(value)


def pack(vector: ColumnOrName, codec: str) -> Column:
    """Encode a non-empty, finite vector as ``(dims, scale, codes)``.

    Integer codecs use symmetric quantization with one scale per vector, so ``code * scale`` is
    within ``scale / 2`` of the original value. Binary is also much faster to scan than a
    numeric array.
    """

    @arrow_udf(PACKED_TYPE)
    def pack_vectors(vectors: pa.Array) -> pa.Array:
        return codecs.pack(vectors, codec)

    return pack_vectors(vector)


def unpack(packed: ColumnOrName, codec: str) -> Column:
    """Decode a packed vector into its unscaled integer codes or its floating-point values."""
    element_type = (
        "tinyint"
        if codec in codecs.QUANTIZATION_LEVELS
        else "double" if codec == "fp64" else "float"
    )

    @arrow_udf(f"array<{element_type}>")
    def unpack_vectors(vectors: pa.Array) -> pa.Array:
        values, dims = codecs.unpack(whole(vectors), codec)
        upcast_values = values.astype(np.float32) if codec == "fp16" else values
        return pa.ListArray.from_arrays(sizes_to_offsets(dims), upcast_values)

    return unpack_vectors(packed)


def quantization_error(vector: ColumnOrName, codec: str) -> Column:
    """Return the sum and maximum of a vector's absolute round-trip errors as ``(total, worst)``.

    Both are infinite if the vector overflows the codec.
    """

    @arrow_udf("struct<total: double, worst: double>")
    def measure_distortion(vectors: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            codecs.reconstruction_error(vectors, codec), ["total", "worst"]
        )

    return measure_distortion(vector)
