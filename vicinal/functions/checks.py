"""SQL predicates that validate field values.

A schema needs dozens of these checks. As SQL strings they are easy to compose, even inside
lambdas, and take one JVM call instead of one per operator. No predicate evaluates to null.
"""

from __future__ import annotations

from vicinal.errors import InvalidArgument
from vicinal.kernels.codecs import FP16_OVERFLOW
from vicinal.schema import INTEGER_RANGES, Field


def all_finite(values: str) -> str:
    """Check that the array is not null and contains no null, NaN or infinite values."""
    # array_contains returns null rather than false when the array contains a null.
    non_finite_checks = (
        f"array_contains({values}, float('{value}'))"
        for value in ("NaN", "Inf", "-Inf")
    )
    return f"(({' OR '.join(non_finite_checks)}) <=> false)"


def is_valid_dense(vector: str, dims: int | str) -> str:
    """Check that the vector contains exactly ``dims`` finite numbers."""
    return f"(array_size({vector}) <=> {dims} AND {all_finite(vector)})"


def max_abs(values: str) -> str:
    """Return SQL for the maximum absolute value in the array."""
    return f"greatest(array_max({values}), -double(array_min({values})))"


def is_non_zero(vector: str) -> str:
    """Check that the vector has at least one non-zero element."""
    return f"(({max_abs(vector)} > 0) <=> true)"


def any_out_of_range(values: str, integer_type: str) -> str:
    """Check whether any array element is outside the range of ``integer_type``."""
    min_value, max_value = INTEGER_RANGES[integer_type]
    return f"((array_min({values}) < {min_value} OR array_max({values}) > {max_value}) <=> true)"


def has_invalid_index(sparse_vector: str) -> str:
    """Check whether any index of the sparse vector is outside the uint32 range."""
    return any_out_of_range(f"map_keys({sparse_vector})", "uint32")


def is_valid_sparse(sparse_vector: str) -> str:
    """Check that the sparse vector is not null and has finite weights and uint32 indices."""
    return f"({all_finite(f'map_values({sparse_vector})')} AND NOT {has_invalid_index(sparse_vector)})"


def overflows_fp16(values: str) -> str:
    """Check whether any array element overflows half precision."""
    return f"(({max_abs(values)} >= {FP16_OVERFLOW}) <=> true)"


def searchable(field: Field, vector: str | None = None) -> str:
    """Check that ``vector`` (by default the field's column) is valid for a vector field."""
    if not field.is_vector:
        raise InvalidArgument(
            f"field {field.name!r} is not a vector that can be searched"
        )
    vector = vector or f"`{field.name}`"
    return (
        is_valid_sparse(vector)
        if field.is_sparse
        else is_valid_dense(vector, field.dims)
    )
