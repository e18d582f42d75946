"""Field types and collection schemas."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
)

from vicinal.errors import AlreadyExists, InvalidArgument, NotFound

KEY = "pk"

# Distance metrics rank ascending. "dot" is the raw inner product and ranks descending.
METRICS = ("cosine", "l2", "ip", "mips_l2")
DOT = "dot"

SCALAR_TYPES = {
    "binary": BinaryType(),
    "string": StringType(),
    "bool": BooleanType(),
    "int32": IntegerType(),
    "int64": LongType(),
    "uint32": LongType(),
    "uint64": DecimalType(20, 0),
    "float": FloatType(),
    "double": DoubleType(),
}
DENSE_TYPES = {
    "vector_fp16": ArrayType(FloatType()),
    "vector_fp32": ArrayType(FloatType()),
    "vector_fp64": ArrayType(DoubleType()),
    "vector_int4": ArrayType(ByteType()),
    "vector_int8": ArrayType(ByteType()),
    "vector_int16": ArrayType(ShortType()),
}
# Bit vectors are packed into integer words. They can be stored and fetched, but support no metric.
BIT_VECTOR_TYPES = {
    "vector_binary32": ArrayType(IntegerType()),
    "vector_binary64": ArrayType(LongType()),
}
SPARSE_TYPES = {
    "sparse_fp16": MapType(LongType(), FloatType()),
    "sparse_fp32": MapType(LongType(), FloatType()),
}
ARRAY_TYPES = {
    f"array_{name}": ArrayType(element) for name, element in SCALAR_TYPES.items()
}
SPARK_TYPES = SCALAR_TYPES | DENSE_TYPES | BIT_VECTOR_TYPES | SPARSE_TYPES | ARRAY_TYPES

NUMERIC_TYPES = ("int32", "int64", "uint32", "uint64", "float", "double")
INTEGER_RANGES = {
    "int4": (-8, 7),
    "int32": (-(2**31), 2**31 - 1),
    "int64": (-(2**63), 2**63 - 1),
    "uint32": (0, 2**32 - 1),
    "uint64": (0, 2**64 - 1),
}

# Names that start with an underscore are reserved for internal columns.
_FIELD_NAME_PATTERN = re.compile(r"[^\W_]\w*")


@dataclass(frozen=True)
class Field:
    """A field definition in a collection schema."""

    name: str
    data_type: str
    dims: int | None = None
    nullable: bool = False
    metric: str | None = None
    index_type: str | None = None

    def __post_init__(self) -> None:
        if not _FIELD_NAME_PATTERN.fullmatch(self.name):
            raise InvalidArgument(f"{self.name!r} is not a valid field name")
        if self.data_type not in SPARK_TYPES:
            raise InvalidArgument(
                f"field {self.name!r} has unknown type {self.data_type!r}"
            )

    @property
    def spark_type(self) -> DataType:
        return SPARK_TYPES[self.data_type]

    @property
    def element_type(self) -> str:
        """The type of a single element, e.g. ``int32`` for both ``int32`` and ``array_int32``."""
        return self.data_type.rpartition("_")[2]

    @property
    def is_dense(self) -> bool:
        return self.data_type in DENSE_TYPES

    @property
    def is_sparse(self) -> bool:
        return self.data_type in SPARSE_TYPES

    @property
    def is_vector(self) -> bool:
        return self.is_dense or self.is_sparse

    @property
    def is_array(self) -> bool:
        return self.data_type in ARRAY_TYPES

    @property
    def is_numeric(self) -> bool:
        return self.data_type in NUMERIC_TYPES

    def with_metric(self, metric: str) -> Field:
        """Return a copy of this field with the given metric."""
        allowed = (
            ("ip",) if self.is_sparse else (*METRICS, DOT) if self.is_dense else ()
        )
        if metric not in allowed:
            raise InvalidArgument(
                f"metric {metric!r} does not apply to field {self.name!r}"
            )
        return replace(self, metric=metric)


def field_from_declaration(
    name: str,
    data_type: str,
    dims: int | None = None,
    nullable: bool | None = None,
    metric: str | None = None,
    index_type: str | None = None,
) -> Field:
    """Create a field, applying defaults for omitted settings. Vectors are never nullable."""
    field = Field(name, data_type, dims, bool(nullable), metric, index_type)
    if not field.is_vector:
        return field
    default_metric = "cosine" if field.is_dense else "ip"
    return replace(
        field,
        nullable=False,
        metric=default_metric if metric is None else metric,
        index_type="hnsw" if index_type is None else index_type,
    )


def vector_field(
    name: str,
    dims: int,
    metric: str = "cosine",
    index_type: str = "hnsw",
    element: str = "fp32",
) -> Field:
    """Create a dense vector field with ``dims`` dimensions."""
    if dims < 1:
        raise InvalidArgument(f"vector field {name!r} needs at least one dimension")
    return Field(name, f"vector_{element}", dims, index_type=index_type).with_metric(
        metric
    )


def sparse_field(name: str, element: str = "fp32") -> Field:
    """Create a sparse vector field: a map of uint32 index to weight, compared by inner product."""
    return field_from_declaration(name, f"sparse_{element}")


def array_field(
    name: str, element: str, indexed: bool = False, nullable: bool = False
) -> Field:
    """Create an array field of scalars; ``indexed`` enables an inverted index on its values."""
    index_type = "invert" if indexed else None
    return Field(name, f"array_{element}", nullable=nullable, index_type=index_type)


def scalar_field(name: str, data_type: str, nullable: bool = False) -> Field:
    """Create a string, numeric, boolean or binary field."""
    if data_type not in SCALAR_TYPES:
        raise InvalidArgument(f"{data_type!r} is not a scalar type")
    return Field(name, data_type, nullable=nullable)


def text_field(name: str, nullable: bool = False) -> Field:
    """Create a string field with a full-text index."""
    return Field(name, "string", nullable=nullable, index_type="fts")


@dataclass(frozen=True, init=False)
class Schema:
    """The ordered fields of a collection. The string primary key ``pk`` is implicit."""

    fields: tuple[Field, ...]

    def __init__(self, fields: Iterable[Field]) -> None:
        object.__setattr__(self, "fields", tuple(fields))
        # Spark resolves column names case-insensitively.
        used_names = {KEY}
        for field in self.fields:
            if field.name.lower() in used_names:
                raise AlreadyExists(f"the name {field.name!r} is taken")
            used_names.add(field.name.lower())

    def __iter__(self) -> Iterator[Field]:
        return iter(self.fields)

    def __contains__(self, name: str) -> bool:
        return name in self.names

    def __getitem__(self, name: str) -> Field:
        for field in self.fields:
            if field.name == name:
                return field
        raise NotFound(f"there is no field {name!r}")

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The key and fields as a Spark DDL string, for reading without schema inference."""
        columns = (
            f"`{field.name}` {field.spark_type.simpleString()}" for field in self
        )
        return ", ".join([f"{KEY} string", *columns])

    def select(self, *names: str) -> Schema:
        """Return a schema with only the named fields, in the given order."""
        return Schema(self[name] for name in names)

    def differing_fields(self, other: Schema) -> list[str]:
        """Return the names of fields missing from either schema or validated differently."""
        own_fields, other_fields = (
            {replace(field, metric=None, index_type=None) for field in schema}
            for schema in (self, other)
        )
        return sorted({field.name for field in own_fields ^ other_fields})

    def with_field(self, new_field: Field) -> Schema:
        """Return a copy of the schema with ``new_field`` replacing the field of the same name."""
        return Schema(
            new_field if field.name == new_field.name else field for field in self
        )
