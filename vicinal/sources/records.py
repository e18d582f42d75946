"""Convert small batches of Python dictionaries to document DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from numbers import Number

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vicinal.errors import InvalidArgument
from vicinal.plans.scratch import local_frame
from vicinal.schema import KEY, Schema

Records = Mapping | Sequence[Mapping]

SUPPLIED_FIELDS_COLUMN = "_supplied"


def from_records(spark: SparkSession, records: Records, schema: Schema) -> DataFrame:
    """Create a DataFrame typed by ``schema``, listing each record's fields in ``_supplied``."""
    column_names, rows = [KEY, *schema.names], []
    integer_fields = [field.name for field in schema if "int" in field.element_type]
    for record in [records] if isinstance(records, Mapping) else records:
        if unknown_fields := set(record) - set(column_names):
            raise InvalidArgument(f"there are no fields {sorted(unknown_fields)}")
        if fractional_fields := [
            name for name in integer_fields if _has_fraction(record.get(name))
        ]:
            raise InvalidArgument(
                f"the integer fields {fractional_fields} cannot hold a fraction"
            )
        rows.append((*map(record.get, column_names), list(record)))
    try:
        return local_frame(
            spark, rows, f"{schema.ddl}, {SUPPLIED_FIELDS_COLUMN} array<string>"
        )
    except (pa.ArrowException, OverflowError) as error:
        raise InvalidArgument(
            f"a value does not have its field's type: {error}"
        ) from error


def _has_fraction(value: object) -> bool:
    if isinstance(value, (list, tuple, np.ndarray)):
        return any(map(_has_fraction, value))
    return isinstance(value, Number) and value % 1 != 0
