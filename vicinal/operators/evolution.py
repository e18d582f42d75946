"""Schema evolution. Only numeric scalar columns may be added, dropped or renamed."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull

from vicinal.errors import AlreadyExists, InvalidArgument, NotSupported
from vicinal.functions import checks
from vicinal.schema import INTEGER_RANGES, KEY, Field, Schema


@dataclass(frozen=True)
class NewColumn:
    """A column to add. ``default`` is a SQL expression over a document's other fields."""

    name: str
    data_type: str
    nullable: bool = True
    default: str | None = None

    @property
    def field(self) -> Field:
        return Field(self.name, self.data_type, nullable=self.nullable)


def add_schema_column(schema: Schema, column: NewColumn) -> Schema:
    _require_numeric(column.field)
    if not column.nullable and column.default is None:
        raise InvalidArgument(f"the required column {column.name!r} needs a default")
    return Schema([*schema, column.field])


def drop_schema_column(schema: Schema, name: str) -> Schema:
    dropped = _get_alterable_field(schema, name)
    return Schema(field for field in schema if field != dropped)


def rename_schema_column(schema: Schema, name: str, new_name: str) -> Schema:
    renamed = _get_alterable_field(schema, name)
    if new_name == name:
        raise AlreadyExists(f"the name {name!r} is taken")
    return Schema(
        replace(field, name=new_name) if field == renamed else field for field in schema
    )


def default_value(column: NewColumn) -> Column:
    """Return the default expression cast to the column's type. Out-of-range values become null."""
    field = column.field
    value = (
        f"try_cast(({column.default or 'NULL'}) AS {field.spark_type.simpleString()})"
    )
    if field.data_type in INTEGER_RANGES:
        value = f"if({checks.any_out_of_range(f'array({value})', field.data_type)}, NULL, {value})"
    return expr(value)


def get_referenced_fields(
    column: NewColumn, documents: DataFrame, schema: Schema
) -> list[str]:
    """Return the fields referenced by the column's default, as resolved by Spark's analyzer."""
    plan = documents.select(default_value(column))._jdf.queryExecution().analyzed()
    references = plan.references().toSeq()
    referenced_names = {
        references.apply(i).name().lower() for i in range(references.size())
    }
    return [name for name in schema.names if name.lower() in referenced_names]


def backfill(documents: DataFrame, column: NewColumn) -> DataFrame:
    """Add the column to ``documents``, populated with its :func:`default_value`."""
    field = column.field
    try:
        backfilled = documents.withColumn(field.name, default_value(column))
    except AnalysisException as error:
        raise InvalidArgument(f"invalid default {column.default!r}") from error
    if not field.nullable and not backfilled.where(isnull(field.name)).isEmpty():
        raise InvalidArgument(
            f"the default leaves the required column {field.name!r} null"
        )
    return backfilled


def _get_alterable_field(schema: Schema, name: str) -> Field:
    if name == KEY:
        raise NotSupported("the key column cannot be changed")
    return _require_numeric(schema[name])


def _require_numeric(field: Field) -> Field:
    if not field.is_numeric:
        raise NotSupported(
            f"column {field.name!r} is {field.data_type}, not a numeric scalar"
        )
    return field
