"""Schema evolution for stored rows, including nested structs, arrays and maps."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, transform, transform_values, when
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StructField,
    StructType,
)

from tablewright.errors import SchemaError
from tablewright.expressions import quoted
from tablewright.operators.columns import same_type

logger = logging.getLogger(__name__)

# Within a chain, each type can be widened losslessly to any later type.
_WIDENING_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (FloatType(), DoubleType()),
)


class OnChange(StrEnum):
    """The action to take on a schema change."""

    ERROR = "error"
    """Raise an error and leave the table unchanged."""
    WARN = "warn"
    """Apply the change and log a warning."""
    ALLOW = "allow"
    """Apply the change."""
    IGNORE = "ignore"
    """Continue loading without applying the change to the table's schema."""


@dataclass(frozen=True)
class SchemaPolicy:
    """The action to take for each kind of schema change.

    Adding a column or widening its type is *additive*: stored values are preserved. Dropping a
    column is *destructive*, as is any other type change, which drops and re-adds the column.
    """

    additive: OnChange = OnChange.ALLOW
    destructive: OnChange = OnChange.ERROR

    def resolve(
        self, current: StructType, target: StructType, table_name: str
    ) -> StructType:
        """Return the table's evolved schema, raising or warning as the policy requires."""
        comparator = _SchemaComparator(self)
        resolved = comparator.struct(current, target, prefix="")
        detected = [
            (self.additive, comparator.additive),
            (self.destructive, comparator.destructive),
        ]
        rejected = [
            c
            for action, changes in detected
            if action == OnChange.ERROR
            for c in changes
        ]
        if rejected:
            raise SchemaError(
                f"The schema policy of {table_name} refuses to {', '.join(rejected)}"
            )
        for action, changes in detected:
            if action == OnChange.WARN and changes:
                logger.warning(
                    "Changing the schema of %s: %s", table_name, ", ".join(changes)
                )
        return resolved


DEFAULT_POLICY = SchemaPolicy()
ALLOW_ALL_CHANGES = SchemaPolicy(OnChange.ALLOW, OnChange.ALLOW)
REFUSE_ALL_CHANGES = SchemaPolicy(OnChange.ERROR, OnChange.ERROR)
IGNORE_ALL_CHANGES = SchemaPolicy(OnChange.IGNORE, OnChange.IGNORE)
ONLY_ADD_COLUMNS = SchemaPolicy(OnChange.ALLOW, OnChange.IGNORE)


def is_widening(old: DataType, new: DataType) -> bool:
    """Return whether ``old`` can be widened losslessly to ``new`` within the same type family."""
    if isinstance(old, DecimalType) and isinstance(new, DecimalType):
        return (
            new.scale >= old.scale
            and new.precision - new.scale >= old.precision - old.scale
        )
    return any(
        old in chain and new in chain[chain.index(old) :] for chain in _WIDENING_CHAINS
    )


def _both_instances_of(type_class: type, old: DataType, new: DataType) -> bool:
    return isinstance(old, type_class) and isinstance(new, type_class)


def _are_maps_with_same_key_type(old: DataType, new: DataType) -> bool:
    return _both_instances_of(MapType, old, new) and same_type(old.keyType, new.keyType)


def _fields_by_name(struct: StructType) -> dict[str, StructField]:
    return {f.name.lower(): f for f in struct}


@dataclass
class _SchemaComparator:
    """Compares two schemas recursively, recording every change and skipping the ignored ones."""

    policy: SchemaPolicy
    additive: list[str] = field(default_factory=list)
    destructive: list[str] = field(default_factory=list)

    def struct(self, old: StructType, new: StructType, prefix: str) -> StructType:
        old_fields = _fields_by_name(old)
        new_fields = _fields_by_name(new)
        resolved_fields = []
        for name, struct_field in new_fields.items():
            path = prefix + struct_field.name
            if name in old_fields:
                data_type = self._type(
                    old_fields[name].dataType, struct_field.dataType, path
                )
                metadata = {**old_fields[name].metadata, **struct_field.metadata}
                resolved_fields.append(
                    StructField(struct_field.name, data_type, True, metadata)
                )
            elif self._accepts(f"add {path}", is_additive=True):
                resolved_fields.append(struct_field)
        position = 0
        for name, struct_field in old_fields.items():
            if name in new_fields:
                position = [f.name.lower() for f in resolved_fields].index(name) + 1
            elif not self._accepts(
                f"drop {prefix}{struct_field.name}", is_additive=False
            ):
                resolved_fields.insert(position, struct_field)
                position += 1
        return StructType(resolved_fields)

    def _type(self, old: DataType, new: DataType, path: str) -> DataType:
        if same_type(old, new):
            return old
        if _both_instances_of(StructType, old, new):
            return self.struct(old, new, f"{path}.")
        if _both_instances_of(ArrayType, old, new):
            return ArrayType(self._type(old.elementType, new.elementType, f"{path}[]"))
        if _are_maps_with_same_key_type(old, new):
            return MapType(
                old.keyType, self._type(old.valueType, new.valueType, f"{path}[]")
            )
        change = f"change {path} from {old.simpleString()} to {new.simpleString()}"
        return new if self._accepts(change, is_additive=is_widening(old, new)) else old

    def _accepts(self, change: str, is_additive: bool) -> bool:
        (self.additive if is_additive else self.destructive).append(change)
        return (
            self.policy.additive if is_additive else self.policy.destructive
        ) != OnChange.IGNORE


def migrate_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Migrate rows to ``schema``. Unchanged and widened columns keep values; others become null."""
    old_fields = _fields_by_name(df.schema)
    return df.select(
        *(_migrate_field(col(quoted(f.name)), old_fields, f) for f in schema)
    )


def _migrate_field(
    value: Column, old_fields: dict[str, StructField], new: StructField
) -> Column:
    old = old_fields.get(new.name.lower())
    migrated = (
        _migrate_value(value, old.dataType, new.dataType)
        if old
        else lit(None).cast(new.dataType)
    )
    return migrated.alias(new.name)


def _migrate_value(value: Column, old: DataType, new: DataType) -> Column:
    if same_type(old, new):
        return value
    if _both_instances_of(StructType, old, new):
        fields = [_migrate_field(value[f.name], _fields_by_name(old), f) for f in new]
        return when(value.isNotNull(), F.struct(*fields))
    if _both_instances_of(ArrayType, old, new):
        return transform(
            value, lambda item: _migrate_value(item, old.elementType, new.elementType)
        )
    if _are_maps_with_same_key_type(old, new):
        return transform_values(
            value, lambda _, item: _migrate_value(item, old.valueType, new.valueType)
        )
    return (value if is_widening(old, new) else lit(None)).cast(new)
