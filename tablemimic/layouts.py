"""Comparison of a table's schema with its expected schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructField, StructType

from tablemimic.errors import SchemaMismatch


@dataclass(frozen=True)
class SchemaDiff:
    """Sorted names of the columns that are missing, are unexpected, or have a mismatched type."""

    missing: list[str]
    extra: list[str]
    retyped: list[str]

    @property
    def same(self) -> bool:
        return not (self.missing or self.extra or self.retyped)

    def describe(self) -> str:
        mismatches = {
            "missing": self.missing,
            "extra": self.extra,
            "differently typed": self.retyped,
        }
        return "; ".join(
            f"{kind} columns: {', '.join(names)}"
            for kind, names in mismatches.items()
            if names
        )

    def require_same(self, table_label: str) -> None:
        if not self.same:
            raise SchemaMismatch(f"wrong layout of {table_label}: {self.describe()}")


def compare_schemas(
    actual: StructType, expected: StructType, check_nullability: bool = False
) -> SchemaDiff:
    """Compare schemas by column name and type, including nested structs and arrays. Column order is ignored."""
    actual_cols = set(actual.names)
    expected_cols = set(expected.names)
    retyped = (
        name
        for name in actual_cols & expected_cols
        if not is_same_type(actual[name], expected[name], check_nullability)
    )
    return SchemaDiff(
        sorted(expected_cols - actual_cols),
        sorted(actual_cols - expected_cols),
        sorted(retyped),
    )


def is_same_type(
    left: StructField, right: StructField, check_nullability: bool = False
) -> bool:
    if check_nullability:
        return (left.dataType, left.nullable) == (right.dataType, right.nullable)
    return left.dataType.simpleString() == right.dataType.simpleString()
