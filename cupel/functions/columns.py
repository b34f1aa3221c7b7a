"""Helpers for combining predicates, searching sorted arrays and quoting SQL text."""

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. The result is true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR. The result is false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_true(condition: Column | str) -> Column:
    """Evaluate a predicate, given as a column or SQL string, treating null as false."""
    if isinstance(condition, str):
        condition = F.expr(condition)
    return F.coalesce(condition, F.lit(False))


def sql_in_condition(expression: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate over any number of strings, or ``false`` if there are none."""
    in_list = ", ".join(map(sql_string, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def long_array(numbers: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal in a single JVM call, regardless of its length."""
    return F.expr(
        f"CAST(array({', '.join(f'{number}L' for number in numbers)}) AS array<bigint>)"
    )


def count_at_most(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements ``<= value`` in an ascending array, using binary search.

    The array may contain up to ``max_length`` elements. Returns 0 for a null array or value.
    """
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(max_length.bit_length() or 1))
    )

    def advance(count: Column, stride: Column) -> Column:
        is_at_most = F.get(sorted_array, count + stride - 1) <= value
        return F.when(is_at_most, count + stride).otherwise(count)

    result = F.aggregate(F.expr(f"array({strides})"), F.lit(0), advance)
    return F.when(sorted_array.isNull(), 0).otherwise(result)


def quoted(identifier: str) -> str:
    """Quote a SQL identifier with backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def cast_as(expression: str, field: StructField) -> str:
    """Build SQL that casts and aliases ``expression`` to the type and name of ``field``."""
    return f"CAST({expression} AS {_sql_type(field.dataType)}) AS {quoted(field.name)}"


def _sql_type(data_type: DataType) -> str:
    match data_type:
        case StructType():
            fields = (
                f"{quoted(field.name)}: {_sql_type(field.dataType)}"
                for field in data_type
            )
            return f"struct<{', '.join(fields)}>"
        case ArrayType():
            return f"array<{_sql_type(data_type.elementType)}>"
        case MapType():
            return (
                f"map<{_sql_type(data_type.keyType)}, {_sql_type(data_type.valueType)}>"
            )
    return data_type.simpleString()


def sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        + "'"
    )


def validate_name(name: str) -> str:
    """Return ``name`` if it is valid in a table, view or directory name; raise otherwise."""
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise ValueError(
            f"{name!r} is unfit for a name: use letters, digits and underscores"
        )
    return name
