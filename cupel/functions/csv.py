"""Strict CSV field expressions.

Spark's CSV reader is lenient: it reads ``1,200`` and ``1e3`` as numbers and cannot tell a missing
field from an empty one. These expressions accept only the documented format, field by field, and
support Spark code generation.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

# A field and its trailing comma. Possessive quantifiers avoid stack overflow on long quoted fields.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Accepted string formats for each data type.
TYPE_PATTERNS = {
    IntegralType: r"\A-?[0-9]++\z",
    DecimalType: r"\A-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z",
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or all spaces."""
    return F.trim(text) == ""


def is_header(line: Column, names: Sequence[str]) -> Column:
    """Check whether the line's first fields are exactly ``names``, in order, quoted or not."""
    header_pattern = ",".join(
        f'(?:{re.escape(name)}|"{re.escape(name)}")' for name in names
    )
    return F.regexp_instr(line, F.lit(rf"\A{header_pattern}(?:,|\z)")) == 1


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape its doubled inner quotes."""
    length = F.length(field)
    unquoted = F.replace(F.substring(field, 2, length - 2), F.lit('""'), F.lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"') & (length > 1)
    return F.when(is_quoted, unquoted).otherwise(field)


def typed(text: Column, data_type: DataType) -> Column:
    """Cast an unquoted field to ``data_type``, returning null if it is empty or invalid."""
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    for type_class, pattern in TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            return F.when(text.rlike(pattern), text.try_cast(data_type))
    return text.try_cast(data_type)
