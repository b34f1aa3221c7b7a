"""Conform source data with different column types to a declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.columns import quoted


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to the declared types.

    Missing columns and values that cannot be cast, such as NaN or overflowing numbers, become null.
    Floats are cast to decimals from their shortest decimal representation, rounding half up.
    """
    source_cols = {name.lower() for name in df.columns}
    return df.select(
        *(
            (
                F.col(quoted(field.name))
                if field.name.lower() in source_cols
                else F.lit(None)
            )
            .try_cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def extend_schema(declared: StructType, source: StructType) -> StructType:
    """Return the declared schema with any additional source fields appended unchanged."""
    declared_cols = {name.lower() for name in declared.names}
    return StructType(
        [
            *declared,
            *(field for field in source if field.name.lower() not in declared_cols),
        ]
    )
