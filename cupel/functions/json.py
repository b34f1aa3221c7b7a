"""Strict JSON parsing in which one invalid field does not affect the others."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.columns import quoted

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_json_field(document: Column, path: str, sql_type: str) -> Column:
    """Extract the field at a dotted ``path`` as ``sql_type``.

    Returns null if the field is missing or has another type, or if any part of the document is
    malformed.
    """
    root_key, *nested_keys = path.split(".")
    for key in reversed(nested_keys):
        sql_type = f"struct<{quoted(key)}: {sql_type}>"
    # Spark ignores trailing content. To detect it, parse [document, sentinel] and require the
    # sentinel to come second. It is the document's own hash, so the document cannot spoof it.
    sentinel = F.xxhash64(document)
    wrapped = F.concat(
        F.lit("["), document, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    parsed = F.from_json(
        wrapped,
        f"array<struct<{quoted(root_key)}: {sql_type}, _seal: bigint>>",
        STRICT_JSON_OPTIONS,
    )
    value = F.transform(
        F.array(parsed),
        lambda pair: F.when(
            F.get(pair, 1)["_seal"] == sentinel, F.get(pair, 0)[root_key]
        ),
    )[0]
    for key in nested_keys:
        value = value[key]
    return value


def extract_json_objects(document: Column, path: str) -> Column:
    """Extract the elements of the array at ``path`` as JSON strings, to be parsed as objects.

    String elements lose their quotes, so any that could be mistaken for an object is set to null.
    """
    elements = extract_json_field(document, path, "array<string>")
    # Quotes inside strings are escaped, so stripping escapes leaves only real fields quoted.
    stripped_json = F.regexp_replace(
        extract_json_field(document, path, "string"), r"\\.", ""
    )
    stripped_elements = F.from_json(stripped_json, "array<string>")
    objects = F.zip_with(
        elements,
        stripped_elements,
        lambda text, stripped: F.when(stripped.contains('"'), text),
    )
    return F.when(document.contains("\\"), objects).otherwise(elements)
