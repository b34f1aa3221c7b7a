"""Line-based streaming reads of CSV files in a landing directory.

A producer that writes with multiple tasks may deliver a multipart file: a ``file_name=<name>``
directory of ``part-*`` files, each starting with the header. The parts are treated as one logical
file called ``<name>``, where ``~`` followed by two hex digits encodes a byte.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.csv_records import CSV_SUFFIX
from cupel.sources.files import Location
from cupel.sources.tables import create_file_stream_reader

PART_PATH_PATTERN = (
    r"^(.*/)file_name=((?:[\w.+-]++|~\p{XDigit}{2})++)/(?:[^/]+/)?part-[^/]*$"
)
HIDDEN_NAME_PATTERN = re.compile(rf"(?=[_.]).*{re.escape(CSV_SUFFIX)}", re.DOTALL)


def stream_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the lines of every new ``*.csv`` or part file under ``landing_dir``, recursively.

    Producers must move completed files into place. Lines end with LF or CRLF. Large files are split
    across tasks, and ``in_first_split`` flags the split that starts with the header.
    """
    reader = create_file_stream_reader(spark).options(
        pathGlobFilter=f"{{*{CSV_SUFFIX},part-*}}",
        recursiveFileLookup=True,
        lineSep="\n",
    )
    line = F.col("value")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return reader.text(landing_dir).select(
        F.col("_metadata.file_path").alias("uri"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
        line_without_cr.alias("line_text"),
    )


def original_file_path(uri: Column) -> Column:
    """Return the decoded logical file path for the URI of a file or one of its parts."""
    directory, name = (
        F.regexp_extract(uri, PART_PATH_PATTERN, group) for group in (1, 2)
    )

    def decode_path(path: Column) -> Column:
        return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))

    logical_path = F.concat(
        decode_path(directory), F.url_decode(F.translate(name, "~", "%"))
    )
    return F.when(name == "", decode_path(uri)).otherwise(logical_path)


def escape_file_name(name: Column) -> Column:
    """Encode a file name for use in a ``file_name=<name>`` directory."""
    return F.translate(
        F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A")), "%", "~"
    )


def list_hidden_files(landing_dir: Location) -> list[str]:
    """List the ``*.csv`` files that Spark ignores because their names start with ``_`` or ``.``."""
    hidden_paths, pattern = [], "*"
    while True:
        entries = landing_dir.find(pattern)
        hidden_paths += [
            entry.path for entry in entries if HIDDEN_NAME_PATTERN.fullmatch(entry.name)
        ]
        if all(entry.name.startswith("file_name=") for entry in entries):
            return hidden_paths
        pattern += "/*"
