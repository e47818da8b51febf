"""Text-shaped inputs: lines, JSON documents, delimited and fixed-width records.

The parsers work on a column of text so the same code serves files read with
``spark.read.text`` and payload columns of a table.  All of them stay in JVM
expressions (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def strip_space(col: Column) -> Column:
    """Remove white space (not only the blank) at both ends."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line: ``file_name`` and ``line``."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred when none is given."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A headered CSV table with an explicit schema (column names may need backticks)."""
    return spark.read.csv(path, header=True, schema=schema)


def json_object(payload: Column) -> Column:
    """The payload as a variant when it is one complete JSON object, else null.

    The parser stops at the end of the first value; inside an array and as a
    member, whatever follows that value makes the text invalid.
    """
    v = F.try_parse_json(payload)
    alone = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"v":'), payload, F.lit("}"))).isNotNull()
    return F.when(F.schema_of_variant(v).startswith("OBJECT") & alone, v)


def json_member(doc: Column, name: str, type_name: str) -> Column:
    """Member ``name`` of a JSON object when its JSON type is exactly ``type_name``.

    ``type_name`` is a variant type as reported by ``schema_of_variant``, e.g.
    ``BIGINT`` for a JSON integer or ``STRING`` for a JSON string; a quoted
    number is a string and so does not count as an integer.
    """
    member = F.variant_get(doc, f"$.{name}", "variant")
    spark_type = {"BIGINT": "bigint", "STRING": "string", "DOUBLE": "double"}[type_name]
    return F.when(
        F.schema_of_variant(member) == F.lit(type_name),
        F.variant_get(doc, f"$.{name}", spark_type),
    )


def split_fields(text: Column, sep: str = ",") -> Column:
    """Split at every separator, with no quoting; empty fields are kept."""
    return F.split(text, sep, -1)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (from 0) of a split, null when absent."""
    return F.get(parts, index)


def whole_number(text: Column) -> Column:
    """The text read as a whole number after stripping white space, else null."""
    stripped = strip_space(text)
    return F.when(stripped.rlike(WHOLE_NUMBER), stripped.try_cast("bigint"))


def whitespace_fields(line: Column) -> Column:
    """Fields separated by runs of white space, leading and trailing space ignored."""
    return F.split(strip_space(line), r"\s+")
