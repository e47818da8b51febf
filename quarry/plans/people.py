"""Person records that arrive as raw JSON or comma-separated text.

JSON payloads are parsed into variants: a payload that is not one complete
JSON object is malformed; ``age`` counts only when it is a JSON integer.
Comma-separated payloads are split at every comma with no quoting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.session import work_dir
from quarry.sources import text
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import read_table


def _records(spark: SparkSession, tables_dir: str, fmt: str) -> DataFrame:
    df = read_table(spark, tables_dir, "people_records", ["record_id", "fmt", "payload"])
    return df.where(F.col("fmt") == fmt).select("record_id", "payload")


def parse_json_people(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Well-formed records (record_id, name, age) and malformed ones (record_id, payload)."""
    doc = records.select("record_id", "payload", text.json_object(F.col("payload")).alias("doc"))
    good = doc.where(F.col("doc").isNotNull()).select(
        "record_id",
        text.json_member(F.col("doc"), "name", "STRING").alias("name"),
        text.json_member(F.col("doc"), "age", "BIGINT").alias("age"),
    )
    bad = doc.where(F.col("doc").isNull()).select("record_id", "payload")
    return good, bad


def named_fields(records: DataFrame, names: str, payload: str = "payload") -> DataFrame:
    """All-text columns named by a space-separated string, from comma-split payloads.

    The first field is kept exactly as written; later fields have white space
    removed at both ends.  A missing field is null.
    """
    schema = StructType([StructField(n, StringType(), True) for n in names.split()])
    parts = text.split_fields(F.col(payload))
    cols = []
    for i, f in enumerate(schema.fields):
        value = text.field(parts, i)
        cols.append((value if i == 0 else text.strip_space(value)).alias(f.name))
    return records.select("record_id", *cols)


def csv_people(records: DataFrame) -> DataFrame:
    """``name`` exactly as written and ``age`` as a whole number (else null)."""
    parts = text.split_fields(F.col("payload"))
    return records.select(
        "record_id",
        text.field(parts, 0).alias("name"),
        text.whole_number(text.field(parts, 1)).alias("age"),
    )


def people_csv_teen_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = f"people_{uuid.uuid4().hex}"
    csv_people(_records(spark, tables_dir, "csv")).createOrReplaceTempView(view)
    return spark.sql(f"SELECT record_id, name FROM {view} WHERE age BETWEEN 13 AND 19")


def people_named_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return named_fields(_records(spark, tables_dir, "csv"), "name age")


def json_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = parse_json_people(_records(spark, tables_dir, "json"))
    return good


def export_json_people(records: DataFrame, target: str, report: str) -> DataFrame:
    """Write name and age of well-formed records as Parquet (overwriting the
    target) and the malformed documents to ``report``; return the records."""
    good, bad = parse_json_people(records)
    write_parquet(good, target, ["name", "age"], mode="overwrite")
    write_parquet(bad, report, mode="overwrite")
    return good


def people_json_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "people_json_to_parquet")
    return export_json_people(
        _records(spark, tables_dir, "json"), f"{out}/people", f"{out}/malformed"
    )


def people_age_next_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_people(spark, tables_dir).select(
        "record_id", "name", (F.col("age") + 1).alias("age_next")
    )


def people_over_21(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_people(spark, tables_dir).where(F.col("age") > 21)


def people_age_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_people(spark, tables_dir).groupBy("age").agg(F.count(F.lit(1)).alias("n"))


JSON_PEOPLE_SQL = """
WITH docs AS (
  SELECT record_id, payload FROM people_records
  WHERE fmt = 'json' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), people AS (
  SELECT record_id,
         CASE WHEN json_type(payload, '$.name') = 'VARCHAR' THEN payload ->> '$.name' END AS name,
         CASE WHEN json_type(payload, '$.age') IN ('BIGINT', 'UBIGINT') THEN CAST(payload ->> '$.age' AS BIGINT) END AS age
  FROM docs
)
"""

CSV_PEOPLE_SQL = r"""
WITH parts AS (
  SELECT record_id, string_split(payload, ',') AS f FROM people_records WHERE fmt = 'csv'
), people AS (
  SELECT record_id, f[1] AS name,
         CASE WHEN len(f) >= 2 THEN regexp_replace(f[2], '^\s+|\s+$', '', 'g') END AS age_text
  FROM parts
)
"""

PEOPLE_CSV_TEEN_NAMES_SQL = CSV_PEOPLE_SQL + r"""
SELECT record_id, name FROM people
WHERE regexp_full_match(age_text, '[+-]?[0-9]+') AND TRY_CAST(age_text AS BIGINT) BETWEEN 13 AND 19
"""

PEOPLE_NAMED_FIELDS_SQL = CSV_PEOPLE_SQL + "SELECT record_id, name, age_text AS age FROM people"

PEOPLE_JSON_TO_PARQUET_SQL = JSON_PEOPLE_SQL + "SELECT record_id, name, age FROM people"

PEOPLE_AGE_NEXT_YEAR_SQL = JSON_PEOPLE_SQL + "SELECT record_id, name, age + 1 AS age_next FROM people"

PEOPLE_OVER_21_SQL = JSON_PEOPLE_SQL + "SELECT record_id, name, age FROM people WHERE age > 21"

PEOPLE_AGE_COUNTS_SQL = JSON_PEOPLE_SQL + "SELECT age, count(*) AS n FROM people GROUP BY age"
