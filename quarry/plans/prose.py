"""Word counts of prose lines, saved as text and appended to a document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_dir
from quarry.sources.sinks import append_documents, write_text
from quarry.sources.tables import read_table


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each token, splitting at every single space and nowhere else.

    Two adjacent spaces give an empty token and an empty line is one empty
    token; tokens compare exactly.  The grouped count pre-aggregates per task,
    so very common tokens do not concentrate rows in one task.
    """
    tokens = lines.select(F.explode(F.split(F.col(line_col), " ", -1)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def save_word_counts(
    counts: DataFrame, text_path: str, store: str, store_format: str = "json",
    store_options: dict[str, str] | None = None,
) -> DataFrame:
    """Write ``word<TAB>count`` lines and append ``{word, count}`` documents.

    Returns the documents as read back from a JSON store.
    """
    counts = counts.persist()
    try:
        write_text(counts, text_path, ["word", "n"])
        docs = counts.select("word", F.col("n").alias("count"))
        append_documents(docs, store, store_format, store_options)
    finally:
        counts.unpersist()
    spark = counts.sparkSession
    if store_format != "json":
        return counts
    return spark.read.schema("word string, count bigint").json(store).select(
        "word", F.col("count").alias("n")
    )


def word_count_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "word_count_to_store")
    lines = read_table(spark, tables_dir, "prose_lines", ["line"])
    return save_word_counts(word_counts(lines), f"{out}/text", f"{out}/documents")


WORD_COUNT_TO_STORE_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(line, ' ')) AS word FROM prose_lines) GROUP BY word
"""
