"""Incremental merge of arriving ratings into a table keyed by (user, item).

Each micro-batch is validated; valid rows are reduced to the latest rating
per pair inside the batch and written as a new version, invalid rows go to a
quarantine version.  "Latest wins" (later ``rated_at``, then the higher
rating) is commutative and idempotent, so the current table is simply the
maximum per key over all versions, whatever the batch boundaries or replays.
``compact`` rewrites the versions as one table when they pile up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import ratings as R

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double, rated_at timestamp"


def read_ratings_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def merge_stream(
    ratings: DataFrame, table_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        valid, invalid = R.split_valid(batch)
        R.latest_per_pair(valid).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
        invalid.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")

    writer = ratings.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged table: the latest valid rating per (user, item) over all versions."""
    versions = spark.read.parquet(table_path).drop("batch_id")
    return R.latest_per_pair(versions)


def compact(spark: SparkSession, table_path: str, target: str) -> DataFrame:
    """Write the merged table once, for readers that should not scan every version."""
    current_table(spark, table_path).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
