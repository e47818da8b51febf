"""From raw documents to training sequences.

Bad documents go first, then copies and near copies; what is left is mixed to
the target weights of its sources and packed.  Each stage takes the session,
the documents its predecessor kept, and the folder with all tables.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact_dedup, jaccard_join, mixing, packing, quality_rules
from quarry.llm.queries import SOURCE_WEIGHTS
from quarry.session import work_dir
from quarry.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_any_columns(stage: Stage) -> Stage:
    """Keep a stage's own columns apart from the documents', whatever those are called.

    The stage sees ``doc_id``, ``text`` and ``source`` and the other columns as
    ``other_0``, ``other_1`` and so on; afterwards all have their names again.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [c if c in ("doc_id", "text", "source") else f"other_{k}" for k, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), sf_dir).toDF(*docs.columns)

    return run


@with_any_columns
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learnt from the labelled ones."""
    trees = quality_rules.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.judge_quality(docs, trees).where("quality.kept").select(*docs.columns)


@with_any_columns
def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, that with the smallest id; of repeated rows, one."""
    kept = exact_dedup.exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("id"), "text_sha256").distinct()
    sha256 = F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)
    hashed = docs.withColumn("_sha256", sha256)
    same = (F.col("_sha256") == F.col("text_sha256")) & F.col("doc_id").eqNullSafe(F.col("id"))
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_sha256"]).select(*docs.columns)


@with_any_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones (four fifths of all five-word runs in common); those without an id stay."""
    groups = jaccard_join.similar_groups(docs, words=5, percent=80)
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


@with_any_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mixture takes it: not at all, once or twice."""
    sized = mixing.measured(docs, seed=7)
    plan = mixing.plan_mix(mixing.cut_lineage(sized.select("source", "size", "turn")), SOURCE_WEIGHTS)
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return mixing.take_mix(sized, plan).where("taken > 0").withColumn("copy", F.explode(F.array_repeat(F.lit(0), times))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in sequences of 1,024 tokens, with its token ids."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mix", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is a table of its own in the shared working folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
