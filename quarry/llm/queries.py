"""Corpus jobs over a folder of tables, each with one row per document unless it says otherwise."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import centroids, exact_dedup, importance, jaccard_join, language, license_scan, main_text, mixing, packing, quality_rules, repeated_passages, secret_scan
from quarry.sources.tables import read_table

#: Sources of a mixture weigh this much, in turn.
SOURCE_WEIGHTS = (3, 1, 2)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat another's text, but for the length of white space."""
    return exact_dedup.exact_duplicates(read_table(spark, sf_dir, "documents"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return license_scan.scan_licenses(read_table(spark, sf_dir, "documents"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passwords, keys and tokens in each document: counts by kind, where they stand, and a digest of that."""
    found = secret_scan.scan_secrets(read_table(spark, sf_dir, "documents"))
    base = [rule.kind for rule in secret_scan.BASE_RULES]
    of_base = F.filter("found", lambda s: s["kind"].isin(base))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base), F.sha2(written(of_base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), os.environ["TOKENIZER_DIR"])


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of each document and whether it is good enough to train on."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    trees = quality_rules.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.judge_quality(docs, trees).select("doc_id", "quality.*")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents connected by sharing nine tenths of their three-word runs."""
    return jaccard_join.similar_groups(read_table(spark, sf_dir, "documents"), words=3, percent=90)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document go into a mixture of one and a half times the corpus."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "source", "text"])
    sized = mixing.cut_lineage(mixing.measured(docs, seed=7).drop("text"))
    return mixing.take_mix(sized, mixing.plan_mix(sized, SOURCE_WEIGHTS)).select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the passages that stand earlier in the corpus."""
    return repeated_passages.remove_repeats(read_table(spark, sf_dir, "documents")).drop("kept_text")


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw as many documents as should be good and harmless, those that read like such ones first.

    The models of good text learn from at most 20,000 labelled documents.
    """
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "quality", "toxic"]).dropna()
    good = labels.where("quality = 1 and toxic = 0").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(20_000)
    share = labels.agg(F.avg(F.expr("quality * (1 - toxic)"))).first()[0] or 0.0
    return importance.resample(read_table(spark, sf_dir, "documents"), good, share, seed=7)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learnt from three quarters of the documents and tried on the rest."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of each web page, without what stands around it."""
    return main_text.extract_main_text(read_table(spark, sf_dir, "pages", ["page_id", "url", "html"]))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forty clusters of the embeddings after five rounds."""
    return centroids.cluster_vectors(read_table(spark, sf_dir, "embeddings"))
