"""From raw documents to training sequences: filter, deduplicate, pack.

``run(spark, folder)`` applies ``STAGES`` in turn to the folder's documents.
Each stage's result is written as Parquet and read back as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import factors, jaccard, language, packing, quality
from reelstats.session import Workspace
from reelstats.sources.tables import read_table

#: A document's stated language is doubted only if another one fits so much better.
CONTRADICTION = 0.1


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or like those labelled as bad."""
    return quality.keep(docs, quality.fit_rules(docs, read_table(spark, sf_dir, "labels")))


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language, or clearly not in the one they are said to be in."""
    found = docs.withColumn("__found", language.identify(language.fit(docs), F.col("text")))
    label, score = F.col("__found.lang_pred"), F.col("__found.score")
    wrong = F.coalesce((F.col("lang") != label) & (score >= CONTRADICTION), F.lit(False))
    return found.where((label != language.UNDETERMINED) & ~wrong).drop("__found")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one row of a document that is there repeatedly."""
    workspace = Workspace.create(spark, "near-duplicates")
    groups = workspace.write(jaccard.near_duplicates(docs, workspace), "groups")
    others = groups.where("component_id <> doc_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    repeated = workspace.write(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that an earlier document has."""
    cut = factors.remove_repeats(docs).select(docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: the pieces of documents in each, with their token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("near duplicates", near_duplicates),
    ("substring dedup", repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    workspace = Workspace.create(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = workspace.write(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
