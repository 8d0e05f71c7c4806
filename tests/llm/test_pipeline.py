"""The corpus pipeline on made-up documents: what goes, what stays, and where its tokens end up."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelstats.session import Workspace


def test_stages_keep_one_of_each_document(spark):
    """Clean texts with exact, near and repeated copies, empty and null ones, and columns with clashing names."""
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abdeiklmnorstu"), rng.integers(2, 9))) for _ in range(900)]
    texts = [" ".join(rng.choice(words, rng.integers(80, 400))) for _ in range(60)]
    near = texts[0].split()
    near[40] = "changed"
    texts += [texts[3], " ".join(near), "", None, "too short", " ".join(["again and again"] * 90)]
    rows = [(i, text, "en", "web", len(text or ""), 1, "x") for i, text in enumerate(texts)]
    rows += [rows[7], rows[7]]
    schema = "doc_id long, text string, lang string, source string, n_chars long, n long, class string"
    workspace = Workspace.create(spark, "pipeline-test")
    workspace.write(spark.createDataFrame(rows, schema).repartition(3), "documents.parquet")
    workspace.write(spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id long, quality int, toxic int"), "labels.parquet")

    docs = workspace.read("documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, workspace.root)
        assert docs.columns == workspace.read("documents.parquet").columns
    assert sorted(r.doc_id for r in docs.collect()) == list(range(60))

    tokens = defaultdict(list)
    pieces = corpus_pipeline.run(spark, workspace.root).withColumn("ids", F.col("ids"))
    for r in pieces.orderBy("doc_id", "start").collect():
        assert r.start == len(tokens[r.doc_id])
        tokens[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert {i: tokenizer.decode(ids[:-1]) for i, ids in tokens.items()} == dict(enumerate(texts[:60]))


def test_empty_tables(spark):
    workspace = Workspace.create(spark, "pipeline-test")
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    workspace.write(spark.createDataFrame([], columns), "documents.parquet")
    workspace.write(spark.createDataFrame([], "doc_id long, quality int, toxic int"), "labels.parquet")
    assert corpus_pipeline.run(spark, workspace.root).count() == 0
