"""Corpus jobs: each takes (spark, folder of tables) and returns its result.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import archive, collocations, divergence, factors, fingerprints, jaccard, language, packing, quality, segments, urls, wrappers
from reelstats.session import Workspace
from reelstats.sources.tables import read_table


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text counts and whether the quality rules keep it."""
    docs = read_table(spark, base_dir, "documents")
    rules = quality.fit_rules(docs, read_table(spark, base_dir, "labels"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality.judge(docs, rules).select(*columns)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shingle count and the smallest document it is linked to, near copies included."""
    return jaccard.near_duplicates(read_table(spark, base_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, how many lie in passages an earlier document has, and a digest of the rest."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    rest = F.coalesce("text", F.lit(""))
    cut = factors.remove_repeats(docs, separator=" ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(rest, 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every document's tokens lie in training sequences of 1024, with a checksum of each piece."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(read_table(spark, base_dir, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit(docs, ~held_out)
    found = docs.select("doc_id", language.identify(model, F.col("text")).alias("found"))
    return found.select("doc_id", held_out.alias("held_out"), "found.lang_pred", "found.score")


#: Whose pages may be used: whole domains, less some languages.
URL_RULES = (
    urls.Rule("com/", "allow"),
    urls.Rule("example.com/en/", "block"),
    urls.Rule("www.example.com/en/", "allow"),
    urls.Rule("net/es/", "block"),
    urls.Rule("net/fr/", "block"),
)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's host and path, the rule that decides on it, and the verdict."""
    return urls.judge(read_table(spark, base_dir, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page as a WARC record, read the records back and say what each holds."""
    workspace = Workspace.create(spark, "archive")
    archive.store(read_table(spark, base_dir, "pages"), workspace)
    page = F.regexp_extract(archive.field("WARC-Refers-To"), r"<urn:page:(-?\d+)>", 1)
    return archive.restore(workspace).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        archive.field("WARC-Type").alias("record_type"),
        page.cast("long").alias("refers_to"),
    )


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and an edited version of it, with their likeness."""
    return fingerprints.compare_with_edits(read_table(spark, base_dir, "documents"))


def document_segmentations(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document's encoding in pieces, the score of its likeliest segmentation, and how close the next ones come.

    ``round_trip`` says whether the encoding decodes to the text.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", "text", segments.n_best(path)("text").alias("best"))
    decoded = segments.decoder(path)("best.ids")
    return found.select(
        "doc_id", "best.n_pieces", "best.score", F.crc32("best.ids").alias("ids_crc32"), "best.others",
        (decoded == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


def source_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and which words set each apart."""
    return divergence.audit_sources(read_table(spark, base_dir, "documents"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each language's phrases whose words keep together far more often than by chance."""
    return collocations.collocations(read_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, without what surrounds it."""
    found = wrappers.main_text(read_table(spark, base_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
