"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.llm.balanced_mix import mix
from ordermesh.llm.fuzzy_lines import without_repeated_lines
from ordermesh.llm.language_id import fit_languages, with_language
from ordermesh.llm.multiset_hash import edited_fingerprints
from ordermesh.llm.near_documents import near_duplicates
from ordermesh.llm.personal_data import personal_data
from ordermesh.llm.quality_network import fit_quality, with_quality
from ordermesh.llm.statistic_outliers import robust_outliers
from ordermesh.llm.toxicity_chain import fit_toxicity, toxic_documents
from ordermesh.llm.unigram_pieces import Pieces, read_pieces, tokenised
from ordermesh.llm.warc_members import archived_pages

#: Labels of documents whose checksum has this remainder by four are never learned from.
HELD_OUT_REMAINDER = 2
MODEL_FILE = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out():
    """Whether a document is kept for testing classifiers."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT_REMAINDER


def known_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels that classifiers may learn from."""
    return table(spark, folder, "labels").where(~held_out())


def standard_pieces(tokenizer_dir: str | None = None) -> Pieces:
    """Vocabulary of pieces in a folder of tokenizers, by default ``TOKENIZER_DIR``."""
    return read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    documents = table(spark, folder, "documents")
    network = fit_quality(documents, known_labels(spark, folder))
    return with_quality(documents, network).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether robust outlier rules keep it."""
    return robust_outliers(table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Multiset hash of every document, and of a half-edited version of it."""
    return edited_fingerprints(table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, one gzip member per record, and read the records back."""
    return archived_pages(table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of toxicity, and of two kinds of it, for every document, from the labels that are not held out."""
    documents = table(spark, folder, "documents")
    return toxic_documents(documents, fit_toxicity(documents, known_labels(spark, folder)))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand elsewhere before."""
    return without_repeated_lines(table(spark, folder, "documents")).select("doc_id", "text")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they decode to its text."""
    return tokenised(table(spark, folder, "documents"), standard_pieces())


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    mixed = mix(table(spark, folder, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "times"
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(table(spark, folder, "documents"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    documents = table(spark, folder, "documents")
    model = fit_languages(documents.where(~held_out()))
    return with_language(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
