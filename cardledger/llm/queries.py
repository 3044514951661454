"""The operators of this package applied to whole tables, each a function of (spark, folder of tables)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import (byte_bpe, language, lexical_search, licences, line_dedup, near_text, near_vectors, packing,
                            quality, secrets, toxicity, warc)
from cardledger.session import checkpoint_dir
from cardledger.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 = 2"
TOXIC_FROM = 0.3


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings that share a label and nearly a direction."""
    return near_vectors.near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every web page, judged by words learned from the documents."""
    model = language.fit(read_table(spark, sf_dir, "documents"))
    return language.identify(read_table(spark, sf_dir, "pages"), model)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document; a quarter of the ids is held out from learning."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, read_table(spark, sf_dir, "labels").where(f"NOT ({HELD_OUT})"))
    return toxicity.with_scores(documents, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document names or carries."""
    return licences.scan_licences(read_table(spark, sf_dir, "documents"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as digests."""
    return byte_bpe.round_trip_digests(read_table(spark, sf_dir, "documents"),
                                       _tokenizer("byte_bpe_multi_50k.tiktoken"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_text.near_duplicates(read_table(spark, sf_dir, "documents"), width=3, percent=85)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ledger of quality rules with the verdict of the current policy."""
    return quality.judge(read_table(spark, sf_dir, "documents"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, and how many of them look live; each source is an owner, and each
    of its languages a repository."""
    documents = read_table(spark, sf_dir, "documents")
    return secrets.secret_report(documents.selectExpr("*", "concat_ws('/', source, lang) AS repo"), repo_col="repo")


def boilerplate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the boilerplate lines of its source."""
    return line_dedup.drop_boilerplate(read_table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document goes in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents closest in words to each benchmark item, where a leaked item would show."""
    return lexical_search.ranked_documents(read_table(spark, sf_dir, "benchmark"), read_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All web pages written to archives and read back, each payload stored once."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    warc.write_archive(read_table(spark, sf_dir, "pages"), folder)
    page = lambda name: F.regexp_extract(name, "([0-9-]+)>$", 1).try_cast("bigint")
    return warc.read_archive(spark, folder).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), warc.header("http_head", "Content-Length").cast("int")).cast("bigint").alias("payload_bytes"),
        F.coalesce(warc.base32_sha1(F.col("payload")), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
