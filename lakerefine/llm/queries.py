"""The corpus operators applied to the tables of a folder, with production parameters.

Each function takes ``(spark, data_dir)`` and covers the whole table. Where an operator returns texts,
spans or ids, its query returns digests of them, so that results can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.llm import alignment, exact, language, packing, pii, repeats, secrets, simhash, tokens, topk, urls

TOKENIZER_FILE, PIECES_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
#: Sites to crawl or not; paths name the language of a page.
URL_RULES = [
    urls.Rule(True, "com"), urls.Rule(False, "example.com", "/en/"), urls.Rule(True, "www.example.com", "/en/"),
    urls.Rule(False, "net", "/es/"), urls.Rule(False, "net", "/fr/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text they decode to."""
    return tokens.round_trip_digests(_table(spark, data_dir, "documents"), tokenizer_path())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, predicted by a model that learns from three quarters of the labels;
    ``held_out`` marks the rest, for measuring accuracy."""
    docs = _table(spark, data_dir, "documents")
    quarter = F.crc32(F.col("doc_id").cast("string")) % 4
    model = language.learn_languages(docs.where(quarter != 2))
    return language.predict_languages(docs, model).select(
        "doc_id", F.coalesce(quarter == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint over four-word shingles and its group of near copies."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of copies that differ in white space only, and which of them stays."""
    return exact.exact_duplicates(_table(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), tokenizer_path(), END_OF_DOCUMENT, size=2048)
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's spans of personal data, with counts by kind."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find_pii(docs, pii.learn_proposals(docs))
    ruled = F.filter("pii", lambda s: s["kind"] != "other")
    return found.select(
        "doc_id",
        *(F.size(F.filter("pii", _of_kind(k))).cast("long").alias(f"n_{k}") for k in pii.PATTERNS),
        F.sha2(_joined(ruled), 256).alias("base_sha256"),
        _joined(F.col("pii")).alias("spans"))


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets, with counts of those in a known format."""
    docs = _table(spark, data_dir, "documents")
    found = secrets.find_secrets(docs, secrets.common_words(docs))
    known = F.filter("secrets", lambda s: s["kind"] != "password")
    return found.select(
        "doc_id",
        *(F.size(F.filter("secrets", _of_kind(k))).cast("long").alias(f"n_{k}") for k in secrets.KINDS[:3]),
        F.sha2(_joined(known), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that occur again in the corpus."""
    found = repeats.repeat_digests(_table(spark, data_dir, "documents"), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def most_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches, among all others, of every twentieth embedding."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", topk.quantized("embedding").alias("weights"))
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep every page, by the rules for its address or else by its path's template."""
    return urls.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def align_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
    return alignment.align_tokens(_table(spark, data_dir, "documents"), tokenizer_path(), pieces)
