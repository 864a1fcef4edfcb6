"""The operators of this package on the corpus tables of a folder.

Every function takes a session and a folder of ``<table>.parquet`` and works on
all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (
    byte_bpe, decontaminate, language, licences, page_text, passages, pii, simhash, token_counts, url_rules, vector_links,
)

URL_RULES = [
    url_rules.Rule("net", "/", "block"),
    url_rules.Rule("example.net", "/en/", "allow"),
    url_rules.Rule("example.com", "/de/", "block"),
    url_rules.Rule("org", "/fr/", "allow"),
]
#: Longest document, in tokens, that training takes whole.
TOKEN_LIMIT = 2048
#: Stand-ins for personal data depend on this key; jobs set their own.
PII_KEY_SETTING = "spark.tillwise.piiKey"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages may be used, by the rules for their addresses."""
    judged = url_rules.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items too."""
    hits = decontaminate.benchmark_hits(F.col("text"), _table(spark, folder, "benchmark"))
    found = _table(spark, folder, "documents").select("doc_id", hits.alias("hits"))
    items = F.array_join(F.array_sort(F.col("hits.items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "hits.n_words", F.size("hits.words").cast("bigint").alias("n_hit"),
        F.size("hits.items").cast("bigint").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
        (F.size("hits.words") > 0).alias("contaminated"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label that are nearly the same."""
    return vector_links.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same words."""
    return simhash.near_duplicate_texts(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document in bytes and tokens."""
    count = token_counts.token_count(spark, F.col("text"), tokenizer_file("word_bpe_49k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    docs = _table(spark, folder, "documents").select("doc_id", size.alias("n_bytes"), count.alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    codec = byte_bpe.TokenCodec(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = _table(spark, folder, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return docs.select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model that hasn't seen a fifth of
    them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_languages(docs.where(~held_out))
    guess = language.guess_language(F.col("text"), model, docs)
    return docs.select("doc_id", held_out.alias("held_out"), guess.alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their personal data replaced."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pii.replace_personal_data(docs, spark.conf.get(PII_KEY_SETTING, "tillwise"))


def distinct_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier one has too."""
    return passages.remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return licences.scan_licences(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each crawled page."""
    found = page_text.main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
