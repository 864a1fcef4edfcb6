"""From raw documents to encoded training text.

Each stage takes the documents that the stage before it kept and is stored as a
table before the next one starts, so a lost executor costs a part of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import byte_bpe, decontaminate, language, pii, queries, simhash
from tillwise.session import work_path


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a text in letters; those that are null or have none go.

    A text in a language that no document is labelled with stays too, as it
    counts as the likeliest of the labelled ones.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    guess = language.guess_language(F.col("text"), model, docs)
    return docs.where(guess["lang"] != language.UNKNOWN)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return decontaminate.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with stand-ins for personal data."""
    changed = pii.replace_personal_data(docs, spark.conf.get(queries.PII_KEY_SETTING, "tillwise"))
    return changed.withColumn("n_chars", F.length("text").cast("bigint"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids (four bytes each), the number of tokens,
    and whether the ids decode to the text again."""
    codec = byte_bpe.TokenCodec(spark, queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = docs.withColumn("ids", codec.encode(F.col("text")))
    return encoded.withColumns({
        "n_tokens": (F.length("ids") / 4).cast("bigint"),
        "intact": codec.decode(F.col("ids")) == F.coalesce("text", F.lit("")).cast("binary"),
    })


STAGES = [
    ("language", in_a_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("personal data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_path(spark, "corpus", spark.sparkContext.applicationId, str(uuid.uuid4()))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
