"""Prepare a corpus for training: from raw documents to token ids, in five stages.

Each stage takes what the one before it kept, written as Parquet. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.byte_bpe import read_ranks, with_checked_token_ids
from rosterlens.llm.common import written
from rosterlens.llm.near_duplicates import without_near_duplicates
from rosterlens.llm.repeated_passages import without_repeated_passages
from rosterlens.llm.source_mix import with_copies
from rosterlens.llm.toxicity import fit_toxicity, with_toxicity

#: Passages of about fifty words are removed where they repeat.
PASSAGE_BYTES = 250
#: Stands for a written U+FFFD for a moment; Unicode reserves these code points for such uses, so texts don't hold them.
WRITTEN_SIGN = "\ufdd0\ufdd1"


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that score below 0.5 for toxicity."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    return with_toxicity(docs, fit_toxicity(docs, labels)).filter("score < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that repeat out of the texts; documents of which nothing is left go."""
    cut = without_repeated_passages(docs, PASSAGE_BYTES)
    changed = F.col("n_removed") > 0
    # a passage may begin or end within a character, whose other bytes then go too; replacement signs that the author wrote stay
    kept = F.replace(F.col("kept").cast("string"), F.lit("\ufffd"), F.lit(WRITTEN_SIGN))
    kept = F.replace(F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit("")), F.lit(WRITTEN_SIGN), F.lit("\ufffd"))
    text = F.when(changed, kept).otherwise(F.col("text"))
    cut = cut.withColumn("text", text).filter(~changed | (F.length(F.trim("text")) > 0))
    size = F.when(changed, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", size).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for."""
    copies = with_copies(docs).filter("copies > 0")
    return copies.withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the same bytes."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = with_checked_token_ids(docs, ranks)
    return encoded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids", "intact")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents of a table folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
