"""From raw documents to encoded training text, in five stages.

Each stage is a function of (spark, docs, source_dir) that returns a DataFrame.
All but the last keep the columns of `documents`; each is written as Parquet and
read again before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import bpe, line_dedup, mixing, near_duplicates, quality_rules
from carelake.llm.columns import col, free_name, word_count


def drop_poor_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.keep_good_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without the lines that ten or more different texts share.

    Exact and near copies stay whole, so that the next stage can keep one of them:
    texts that are 80 percent alike have at least that share in common.
    """
    return line_dedup.drop_shared_lines(docs, min_docs=10, once_per_text=True, whole_from=80)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of near duplicates, the document with the smallest id, or one without an id if none has any."""
    return near_duplicates.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sources near their target share of words; a document appears once per copy it is given."""
    size, mix = free_name("size", docs), free_name("mix", docs)
    mixed = mixing.mix_sources(docs.withColumn(size, word_count("text")), size_col=size, mix_col=mix)
    copies = F.explode(F.array_repeat(F.lit(0), F.col(mix)["copies"]))
    return mixed.select(*[col(c) for c in docs.columns], copies.alias(mix)).drop(mix)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each text as packed 32-bit integers, with the document's other columns."""
    vocabulary = bpe.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.encode_texts(docs, vocabulary)
    return encoded.drop("text").withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs all stages over the folder's documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = mixing.stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
