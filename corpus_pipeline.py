"""Turn raw documents into token ids for training, stage by stage.

Each stage takes (spark, documents, folder of tables) and returns the documents it keeps, with the columns it was
given; the last one adds the token ids. Stages are written as Parquet under the shared checkpoint folder, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm import byte_bpe, contamination, line_quality, near_duplicates, repeated_text
from millstream.llm.tables import written


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose lines look bad to a model learned from the labelled ones."""
    model = line_quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return line_quality.score_quality(docs, model).filter("predicted = 1").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every string of 200 bytes that occurs elsewhere too; characters cut in half go as well."""
    cut = repeated_text.remove_repeated_text(docs, characters=True)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept").cast("string"))
    cut = cut.withColumn("text", text)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    marked = contamination.mark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.filter(F.size("items") == 0).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text by the vocabulary in the folder that TOKENIZER_DIR names."""
    return byte_bpe.encode(docs, byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("drop low quality", drop_low_quality),
    ("drop near duplicates", drop_near_duplicates),
    ("cut repeated text", cut_repeated_text),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("encode tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
