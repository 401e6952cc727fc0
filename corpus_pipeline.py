"""Preparation of a training corpus in five stages.

Each stage takes the documents that the one before kept and returns what it keeps:
documents that are not toxic, their text without lines that occurred before, one document
of each group of near copies, none that quotes a benchmark item, and at last their tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aevault.llm.blocks import checkpointed
from aevault.llm.bpe import decode_texts, default_folder, encode_texts
from aevault.llm.decontaminate import find_items
from aevault.llm.jaccard import link_similar_texts
from aevault.llm.lines import drop_repeated_lines
from aevault.llm.toxicity import fit_toxicity, learning_rows, score_toxicity
from aevault.session import ensure_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text scores below 0.3 for toxicity."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(learning_rows())
    model = fit_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return score_toxicity(docs, model, score="_toxicity").where("_toxicity < 0.3").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of lines that occurred before; those left without any line go."""
    kept = drop_repeated_lines(docs).where("n_removed = 0 or n_removed < n_lines")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of the smallest id in each group of near copies."""
    groups = link_similar_texts(docs)
    others = checkpointed(groups.where("doc_id != component_id").select("doc_id").distinct())
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    found = find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    path = f"{default_folder()}/byte_bpe_50k.json"
    return decode_texts(encode_texts(docs, path).drop("text"), path, text="text").select("doc_id", "ids", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("n-gram jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("bpe encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written in the shared checkpoint folder and read again."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
