"""Prepares the documents of a folder for training, stage by stage.

Every stage works on what the one before it kept and hands on a table like ``documents``;
the last adds the epoch in which a document is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwright.llm import copies, decontaminate, passages, toxicity
from cohortwright.llm.queries import mixed_documents
from cohortwright.llm.tables import saved, without
from cohortwright.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not; null and empty texts stay."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    kept = toxicity.score_toxicity(docs, model, "_toxicity").filter("_toxicity < 0.5").select(*docs.columns)
    return saved(kept, small_batches=True)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps of each group of near copies the document with the smallest id; texts without words all stay."""
    return without(docs, copies.find_copies(docs).filter("doc_id != component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages out of all documents but one; documents without other text go."""
    kept = passages.remove_passages(docs, passages.find_passages(docs))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark question; null and empty texts stay."""
    return without(docs, decontaminate.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mixes the documents to the target weights, one row per use; texts without words weigh nothing."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("target mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made from ``documents``; each stage's result is written and reread."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
