"""Jobs over a folder of Parquet tables, one per corpus operator.

Each takes the session and the folder and returns the operator's result over the whole
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwright.llm import (
    copies,
    decontaminate,
    filter_audit,
    html_text,
    licenses,
    mixing,
    neighbours,
    personal_data,
    phrases,
    quality,
    token_counts,
    toxicity,
)
from cohortwright.llm.learn import is_held_out


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _scored(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, learnt from the labelled ones."""
    documents = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(documents, _table(spark, folder, "labels"))
    return _scored(toxicity.score_toxicity(documents, model, "score"), 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being well written, learnt from the labelled ones."""
    documents = _table(spark, folder, "documents")
    model = quality.fit_quality(documents, _table(spark, folder, "labels"))
    return _scored(quality.score_quality(documents, model, "score"), 0.3)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens."""
    vocabulary = token_counts.load_vocabulary(token_counts.vocabulary_path())
    return token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary).select("doc_id", "n_tokens")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's article text."""
    texts = html_text.extract_text(_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


#: Target mix: weights among siblings, by form of text, then language, then source.
MIX_WEIGHTS = ({"note": 1, "article": 3, "book": 1}, {"en": 3, "de": 1, "fr": 1, "es": 1})


def mixed_documents(documents: DataFrame) -> DataFrame:
    """Half of the corpus by words, mixed to the target weights, one row per use."""
    counted = documents.withColumn("n_words", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")))
    form = F.when(F.col("n_words") < 150, "note").when(F.col("n_words") < 1500, "article").otherwise("book")
    levels = {"form": form, "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix(counted, levels, F.col("n_words"), MIX_WEIGHTS)


def target_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the target mix, with their words and the epoch of each use."""
    return mixed_documents(_table(spark, folder, "documents")).select("doc_id", "lang", "source", "n_words", "epoch")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's license notices."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: three-word shingles, Jaccard similarity 0.9."""
    return copies.find_copies(_table(spark, folder, "documents"), 3, 0.9)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts, all spans, and a digest of those told by form alone."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"), column="spans")
    plain = F.filter("spans", lambda s: s["kind"].isin(*personal_data.PLAIN_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.PLAIN_KINDS), F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five corpus filters remove in every order, for each language."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words go together most."""
    return phrases.find_phrases(_table(spark, folder, "documents"))
