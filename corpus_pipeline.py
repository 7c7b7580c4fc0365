"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
stored and read again as the ``docs`` of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.llm.decontamination import drop_contaminated
from curbcast.llm.exact_dedup import drop_duplicates
from curbcast.llm.language_id import UNKNOWN, fit_language_model, identify_languages
from curbcast.llm.mixing import source_mix
from curbcast.llm.ngram_join import drop_similar
from curbcast.sources.store import checkpointer, temporary_results

LEAST_LANGUAGE_SCORE = 0.1


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the labelled ones are in.

    Texts without letters go, and those whose best language scores too low.
    """
    # the other columns go along in one, so none has the name of a verdict
    others = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "text")).alias("others")
    found = identify_languages(docs.select("text", others), fit_language_model(docs.select("doc_id", "text", "lang")))
    kept = (F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return found.where(kept).select(*("text" if name == "text" else F.col(f"others.`{name}`") for name in docs.columns))


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_duplicates(docs)


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_similar(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources: the documents taken, with ``copies``, how often each is to be used.

    A column ``copies`` that the documents have is replaced.
    """
    return source_mix(docs.drop("copies")).where("copies > 0").select("document.*", "copies")


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_equal_texts),
    ("near duplicates", one_of_similar_texts),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents.

    Only the last stage's rows stay in the checkpoint folder.
    """
    keep = checkpointer(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    with temporary_results(spark):
        save = checkpointer(spark)
        for _, stage in STAGES[:-1]:
            with temporary_results(spark):
                docs = save(stage(spark, docs, data_dir))
        return keep(STAGES[-1][1](spark, docs, data_dir))
