"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the table directory. All stages
except the last preserve the input schema, including any extra columns. Nulls, duplicate rows and
empty tables are handled as documented by each stage's underlying operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.llm.language import fit_prototypes, identify_languages
from pigeonhole.llm.mixing import assign_cyclic_weights, mix_sources
from pigeonhole.llm.near_duplicates import drop_near_duplicates
from pigeonhole.llm.queries import (
    MIX_CONFIG,
    SOURCE_WEIGHTS,
    held_out,
    pack_documents,
    read_corpus,
)
from pigeonhole.llm.toxicity import fit_toxicity, score_toxicity
from pigeonhole.operators.staging import materialize_as_table, repartition_small_input

# Cosine similarity threshold. Text in a known language needs about five distinct words to pass.
MIN_LANGUAGE_SCORE = 0.25


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so operators cannot overwrite input columns."""
    return repartition_small_input(docs).select("text", F.struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. Without labels, none are dropped."""
    model = fit_toxicity(docs, read_corpus(spark, sf_dir, "labels").filter(~held_out()))
    return (
        score_toxicity(_wrap_rows(docs), model)
        .filter("predicted = 0")
        .select("document.*")
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    If no document has a language label, there are no prototypes to compare with and all are kept.
    """
    prototypes = fit_prototypes(repartition_small_input(docs).filter(~held_out()))
    if not prototypes.languages:
        return docs
    predictions = identify_languages(_wrap_rows(docs), prototypes)
    return predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(repartition_small_input(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights. Each document appears at most twice, keeping its id."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4096-token sequences and return each segment with its token ids."""
    return pack_documents(repartition_small_input(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_dedup", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results in the shared folder."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_corpus(spark, sf_dir)
    for _, stage in intermediate_stages:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
