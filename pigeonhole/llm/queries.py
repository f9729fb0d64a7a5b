"""Jobs that run each operator with its production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and
``embeddings`` (vec_id, embedding). The jobs return a compact summary of each row rather than its
text. The ``*_SQL`` constants are equivalent DuckDB queries, used as references in the tests.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.llm.documents import repeat_rows
from pigeonhole.llm.embedding_duplicates import group_similar_vectors
from pigeonhole.llm.language import fit_prototypes, identify_languages
from pigeonhole.llm.licences import common_licences, scan_licences
from pigeonhole.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from pigeonhole.llm.near_duplicates import group_near_duplicates
from pigeonhole.llm.packing import PackingConfig, pack_texts
from pigeonhole.llm.quality import apply_quality_rules
from pigeonhole.llm.sharding import assign_shards
from pigeonhole.llm.token_counts import count_tokens
from pigeonhole.llm.toxicity import fit_toxicity, score_toxicity
from pigeonhole.operators.staging import repartition_small_input
from pigeonhole.sources.filesystem import escape_glob
from pigeonhole.sources.tables import table_path

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = MixConfig(share=1.5, max_copies=2)
PACKING_CONFIG = PackingConfig(tokens=4096, segments=256, loss_tokens=4096, max_gap=64)
END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_MODEL = "piece_bpe_32k.model"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Flag the third of the documents held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, using 16 contiguous id ranges of similar byte size.

    ``law`` names the balancing metric. ``grown_shard`` is null because changing the shard count
    moves every boundary.
    """
    return assign_shards(
        read_corpus(spark, data_dir).select("doc_id", "text"), SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``taken`` from each document for a mix of 150% of the corpus.

    Source weights cycle through 5, 2 and 1, and no source is sampled more than twice. Copies are
    distributed evenly across duplicate rows.
    """
    docs = read_corpus(spark, data_dir)
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG)
    taken_expr = "size * ((copies + repeat) DIV repeats) AS taken"
    return repeat_rows(plan, "repeats").selectExpr(
        "doc_id", "size", "source_size", "target", taken_expr, "source"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes fitted on the training split."""
    docs = repartition_small_input(read_corpus(spark, data_dir))
    predictions = identify_languages(docs, fit_prototypes(docs.filter(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with five-word shingle Jaccard similarity >= 0.75."""
    return group_near_duplicates(repartition_small_input(read_corpus(spark, data_dir)))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, if(len(words) = 0, [], list_distinct([
        array_to_string(words[place:place + 4], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 4, 1))])) AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using models fitted on the labelled training split."""
    docs = read_corpus(spark, data_dir)
    model = fit_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out())
    )
    scored = score_toxicity(repartition_small_input(docs), model)
    return scored.select("doc_id", held_out(), "score", "predicted", "log_ratio")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and whether it passes all quality rules.

    ``base_failed`` flags texts that fail either of the first two rules: too short or too repetitive.
    """
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = apply_quality_rules(
        repartition_small_input(read_corpus(spark, data_dir)), measures=metric_cols
    )
    base_failed_expr = "n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed"
    return evaluated.selectExpr("doc_id", *metric_cols, base_failed_expr, "kept")


QUALITY_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT row_number() OVER () AS serial, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), spelled AS (
    SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT serial, place, [word, lead(word) OVER ahead, lead(word, 2) OVER ahead] AS three
    FROM spelled WINDOW ahead AS (PARTITION BY serial ORDER BY place)
), repeated AS (
    SELECT serial, place FROM windows QUALIFY count(*) OVER (PARTITION BY serial, three) > 1
), covered AS (
    SELECT serial, count(DISTINCT place + step) AS covered
    FROM repeated, range(3) AS steps(step) GROUP BY serial
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        5 * (strlen(array_to_string(lines, '')) - strlen(array_to_string(list_distinct(lines), '')))
            > strlen(body) AS repeats_lines,
        len([word FOR word IN words IF regexp_matches(word, '[\pL\p{Nl}\p{No}]')]) AS n_letter_words
    FROM parts LEFT JOIN covered USING (serial)
)
SELECT * EXCLUDE (repeats_lines, n_letter_words),
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND NOT repeats_lines AND n_symbols <= 0.1 * n_words
        AND n_letter_words >= 0.7 * n_words
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM measured
"""


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences, splitting them where that reduces padding.

    Returns one row per segment, with its source position, sequence offset and ``token_ids``.
    Segments of the same sequence are consecutive.
    """
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    sequences = pack_texts(docs, tokenizer_file, END_ID, PACKING_CONFIG, by_word=True)
    segments = sequences.select("sequence_id", "token_ids", F.inline("segments"))
    return segments.selectExpr(
        *["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"],
        "substring(token_ids, 4 * offset + 1, 4 * length) AS token_ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each packed document segment and a checksum of its token ids."""
    return pack_documents(
        repartition_small_input(read_corpus(spark, data_dir)), tokenizer_dir
    ).selectExpr(
        *["doc_id", "start", "length", "crc32(token_ids) AS ids_crc32"],
        *["doc_tokens", "sequence_id", "offset"],
    )


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's degree and connected component at cosine similarity >= 0.9."""
    return group_similar_vectors(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.9
    )


SIMILAR_VECTOR_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document with its full-text licence match, plus one per notice line."""
    docs = repartition_small_input(read_corpus(spark, data_dir))
    return scan_licences(docs, common_licences(spark), by_line=True)


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, treating the 32,000-piece model as a unigram vocabulary."""
    model_file = tokenizer_path(COUNTING_MODEL, tokenizer_dir)
    return count_tokens(
        repartition_small_input(read_corpus(spark, data_dir)), model_file
    ).select("doc_id", "n_tokens")


JOBS = (
    balanced_shards,
    source_mix,
    document_languages,
    near_duplicate_groups,
    toxicity_scores,
    quality_verdicts,
    packed_pieces,
    similar_vector_groups,
    licence_findings,
    unigram_token_counts,
)
