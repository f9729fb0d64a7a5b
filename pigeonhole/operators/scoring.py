"""Score token bags with a naive Bayes model.

A label's score is its log prior plus the log likelihood of every in-vocabulary term occurrence in
the bag. The bags must come from :func:`~pigeonhole.operators.blocks.assign_blocks`. Results retain
all input columns, except that ``bag`` is dropped unless ``keep_bags`` is set.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pigeonhole.operators.bags import build_token_bags
from pigeonhole.operators.block_scores import BlockScorer, best_labels, contributions
from pigeonhole.operators.blocks import Blocks, get_block_budget, assign_blocks
from pigeonhole.operators.naive_bayes import Model
from pigeonhole.operators.slices import MAX_SLICE_VISITS, SliceGrid, rank_in_slices
from pigeonhole.operators.variants import ModelFamily

PREDICTION_COLUMNS = ("predicted", "score", "confidence")

_LABEL_STATS_SQL = """struct(
    variant, label, xxhash64(label) AS label_key, issue_count, log_prior, unseen_log_likelihood
) AS figures"""
_LABEL_KEYS_SQL = "transform(entries.label, label -> xxhash64(label))"
_SPARSE_CELL_EXPRS = (
    "CAST(cells AS ARRAY<BOOLEAN>) AS learned",
    "array_remove(cells, 0) AS shares",
)


def _uses_weighted_scoring(family: ModelFamily) -> bool:
    return any(variant.weighted_scoring for variant in family.variants)


def _payload_columns(family: ModelFamily) -> list[str]:
    return [
        "label_keys",
        "learned",
        "shares",
        *(["ctf"] if _uses_weighted_scoring(family) else []),
    ]


def _to_sparse_terms(terms: DataFrame, family: ModelFamily) -> DataFrame:
    """Convert term table rows to the sparse representation used for scoring.

    A term has one cell for each of its ``label_keys`` and each variant the block needs. Most cells
    in a family are zero, so ``learned`` is a mask of the nonzero cells and ``shares`` holds their
    values: the weight sums, excluding the factor common to all terms. Variants scored separately
    keep their dense ``cells`` until :func:`_select_variant_cells` selects one variant. Otherwise,
    variants with identical weights share a cell.
    """
    weight_exprs = [
        f"entry.mass_{index} / {f'greatest(ctf_{index}, 1)' if variant.is_weighted else 1}"
        for index, variant in enumerate(family.variants)
    ]
    distinct_weights_sql = ", ".join(
        weight_exprs[index] for index in family.distinct_weights
    )
    cells_sql = f"flatten(transform(entries, entry -> array({distinct_weights_sql})))"
    if family.scored_apart:
        cells_sql = f"array({', '.join(f'transform(entries, entry -> {expr})' for expr in weight_exprs)})"
    ctf_sql = ", ".join(family.names("ctf"))
    rows = terms.drop("met_by").selectExpr(
        f"* EXCEPT (entries, {ctf_sql})",
        f"{_LABEL_KEYS_SQL} AS label_keys",
        f"{cells_sql} AS cells",
        *([f"array({ctf_sql}) AS ctf"] if _uses_weighted_scoring(family) else []),
    )
    return (
        rows
        if family.scored_apart
        else rows.selectExpr("* EXCEPT (cells)", *_SPARSE_CELL_EXPRS)
    )


def _select_variant_cells(rows: DataFrame, family: ModelFamily) -> DataFrame:
    if not family.scored_apart:
        return rows
    variant_rows = rows.selectExpr("* EXCEPT (cells)", "cells[variant] AS cells")
    return variant_rows.selectExpr("* EXCEPT (cells)", *_SPARSE_CELL_EXPRS)


def _is_broadcast_term(blocks: Blocks, family: ModelFamily) -> Column | None:
    """Return a predicate for terms whose payload is broadcast, or None if all are shuffled."""
    # Label keys make up half of a single variant's bytes and are shared by all variants.
    threshold_bytes = blocks.common_above(
        (1 + len(family.variants)) / 2 if family.scored_apart else 1
    )
    return None if threshold_bytes is None else _most_bytes(family) > threshold_bytes


def _fetch_block_terms(blocks: Blocks, model: Model) -> DataFrame:
    """Look up each block's :func:`_to_sparse_terms` rows, omitting broadcast term payloads."""
    terms, family = model.terms, model.family
    if (is_broadcast := _is_broadcast_term(blocks, family)) is not None:
        terms = terms.withColumn("entries", F.when(~is_broadcast, F.col("entries")))
    block_terms = _select_variant_cells(
        blocks.look_up(_to_sparse_terms(terms, family)), family
    )
    return (
        block_terms.filter("shares IS NULL OR size(shares) > 0")
        if family.scored_apart
        else block_terms
    )


def _join_broadcast_terms(rows: DataFrame, blocks: Blocks, model: Model) -> DataFrame:
    """Fill in the payloads omitted by :func:`_fetch_block_terms` with a broadcast join."""
    family = model.family
    payload_cols = _payload_columns(model.family)
    if (is_broadcast := _is_broadcast_term(blocks, family)) is None:
        return rows
    broadcast_terms = F.broadcast(
        _to_sparse_terms(model.terms.filter(is_broadcast), family)
    )
    nested_rows = rows.withColumn("own", F.struct(*payload_cols)).drop(*payload_cols)
    joined = _select_variant_cells(
        nested_rows.join(broadcast_terms, [*family.by, "term"], "left"), family
    )
    return joined.withColumns(
        {name: F.coalesce(f"own.{name}", name) for name in payload_cols}
    ).drop("own")


def _most_bytes(family: ModelFamily) -> Column:
    """Return a tight upper bound on the size in bytes of a term's row in a block."""
    num_variants = len(family.variants)
    num_weights = len(family.distinct_weights)
    cell_bytes = "17L * size(entries)"
    if num_weights > 1 and not family.scored_apart:
        masses_sql = ", ".join(
            f"entries.mass_{index}" for index in family.distinct_weights
        )
        cell_bytes = f"{8 + num_weights}L * size(entries) + 8L * size(array_remove(concat({masses_sql}), 0))"
    key_sql = f"concat_ws('', {', '.join([*family.by, 'term'])})"
    fixed_bytes = (
        128
        + 8 * len(family.by)
        + (24 + 8 * num_variants) * _uses_weighted_scoring(family)
    )
    null_bitmap_bytes = f"size(entries) * {1 + 2 * num_weights}L DIV 8"
    return F.expr(
        f"{fixed_bytes} + octet_length({key_sql}) + {cell_bytes} + {null_bitmap_bytes}"
    )


def _filter_test_bags(bags: DataFrame, family: ModelFamily) -> DataFrame:
    tested_by_sql = (
        f"array({', '.join(variant.tests for variant in family.variants)}) AS tested_by"
    )
    return bags.selectExpr("*", tested_by_sql).filter("array_contains(tested_by, true)")


def _get_terms_by_variant(model: Model) -> DataFrame:
    """Like :func:`_to_sparse_terms`, with a row per term and ``variant`` flagged in ``met_by``."""
    family = model.family
    ctf_sql = f"array({', '.join(family.names('ctf'))})"
    mass_cases = " ".join(
        f"WHEN {index} THEN entries.mass_{index}" for index in family.indices
    )
    divisors = [
        f"ctf_{i}" if variant.is_weighted else "1"
        for i, variant in enumerate(family.variants)
    ]
    rows = model.terms.selectExpr("*", f"{_LABEL_KEYS_SQL} AS label_keys")
    test_terms = rows.selectExpr("*", "posexplode(met_by) AS (variant, is_met)").filter(
        "is_met"
    )
    variant_terms = test_terms.selectExpr(
        "variant",
        "term",
        "label_keys",
        f"{ctf_sql} AS ctf",
        f"CASE variant {mass_cases} END AS masses",
        f"array_repeat(array({', '.join(divisors)})[variant], size(entries)) AS divisors",
    )
    dense_terms = variant_terms.selectExpr(
        "*", "zip_with(masses, divisors, (mass, by) -> mass / by) AS cells"
    )
    return dense_terms.selectExpr("*", *_SPARSE_CELL_EXPRS).select(
        "variant", "term", *_payload_columns(family)
    )


def _plan_slice_grid(bags: DataFrame, model: Model) -> SliceGrid | None:
    """Plan the task grid for slice-based scoring, or return None to use per-block lookups."""
    family = model.family
    if not family.scored_apart or family.by or "met_by" not in model.terms.columns:
        return None
    size_aggs = [
        F.sum(F.when(F.col("met_by")[i], _most_bytes(family))) for i in family.indices
    ]
    max_variant_bytes = max(size or 1 for size in model.terms.agg(*size_aggs).first())
    num_slices = math.ceil(max_variant_bytes / get_block_budget(bags))
    fraction_aggs = [
        F.avg(F.expr(f"if({variant.tests}, 1, 0)")) for variant in family.variants
    ]
    test_fractions = [fraction or 0 for fraction in bags.agg(*fraction_aggs).first()]
    if num_slices * max(sum(test_fractions), 1) > MAX_SLICE_VISITS:
        return None
    return SliceGrid.sized_for(
        bags, len(family.variants), num_slices, max(test_fractions)
    )


def prepare_scoring_inputs(bags: DataFrame, model: Model) -> tuple[Blocks, DataFrame]:
    """Return the blocks of test bags and, per block, model rows for its terms and all labels."""
    family, group_keys = model.family, model.family.by
    test_bags = _filter_test_bags(bags, family)
    variant_sql = f"explode(sequence(0, {max(family.indices)})) AS variant"
    row_bytes = model.terms.select(
        *group_keys, "term", _most_bytes(family).alias("bytes")
    )
    if family.scored_apart:
        test_bags = test_bags.selectExpr("*", variant_sql).filter("tested_by[variant]")
        blocks = Blocks(test_bags, row_bytes, [*group_keys, "variant"])
        block_keys = blocks.keys
    else:
        blocks = Blocks(test_bags, row_bytes, group_keys)
        block_keys = blocks.keys.selectExpr("*", variant_sql)
    labels = block_keys.join(model.labels, [*group_keys, "variant"])
    label_stats = labels.selectExpr(*blocks.keys.columns, _LABEL_STATS_SQL)
    terms = _fetch_block_terms(blocks, model)
    return blocks, terms.unionByName(label_stats, allowMissingColumns=True)


def _score_blocks(
    bags: DataFrame,
    model: Model,
    build_result: Callable[[BlockScorer], pa.Table],
    added_cols_ddl: str,
    keep_bags: bool = False,
) -> DataFrame:
    """Apply ``build_result`` to each block, returning its bags plus the ``added_cols_ddl`` columns."""
    family = model.family
    bag_fields = bags.select("bag").schema.toNullable() if keep_bags else []
    schema = StructType(
        [*bags.drop("bag").schema, *bag_fields, *StructType.fromDDL(added_cols_ddl)]
    )

    def score_block(block_bags: pa.Table, model_rows: pa.Table) -> pa.Table:
        return build_result(BlockScorer(block_bags, model_rows, family, keep_bags))

    blocks, rows = prepare_scoring_inputs(bags, model)
    join_broadcast_terms = partial(_join_broadcast_terms, blocks=blocks, model=model)
    return blocks.apply(score_block, rows, schema, join_broadcast_terms)


def rank_labels(
    bags: DataFrame, model: Model, count: int, keep_bags: bool = False
) -> DataFrame:
    """Return the top ``count`` labels, with their ``rank``, per bag and ``variant`` that tests it.

    Each row has the ``predicted`` label with its ``score`` and ``confidence``. ``label_score`` is
    the score of the bag's true ``label``, if present and known to the model. Ties are broken by
    label in code-point order. A variant with no training data produces one row of nulls per bag.
    """
    prediction_ddl = (
        "predicted string, score double, confidence double, label_score double"
    )
    added_cols_ddl = f"{prediction_ddl}, variant int, rank int"
    if not keep_bags and (grid := _plan_slice_grid(bags, model)):
        family = model.family
        labels = model.labels.selectExpr("variant", _LABEL_STATS_SQL)
        schema = StructType(
            [*bags.drop("bag").schema, *StructType.fromDDL(added_cols_ddl)]
        )
        terms = _get_terms_by_variant(model)
        return rank_in_slices(
            _filter_test_bags(bags, family), terms, labels, family, grid, count, schema
        )
    return _score_blocks(
        bags, model, partial(best_labels, count=count), added_cols_ddl, keep_bags
    )


def predict(bags: DataFrame, model: Model, keep_bags: bool = False) -> DataFrame:
    """Return the top label from :func:`rank_labels` per bag and ``variant`` that tests it."""
    return rank_labels(bags, model, 1, keep_bags).drop("rank")


def predict_issues(
    issues: DataFrame, model: Model, *keep_cols: Column | str
) -> DataFrame:
    """Score issues with a single model, returning ``keep_cols`` and :data:`PREDICTION_COLUMNS`."""
    predictions = predict(assign_blocks(build_token_bags(issues, *keep_cols)), model)
    return predictions.drop("bag_length", "serial", "block", "variant", "label_score")


def explain_predictions(bags: DataFrame, model: Model) -> DataFrame:
    """Return each ``term`` that favors a bag's ``predicted`` label over its ``runner_up``.

    ``contribution`` is the term's score difference between the two. Requires a single-variant
    model, and returns no rows if it has fewer than two labels.
    """
    added_cols_ddl = (
        "predicted string, runner_up string, term string, contribution double"
    )
    return _score_blocks(bags, model, contributions, added_cols_ddl)
