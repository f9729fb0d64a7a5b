"""Train multinomial naive Bayes models with DataFrame aggregations.

Given N training issues with K labels and V distinct terms, and smoothing parameter a::

    weight(issue, term)         = c * c * N / (ctf * bag_length)
    log_prior(label)            = ln((issues of the label + a) / (N + a * K))
    log_likelihood(label, term) = ln((weight_sum + a) / (total_weight + a * V))

Here c is the term's frequency in the issue and ctf its frequency across all N issues. Models are
sparse: only observed (label, term) pairs are stored, and all other pairs fall back to the label's
``unseen_log_likelihood``. The vocabulary stays distributed. Only the labels of a single term are
ever collected into an array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pigeonhole.operators.bags import explode_bags
from pigeonhole.operators.joins import broadcast_if_small
from pigeonhole.operators.staging import materialize, materialize_with_size, term_tasks
from pigeonhole.operators.term_sums import compute_partial_sums
from pigeonhole.operators.variants import SINGLE_MODEL_FAMILY, ModelFamily, ModelVariant

# Persists a model table under the given name and returns the persisted DataFrame.
PersistFunc = Callable[[DataFrame, str], DataFrame]

_FLAGS_PER_WORD = 63


@dataclass(frozen=True)
class Model:
    """A fitted model family, often with a single variant. Column suffixes are variant indices.

    Attributes:
        terms: One row per ``term``, with ``ctf_0``, ... and ``entries``. Each entry holds a
            ``label`` seen with the term, its ``issues`` count and their summed ``mass_0``, ...
            In evaluation models, ``met_by`` flags the variants that have the term in both their
            training and test sets.
        labels: One row per ``variant`` and ``label``, with ``issue_count``, ``term_count``,
            ``total_weight``, ``log_prior`` and ``unseen_log_likelihood``; and the variant's
            ``smoothing``, ``train_issues`` (N), ``label_count`` (K) and ``vocabulary_size`` (V).
    """

    terms: DataFrame
    labels: DataFrame
    family: ModelFamily = SINGLE_MODEL_FAMILY


def _checkpoint(rows: DataFrame, _name: str) -> DataFrame:
    return materialize(rows)


def fit(
    bags: DataFrame,
    family: ModelFamily = SINGLE_MODEL_FAMILY,
    keep: PersistFunc = _checkpoint,
) -> Model:
    """Fit a model on token bags. The target column ``label`` must not be null."""
    bags = bags.withColumn("copies", F.lit(1))
    terms = keep(_build_term_table(_term_counts(bags, family), family), "terms")
    return _build_model(terms, bags, family, keep)


def _build_model(
    terms: DataFrame, bags: DataFrame, family: ModelFamily, keep: PersistFunc
) -> Model:
    totals = _label_totals(terms, _issue_counts(bags, family), family)
    return Model(terms, keep(build_label_table(totals, family), "labels"), family)


def _build_evaluation_model(
    terms: DataFrame, bags: DataFrame, family: ModelFamily
) -> Model:
    model = _build_model(terms, bags, family, _checkpoint)
    return replace(model, terms=terms.filter("array_contains(met_by, true)"))


def fit_for_evaluation(bags: DataFrame, family: ModelFamily) -> Model:
    """Like :func:`fit`, but prune the model for scoring only the test split of ``bags``.

    Label statistics cover all terms. The term table retains only those in both the training and
    test sets of a variant, so the many terms unique to one issue are never shuffled again.
    """
    bags = bags.withColumn("copies", F.lit(1))
    terms = materialize(
        _build_term_table(_term_counts(bags, family, with_tests=True), family)
    )
    return _build_evaluation_model(terms, bags, family)


def fit_for_evaluation_and_serving(
    bags: DataFrame, family: ModelFamily, keep: PersistFunc
) -> tuple[Model, Model]:
    """Fit an evaluation model (see :func:`fit_for_evaluation`) and a serving model in one pass.

    The serving model is the default variant trained on all bags, and is persisted with ``keep``.
    """
    bags = bags.withColumn("copies", F.lit(1))
    serving_index = len(family.variants)
    extended_family = replace(
        family, variants=[*family.variants, ModelVariant(tests="false")]
    )
    terms = materialize(
        _build_term_table(
            _term_counts(bags, extended_family, with_tests=True), extended_family
        )
    )
    entries_sql = f"transform(entries, e -> struct(e.label, e.issues, e.mass_{serving_index} AS mass_0))"
    serving_terms = terms.selectExpr(
        *family.by, "term", f"ctf_{serving_index} AS ctf_0", f"{entries_sql} AS entries"
    )
    serving_model = _build_model(
        keep(serving_terms, "terms"), bags, ModelFamily(by=family.by), keep
    )
    return (
        _build_evaluation_model(terms.drop(f"ctf_{serving_index}"), bags, family),
        serving_model,
    )


def update(model: Model, bags: DataFrame, keep: PersistFunc = _checkpoint) -> Model:
    """Incrementally update a model, adding each bag ``copies`` times (negative values subtract).

    Counts are additive, so the result equals a full refit without rereading other training issues.
    Only the terms in ``bags`` are re-aggregated. ``bags`` should already be materialized.
    """
    family = model.family
    join_keys = [*family.by, "term"]
    affected_keys = broadcast_if_small(
        *materialize_with_size(explode_bags(bags).select(*join_keys).distinct())
    )
    # Only a term's total frequency matters, so assign all of it to the first entry.
    frequency_exprs = [
        f"if(place = 0, ctf_{i}, 0) AS frequency_{i}" for i in family.indices
    ]
    entries = _explode_entries(model.terms.join(affected_keys, join_keys, "left_semi"))
    existing_counts = entries.selectExpr(*join_keys, "entry.*", *frequency_exprs)
    counts = existing_counts.unionByName(_term_counts(bags, family, by_term=False))
    updated_terms = _build_term_table(
        counts.repartition(term_tasks(bags), *join_keys), family
    )
    terms = keep(
        model.terms.join(affected_keys, join_keys, "left_anti").unionByName(
            updated_terms
        ),
        "terms",
    )

    issue_counts = model.labels.select(*family.by, "variant", "label", "issue_count")
    totals = _label_totals(
        terms, issue_counts.unionByName(_issue_counts(bags, family)), family
    )
    return Model(terms, keep(build_label_table(totals, family), "labels"), family)


def _issue_counts(bags: DataFrame, family: ModelFamily) -> DataFrame:
    """Return each bag's contribution to its label's issue count, per variant that trains on it."""
    train_conditions = ", ".join(variant.trains for variant in family.variants)
    train_rows = bags.selectExpr(
        "*", f"posexplode(array({train_conditions})) AS (variant, trains)"
    ).filter("trains")
    return train_rows.selectExpr(
        *family.by, "variant", "label", "copies AS issue_count"
    )


def _pack_flags_sql(prefix: str, conditions: Sequence[str]) -> dict[str, str]:
    """Build SQL for bitmask columns ``<prefix>_0``, ... with one bit per condition."""
    bitmasks = {}
    for index, condition in enumerate(conditions):
        word, bit = divmod(index, _FLAGS_PER_WORD)
        bitmasks.setdefault(f"{prefix}_{word}", []).append(
            f"if({condition}, {2**bit}L, 0L)"
        )
    return {column: " + ".join(bits) for column, bits in bitmasks.items()}


def _unpack_flag_sql(prefix: str, index: int) -> str:
    """Build SQL that tests one flag packed by :func:`_pack_flags_sql`."""
    word, bit = divmod(index, _FLAGS_PER_WORD)
    return f"getbit({prefix}_{word}, {bit}) = 1"


def _term_counts(
    bags: DataFrame, family: ModelFamily, with_tests: bool = False, by_term: bool = True
) -> DataFrame:
    """Compute partial sums of ``issues``, frequencies and masses per term and label.

    Variants with identical expressions share metric columns until after the shuffle, when
    per-variant flags are used to expand them.

    Args:
        with_tests: Whether to include test bags, flagged with the variants that test them.
        by_term: Whether to repartition the result by term.
    """
    flags = _pack_flags_sql("trains", [variant.trains for variant in family.variants])
    is_training_row = " OR ".join(f"{name} != 0" for name in flags)
    test_flags = (
        _pack_flags_sql("tests", [variant.tests for variant in family.variants])
        if with_tests
        else {}
    )
    flags |= test_flags
    alias_by_expr = {f"bigint(if({is_training_row}, copies, 0))": "issues"}
    metric_exprs = []
    for i, variant in enumerate(family.variants):
        count = _combine_part_counts_sql(variant, "occurrences")
        length = _combine_part_counts_sql(variant, "bag_length")
        frequency = f"least({count}, 1)" if variant.weighting == "document" else count
        weight = f"{count} / greatest({length}, 1)" if variant.is_weighted else "1D"
        for name, expr in (("frequency", frequency), ("mass", f"{count} * {weight}")):
            column = alias_by_expr.setdefault(
                f"copies * {expr}", f"figure_{len(alias_by_expr)}"
            )
            metric_exprs.append(
                f"if({_unpack_flag_sql('trains', i)}, {column}, 0) AS {name}_{i}"
            )

    flagged_bags = bags.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in flags.items()]
    )
    terms = explode_bags(
        flagged_bags.filter(" OR ".join(f"{name} != 0" for name in flags))
    )
    group_keys = [*family.by, "term", "label"]
    term_metrics = terms.selectExpr(
        *group_keys,
        *flags,
        *[f"{expr} AS {name}" for expr, name in alias_by_expr.items()],
    )
    partial_sums = compute_partial_sums(term_metrics, [*group_keys, *flags])
    if by_term:
        partial_sums = partial_sums.repartition(term_tasks(bags), *family.by, "term")
    return partial_sums.selectExpr(*group_keys, *test_flags, "issues", *metric_exprs)


def _combine_part_counts_sql(variant: ModelVariant, count_col: str) -> str:
    """Build SQL for a count column, as a weighted sum of per-part counts for itemized bags."""
    if variant.mix is None:
        return count_col
    return f"({' + '.join(f'{weight} * {count_col}.{part}' for part, weight in variant.mix.items())})"


def _build_term_table(term_counts: DataFrame, family: ModelFamily) -> DataFrame:
    """Build :attr:`Model.terms` from partial sums with the schema of :func:`_term_counts`."""
    test_flag_cols = [
        name
        for name in term_counts.drop(*family.by).columns
        if name.startswith("tests_")
    ]
    metric_cols = ["issues", *family.names("frequency"), *family.names("mass")]
    counts = term_counts.groupBy(*family.by, "term", "label").agg(
        *[F.expr(f"sum({name}) AS {name}") for name in metric_cols],
        *[F.expr(f"bit_or({name}) AS {name}") for name in test_flag_cols],
    )
    # Even frequent terms have only one row per label here, so window partitions stay small. A
    # window needs one sort, whereas a groupBy with collect_list would need two.
    term_window = f"OVER (PARTITION BY {', '.join([*family.by, 'term'])})"
    entry_sql = f"struct(label, issues, {', '.join(family.names('mass'))})"
    terms = counts.selectExpr(
        "*", f"if(issues > 0, {entry_sql}, NULL) AS entry"
    ).selectExpr(
        *family.by,
        "term",
        "label",
        *[
            f"sum(frequency_{index}) {term_window} AS ctf_{index}"
            for index in family.indices
        ],
        f"collect_list(entry) {term_window} AS entries",
        *[f"bit_or({name}) {term_window} AS {name}" for name in test_flag_cols],
    )
    if test_flag_cols:
        in_train_and_test = ", ".join(
            f"ctf_{i} > 0 AND {_unpack_flag_sql('tests', i)}" for i in family.indices
        )
        terms = terms.withColumn("met_by", F.expr(f"array({in_train_and_test})")).drop(
            *test_flag_cols
        )
    return terms.filter("label = get(entries, 0).label").drop("label")


def _explode_entries(terms: DataFrame) -> DataFrame:
    """Explode to one row per term and ``entry``, with its zero-based index in ``place``."""
    return terms.selectExpr("*", "posexplode(entries) AS (place, entry)")


def _variant_value_sql(values: Iterable[object]) -> str:
    """Build SQL that indexes ``values`` by the row's ``variant``."""
    return f"array({', '.join(map(str, values))})[variant]"


def _label_totals(
    terms: DataFrame, issue_counts: DataFrame, family: ModelFamily
) -> DataFrame:
    """Aggregate per variant and label. A term counts towards V under its first entry's label."""
    stack_args = ", ".join(
        f"{index}, entry.mass_{index}, ctf_{index}" for index in family.indices
    )
    unpivot_sql = f"stack({len(family.variants)}, {stack_args}) AS (variant, mass, ctf)"
    entries = (
        _explode_entries(terms)
        .selectExpr(*family.by, "entry.label", "place", unpivot_sql)
        .filter("ctf > 0")
    )
    return (
        entries.unionByName(issue_counts, allowMissingColumns=True)
        .groupBy(*family.by, "variant", "label")
        .agg(
            F.expr("coalesce(sum(issue_count), 0) AS issue_count"),
            F.expr("count_if(mass > 0) AS term_count"),
            F.expr("count_if(place = 0) AS first_terms"),
            F.expr("coalesce(sum(mass), 0) AS mass"),
            F.expr("coalesce(sum(mass / ctf), 0) AS mass_per_ctf"),
        )
    )


def build_label_table(totals: DataFrame, family: ModelFamily) -> DataFrame:
    """Build :attr:`Model.labels` from the term table's totals per variant and label."""
    model_window = f"OVER (PARTITION BY {', '.join([*family.by, 'variant'])})"
    label_stats = totals.selectExpr(
        "*",
        f"{_variant_value_sql(f'double({v.smoothing})' for v in family.variants)} AS smoothing",
        f"sum(issue_count) {model_window} AS train_issues",
        f"count_if(issue_count > 0) {model_window} AS label_count",
        f"sum(first_terms) {model_window} AS vocabulary_size",
    )
    is_weighted = _variant_value_sql(variant.is_weighted for variant in family.variants)
    return label_stats.filter("issue_count > 0").selectExpr(
        "* EXCEPT (first_terms, mass, mass_per_ctf)",
        f"if({is_weighted}, mass_per_ctf * train_issues, mass) AS total_weight",
        "ln((issue_count + smoothing) / (train_issues + smoothing * label_count)) AS log_prior",
        """ln(try_divide(smoothing, total_weight + smoothing * vocabulary_size))
           AS unseen_log_likelihood""",
    )
