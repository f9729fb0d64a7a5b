"""Near-duplicate detection using a chosen-path similarity join on MinHash sketches.

1. Compute a sketch for each text and deduplicate identical shingle sets.
2. Where many sets share a MinHash token, first link them within random blocks. This takes linear
   time and merges a large group of near-duplicates into one component (``family``).
3. Generate candidates from the remaining pairs with the :mod:`pigeonhole.llm.chosen_paths` trees.
4. Fetch only the candidates' texts and verify them on their full shingle sets. Each cluster emits
   one edge per member rather than all pairs, and the edges are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pigeonhole.llm import chosen_paths
from pigeonhole.llm.batches import iter_key_groups
from pigeonhole.llm.chosen_paths import SKETCH_BYTES, ChosenPathConfig
from pigeonhole.llm.documents import document_key, fetch_documents
from pigeonhole.llm.duplicate_groups import (
    group_by_fingerprint,
    is_representative,
    with_component_leaders,
)
from pigeonhole.llm.shingles import (
    compute_minhashes,
    generate_permutations,
    shingle_set,
    cluster_by_jaccard,
)
from pigeonhole.operators.components import connected_components
from pigeonhole.operators.groups import top_n_per_group
from pigeonhole.operators.joins import lookup_join
from pigeonhole.operators.staging import materialize, materialize_as_table
from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SIGNATURE_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "sketch": pa.binary(),
        "first_tokens": pa.list_(pa.int32()),
    }
)


def _compute_signatures(docs: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Compute each row's ``key``, shingle count, shingle set fingerprint and MinHash values.

    Tree roots branch on the full-width values in ``first_tokens``. The sketch uses separate hash
    functions and stores one byte per value.
    """
    if not (0 < config.threshold <= 1 and 0 < config.recall < 1):
        raise ValueError("The threshold must be in (0, 1], and the recall in (0, 1)")
    permutations = generate_permutations(
        SKETCH_BYTES + config.trees * config.branches, config.seed
    )

    def compute_signature(text: str | None) -> tuple:
        shingles = shingle_set(text, config.width)
        if not len(shingles):
            return 0, None, None, None
        minhashes = compute_minhashes(shingles, permutations)
        sketch = (minhashes[:SKETCH_BYTES] % 251).astype(np.uint8).tobytes()
        first_tokens = minhashes[SKETCH_BYTES:].view(np.int32)
        return len(shingles), xxhash.xxh3_128_digest(shingles), sketch, first_tokens

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_signature(text.as_py()) for text in texts], _SIGNATURE_TYPE
        )

    signature_col = F.arrow_udf(
        compute_batch_signatures, from_arrow_type(_SIGNATURE_TYPE)
    )("text").alias("summary")
    signatures = docs.select(document_key("text").alias("key"), signature_col)
    return materialize_as_table(signatures.select("key", "summary.*"))


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its first document's ``key`` and ``repeats``."""
    distinct_docs = signatures.groupBy(*signatures.columns).agg(
        F.count("*").alias("repeats")
    )
    first_doc = F.min(
        F.struct("key", "repeats", "n_shingles", "sketch", "first_tokens")
    )
    distinct_sets = group_by_fingerprint(distinct_docs, first_doc.alias("first"))
    return distinct_sets.select("fingerprint", "serial", "first.*")


def _build_initial_nodes(distinct_sets: DataFrame) -> DataFrame:
    """Return the members of non-singleton first-level nodes, with the node size as ``crowd``."""
    tokens = distinct_sets.select(
        "serial", F.posexplode("first_tokens").alias("branch", "token")
    )
    members = tokens.select("serial", F.xxhash64("branch", "token").alias("node"))
    node_sizes = (
        members.groupBy("node").agg(F.count("*").alias("crowd")).where("crowd > 1")
    )
    sketches = distinct_sets.selectExpr(
        "serial", "serial AS family", "n_shingles", "sketch"
    )
    return materialize(
        lookup_join(members, node_sizes, ["node"]).join(
            sketches.hint("merge"), "serial"
        )
    )


def _find_verified_edges(
    docs: DataFrame,
    distinct_sets: DataFrame,
    tiles: DataFrame,
    config: ChosenPathConfig,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting each tile's candidates by exact Jaccard similarity."""
    threshold = Fraction(config.threshold).limit_denominator(10**6)

    def iter_group_edges(group: pa.RecordBatch) -> Iterator[dict]:
        set_ids = group["serial"].to_pylist()
        shingle_sets = [
            shingle_set(text, config.width) for text in group["text"].to_pylist()
        ]
        for first, *others in cluster_by_jaccard(shingle_sets, threshold):
            yield from ({"a": set_ids[first], "b": set_ids[other]} for other in others)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = (
            edge
            for group in iter_key_groups(batches, "group")
            for edge in iter_group_edges(group)
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk)) for chunk in batched(edges, 8192)
        )

    clusters = chosen_paths.find_candidate_clusters(tiles, config).withColumn(
        "group", F.xxhash64("serials")
    )
    members = clusters.select("group", F.explode("serials").alias("serial"))
    groups_by_set = members.groupBy("serial").agg(
        F.collect_list("group").alias("groups")
    )
    candidate_keys = groups_by_set.join(
        distinct_sets.select("serial", "key", "repeats").hint("merge"), "serial"
    )
    candidate_docs = fetch_documents(
        candidate_keys, docs.select("doc_id", "text"), document_key("text")
    )
    texts = candidate_docs.select(
        F.explode("groups").alias("group"), "serial", "document.text"
    )
    sorted_texts = texts.repartition("group").sortWithinPartitions("group", "serial")
    return sorted_texts.mapInArrow(verify_candidates, "a long, b long")


def _cluster_shingle_sets(
    docs: DataFrame, signatures: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return each distinct set with the key of its component's first document as ``leader``."""
    distinct_sets = _deduplicate_shingle_sets(signatures)
    members = _build_initial_nodes(distinct_sets)
    known_edges = docs.sparkSession.range(0).selectExpr("id AS a", "id AS b")
    oversized_node_members = members.where(F.col("crowd") > config.leaf_size)
    if oversized_node_members.count():
        # Use two nodes per set: their blocks overlap at random, which connects the blocks.
        top_two_nodes = materialize(
            top_n_per_group(oversized_node_members, ["serial"], ["node"], 2, "turn")
        )
        initial_edges = _find_verified_edges(
            docs,
            distinct_sets,
            chosen_paths.assign_diagonal_tiles(top_two_nodes, config),
            config,
        )
        known_edges = connected_components(initial_edges).toDF("a", "b")
        joined = members.join(
            known_edges.toDF("serial", "root").hint("merge"), "serial", "left"
        )
        members = materialize(joined.withColumn("family", F.coalesce("root", "serial")))

    members = members.select("node", "serial", "family", "n_shingles", "sketch")
    tiles = chosen_paths.block_pairs(chosen_paths.build_leaves(members, config))
    edges = _find_verified_edges(docs, distinct_sets, tiles, config).unionByName(
        known_edges
    )
    return with_component_leaders(
        distinct_sets.select("serial", "fingerprint", "key", "repeats"), edges, "key"
    )


def group_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Near-duplicates form connected components. A component's id is its minimum ``doc_id``, and rows
    with that id are marked as kept. Null texts and texts without words never match. Each row is a
    separate document, even if it duplicates another row or shares its id. Rows with a null id are
    matched normally but never kept, and a component with only such rows has a null id. Only
    ``doc_id`` and ``text`` are read, but they are scanned more than once. Empty input returns no rows.
    """
    signatures = _compute_signatures(docs, config)
    leaders = _cluster_shingle_sets(docs, signatures, config).selectExpr(
        "fingerprint", "leader.doc_id AS least"
    )
    fingerprints = signatures.select("key.doc_id", "n_shingles", "fingerprint")
    grouped = lookup_join(fingerprints, leaders, ["fingerprint"], "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(least, doc_id) AS component_id"
    )
    return grouped.select("*", is_representative("doc_id"))


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep exactly one row, with all columns, per component of :func:`group_near_duplicates`.

    The row with the minimum id is kept, with null ids sorted last and ties broken by a hash of the
    text. Texts without words are all kept, except for duplicates of the same row.
    """
    signatures = _compute_signatures(docs, config)
    leaders = (
        _cluster_shingle_sets(docs, signatures, config)
        .where("key = leader")
        .select("key", "repeats")
    )
    empty_doc_keys = (
        signatures.where("n_shingles = 0")
        .groupBy("key")
        .agg(F.count("*").alias("repeats"))
    )
    deduplicated = fetch_documents(
        leaders.unionByName(empty_doc_keys), docs, document_key("text")
    )
    return deduplicated.select("document.*")
