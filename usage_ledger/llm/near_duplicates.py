"""Near-duplicate detection by circulant MinHash (Li and Li, "C-MinHash", 2022) with exact verification.

One permutation maps a text's shingles to positions. A second ranks the positions, and each of its
circular shifts yields one signature coordinate. Texts with an identical signature band share an LSH bucket.

Buckets are neither capped nor expanded into all pairs. Each member is first compared with the bucket's
hub (its most central member), which clusters duplicates in linear time. Texts whose buckets still span
several connected components then go through exact filters, which leave few pairs to verify in full.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_ledger.llm.batches import (
    hash_strings,
    make_list_array,
    map_texts,
    lengths_to_offsets,
    splitmix64,
    split_words,
)
from usage_ledger.llm.components import connected_components
from usage_ledger.llm.frames import (
    force_skew_join,
    named,
    row_key,
    materialize_for_shuffle_join,
    eager_shuffle_cleanup,
    small_arrow_batches,
    unique_column_name,
)
from usage_ledger.llm.set_join import (
    filter_pairs_by_bitmap,
    parity_bitmaps,
    find_candidate_pairs,
)
from usage_ledger.operators.joins import broadcast_if_small, prepare_lookup
from usage_ledger.operators.ordered import top_per_group
from usage_ledger.session import materialize

PERMUTATION_BITS = 20
MAX_FALSE_NEGATIVE_RATE = 1e-5
_SHINGLE_BATCH_SIZE = 2048
_FIRST_PASS_CANDIDATES = 4


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A text under ``width`` words is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    # Pad between texts so that a short text's only shingle doesn't include words from the next text.
    starts = words.offsets[:-1] + np.arange(len(lengths)) * width
    padded = np.zeros(len(words.ids) + (len(lengths) + 1) * width, np.uint64)
    positions = np.arange(len(words.ids)) + np.repeat(
        np.arange(len(lengths)) * width, lengths
    )
    padded[positions] = hash_strings(words.vocabulary)[words.ids]
    multipliers = splitmix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    shingles = splitmix64(
        sum(padded[i : len(padded) - width + i] * multipliers[i] for i in range(width))
    )
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    return [
        _dedupe_sorted(shingles[start : start + count])
        for start, count in zip(starts, counts, strict=True)
    ]


def _dedupe_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))


def generate_permutations(seed: int = 0) -> np.ndarray:
    """Return two permutations of size ``2 ** PERMUTATION_BITS``: one maps shingles to positions, one ranks those."""
    rng = np.random.default_rng(seed)
    return np.stack(
        [rng.permutation(1 << PERMUTATION_BITS).astype(np.uint32) for _ in range(2)]
    )


def circulant_minhash_signatures(
    sets: list[np.ndarray], permutations: np.ndarray, length: int
) -> np.ndarray:
    """Compute signatures where coordinate ``k`` is the minimum rank of a set's positions with ranks shifted by ``k``."""
    initial_permutation, ranks = permutations
    # Row p holds the rank of position p under every shift, so one contiguous read covers all coordinates.
    shifted_ranks = sliding_window_view(
        np.concatenate([ranks, ranks[: length - 1]]), length
    )
    signatures = np.full((len(sets), length), 1 << PERMUTATION_BITS, np.uint32)
    for signature, shingles in zip(signatures, sets, strict=True):
        positions = initial_permutation[
            (shingles >> np.uint64(64 - PERMUTATION_BITS)).astype(np.intp)
        ]
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                signature,
                shifted_ranks[positions[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                ),
                out=signature,
            )
    return signatures


def lsh_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    keys = splitmix64(np.arange(1, bands + 1, dtype=np.uint64))
    for start, end in pairwise(range(0, signatures.shape[1] + 1, bands)):
        keys = splitmix64(keys + signatures[:, start:end])
    return keys.view(np.int64)


def min_shared_bands(similarity: float, bands: int, band_size: int) -> int:
    """Return the highest shared-band threshold (at least 1) within ``MAX_FALSE_NEGATIVE_RATE`` at this similarity."""
    p, cumulative_prob = similarity**band_size, 0.0
    for n_shared in range(bands):
        cumulative_prob += (
            math.comb(bands, n_shared) * p**n_shared * (1 - p) ** (bands - n_shared)
        )
        if cumulative_prob > MAX_FALSE_NEGATIVE_RATE:
            return max(n_shared, 1)
    return bands


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = 75,
    width: int = 5,
    bands: int = 48,
    band_size: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the join key ``row_key`` for each row.

    Two texts match if their sets of ASCII-lowercased ``width``-word shingles have a Jaccard similarity of
    at least ``percent``. Every match is verified on the full sets of shingle hashes. With the defaults, the
    false negative rate is three in a million at the threshold, and far lower for more similar pairs.
    ``component_id`` is the minimum id in the connected component, and the document with that id is kept.

    A null text or one without words matches nothing, and long texts are not truncated. Duplicate rows each
    get an output row. A null id is a component's minimum only if the component has no other id. Other columns
    are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        row_key(doc_id, text).alias("row_key"), named(text).alias("text")
    )
    spark = docs.sparkSession
    with eager_shuffle_cleanup(spark), small_arrow_batches(spark), force_skew_join(
        spark
    ):
        sketches = materialize(_compute_sketches(texts, width, bands, band_size))
        distinct_sets = _group_identical_sets(sketches)
        min_shared = min_shared_bands(percent / 100, bands, band_size)
        members = _bucket_members(distinct_sets, min_shared)
        sets = _load_shingle_sets(
            members.select("node").distinct(), distinct_sets, texts, width
        )

        hub_pairs = (
            members.filter("node != hub")
            .select(F.col("hub").alias("a"), F.col("node").alias("b"))
            .distinct()
        )
        hub_pairs = filter_pairs_by_bitmap(
            hub_pairs, materialize_for_shuffle_join(parity_bitmaps(sets)), percent
        )
        roots = connected_components(_confirmed(hub_pairs, sets, percent))
        candidates = find_candidate_pairs(
            _find_unresolved_nodes(members, roots, min_shared).join(sets, "node"),
            percent,
        )
        component_ids = _min_id_per_component(
            distinct_sets,
            _resolve_components(materialize(candidates), roots, sets, percent),
        )

    doc_id_col = F.col("row_key.doc_id")
    component_id = F.coalesce("component_id", doc_id_col)
    return sketches.join(component_ids, "set_key", "left").select(
        doc_id_col.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id_col.eqNullSafe(component_id).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, deduplicated on id and text.

    If the keys of the rows to drop are small enough to broadcast, only the text of exact duplicate rows is shuffled.
    """
    key_col = unique_column_name(docs, "row_key")
    groups = near_duplicate_groups(docs, doc_id=doc_id, text=text, **options)
    flagged_keys = materialize(
        groups.groupBy(F.col("row_key").alias(key_col), "kept")
        .count()
        .filter("count > 1 OR NOT kept")
    )
    keyed_docs = docs.withColumn(key_col, row_key(doc_id, text))
    duplicate_keys = flagged_keys.filter("kept").select(key_col)
    unique_docs = keyed_docs.join(
        broadcast_if_small(flagged_keys.select(key_col)), key_col, "left_anti"
    )
    if duplicate_keys.count():
        unique_docs = unique_docs.union(
            keyed_docs.join(
                broadcast_if_small(duplicate_keys), key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return unique_docs.select(*map(named, docs.columns))


def _compute_sketches(
    texts: DataFrame, width: int, bands: int, band_size: int
) -> DataFrame:
    permutations = texts.sparkSession.sparkContext.broadcast(generate_permutations())

    def sketch_batch(batch: pa.Array):
        sets = shingle_sets(batch, width)
        band_keys = lsh_band_keys(
            circulant_minhash_signatures(sets, permutations.value, bands * band_size),
            bands,
        )
        set_keys = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ]
        return (
            list(map(len, sets)),
            set_keys,
            make_list_array(band_keys.ravel(), np.arange(len(sets) + 1) * bands),
        )

    return map_texts(
        texts,
        "text",
        "n_shingles long, set_key binary, buckets array<long>",
        lambda: sketch_batch,
    )


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Assign one node id per distinct shingle set, so exact duplicates are processed only once."""
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(
            F.min("row_key.doc_id").alias("first_id"),
            F.min("row_key").alias("row_key"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
    )
    return materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )


def _bucket_members(distinct_sets: DataFrame, min_shared: int) -> DataFrame:
    """Return (bucket, node, hub) for shared buckets. The hub is the member whose shared buckets are largest in total."""
    node_buckets = distinct_sets.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().filter("count > 1")
    members = materialize(
        node_buckets.join(materialize_for_shuffle_join(shared_buckets), "bucket")
    )
    node_stats = members.groupBy("node").agg(
        F.count("*").alias("shared"), F.sum("count").alias("company")
    )
    members = members.join(
        materialize_for_shuffle_join(node_stats.filter(F.col("shared") >= min_shared)),
        "node",
    )
    hub = F.max(F.struct("company", "node"))["node"]
    hubs = members.groupBy("bucket").agg(hub.alias("hub"), F.count("*").alias("n"))
    return materialize(
        members.join(
            materialize_for_shuffle_join(hubs.filter("n > 1")), "bucket"
        ).select("bucket", "node", "hub")
    )


def _load_shingle_sets(
    nodes: DataFrame, distinct_sets: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Recompute the candidates' full shingle sets. Re-reading their texts is cheaper than storing every set."""

    def shingle_batch(batch: pa.Array):
        sets = shingle_sets(batch, width)
        return [
            make_list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets(list(map(len, sets))),
            )
        ]

    candidate_texts = texts.join(
        prepare_lookup(
            distinct_sets.select("node", "row_key").join(nodes.hint("merge"), "node")
        ),
        "row_key",
    )
    deduplicated = candidate_texts.select("node", "text").dropDuplicates(["node"])
    return materialize_for_shuffle_join(
        map_texts(deduplicated, "text", "shingles array<long>", lambda: shingle_batch)
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep pairs (a, b) whose exact Jaccard similarity meets the threshold. ``a`` may be skewed, so it is joined last."""
    pairs_with_sets = pairs.join(sets.toDF("b", "set_b"), "b").join(
        sets.toDF("a", "set_a"), "a"
    )
    intersection_size = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    total_size = (F.size("set_a") + F.size("set_b")).cast("long")
    return pairs_with_sets.filter(
        (100 + percent) * intersection_size >= percent * total_size
    ).select("a", "b")


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots.hint("merge"), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_unresolved_nodes(
    members: DataFrame, roots: DataFrame, min_shared: int
) -> DataFrame:
    """Return (node, root) for nodes sharing enough buckets with other components (hubs excluded) to need verifying."""
    non_hub_members = materialize(_with_roots(members.filter("node != hub"), roots))
    mixed_buckets = (
        non_hub_members.groupBy("bucket")
        .agg((F.min("root") != F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    bucket_counts = (
        non_hub_members.join(materialize_for_shuffle_join(mixed_buckets), "bucket")
        .groupBy("node", "root")
        .count()
    )
    return materialize(bucket_counts.filter(F.col("count") >= min_shared).drop("count"))


def _resolve_components(
    candidates: DataFrame, roots: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the components after every candidate pair is verified, rejected or transitively connected.

    When nodes have many candidates, the closest few are verified first, which connects most of the remaining pairs.
    """

    def merge_components(current_roots: DataFrame, pairs: DataFrame) -> DataFrame:
        edges = materialize(_confirmed(pairs, sets, percent))
        return (
            connected_components(current_roots.toDF("a", "b").unionByName(edges))
            if edges.count()
            else current_roots
        )

    n_pairs, n_nodes = candidates.agg(F.count("*"), F.count_distinct("a")).first()
    if n_pairs > _FIRST_PASS_CANDIDATES * n_nodes:
        roots = merge_components(
            roots,
            top_per_group(
                candidates, ["a"], ["gap", "b"], _FIRST_PASS_CANDIDATES, "rank"
            ),
        )
        for side in "ab":
            candidates_with_roots = _with_roots(
                candidates.withColumn("node", F.col(side)), roots
            )
            candidates = candidates_with_roots.withColumnRenamed("root", f"root_{side}")
        candidates = candidates.filter("root_a != root_b")
    return merge_components(roots, candidates) if n_pairs else roots


def _min_id_per_component(distinct_sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Return (set_key, component_id) for the sets whose component has more than one row."""
    sets_with_roots = materialize(
        _with_roots(
            distinct_sets.select("node", "set_key", "first_id", "copies"), roots
        )
    )
    components = sets_with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("rows")
    )
    duplicate_sets = sets_with_roots.join(
        materialize_for_shuffle_join(components.filter("rows > 1")), "root"
    )
    return materialize_for_shuffle_join(
        duplicate_sets.select("set_key", "component_id")
    )
