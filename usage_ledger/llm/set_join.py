"""Candidate generation for a set similarity join across components, without shuffling a full set for each pair.

Two exact filters are applied in sequence. The prefix filter (Xiao et al., "PPJoin", 2008) pairs sets only if they
share one of their rarest elements, which prunes pairs that share only a common passage. Pages built from a few
boilerplate passages have no rare elements, so parity bitmaps are also compared (Sandes et al., "Bitmap filter", 2020).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usage_ledger.llm.batches import map_chunks, splitmix64
from usage_ledger.llm.frames import bind_once, materialize_for_shuffle_join
from usage_ledger.session import materialize

TILE_ROWS = 512
_TILE_BYTES = _BUNDLE_BYTES = 4 << 20
_BYTES_PER_ENTRY = 64
_WORD_BATCH_SIZE = 1 << 18
_BUCKET_KEYS = ["shingle", "scale", "of_main"]


def find_candidate_pairs(
    nodes: DataFrame, threshold_pct: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return all pairs (a, b) with different roots whose Jaccard similarity could reach ``threshold_pct`` percent.

    ``nodes`` has the columns (node, root, shingles). The output column ``gap`` is a lower bound on the size of the
    symmetric difference divided by the sum of the set sizes. To avoid skew, the nodes containing a shingle are split
    into tiles of about ``tile_rows`` rows and each tile pair is compared independently, so one shingle can span tasks.
    """
    entries = materialize(
        _build_bucket_entries(_compute_prefixes(nodes, threshold_pct), threshold_pct)
    )
    buckets = materialize_for_shuffle_join(_summarise_buckets(entries, tile_rows))
    own, other = (
        F.when(F.col("is_smaller"), F.col(a)).otherwise(F.col(b))
        for a, b in ("ab", "ba")
    )
    eligible = entries.join(buckets, _BUCKET_KEYS).filter(
        (other.size <= F.col("reach")) & (F.col("size") <= other.reach)
    )

    own_tile = F.pmod(F.xxhash64("node"), own.tiles)
    other_tile = F.col("other_tile")
    tile_pair = F.when(F.col("is_smaller"), F.array(own_tile, other_tile)).otherwise(
        F.array(other_tile, own_tile)
    )
    cells = (
        eligible.join(parity_bitmaps(nodes).drop("size").hint("merge"), "node")
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), other.tiles - 1)))
        .withColumn("cell", F.xxhash64(*_BUCKET_KEYS, tile_pair))
        .select(
            "cell", "scale", "is_smaller", "node", "root", "size", "reach", "bitmap"
        )
    )

    # Most cells (tile pairs) are tiny, so batch them into bundles to reduce the number of Python UDF calls.
    shuffled_rows = F.col("a.rows") * F.col("b.tiles") + F.col("b.rows") * F.col(
        "a.tiles"
    )
    n_bundles = math.ceil(
        (buckets.agg(F.sum(shuffled_rows * _entry_bytes())).first()[0] or 1)
        / _BUNDLE_BYTES
    )
    grouped = cells.withColumn("bundle", F.pmod("cell", F.lit(n_bundles))).groupBy(
        "scale", "bundle"
    )
    pairs = grouped.applyInArrow(
        lambda rows: compare_tiles(rows, threshold_pct), "a long, b long, gap double"
    )
    return pairs.distinct()


def _compute_prefixes(nodes: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each node's prefix: the shingles that could be the first it shares with a similar set.

    Shingles are ordered rarest first, starting with those unique to one component. The overlap of two sets is limited
    to the suffix starting at their first shared shingle. This gives ``reach``, an upper bound on the other set's size.
    """
    postings = nodes.select(
        "node",
        "root",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("node")).alias("held_by"),
        (F.min("root") != F.max("root")).alias("mixed"),
    )
    # Collapse shingles with identical posting lists, such as those from one passage, into a single join key.
    by_posting_list = shingle_stats.filter("mixed").groupBy("holders", "held_by")
    shingle_groups = by_posting_list.agg(
        F.min("shingle").alias("shingle"), F.count("*").alias("n")
    )
    suffix_length = F.sum("n").over(
        Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    )
    max_match_size = F.floor(
        (100 + threshold_pct) * suffix_length / threshold_pct
    ) - F.col("size")
    return materialize(
        postings.join(
            materialize_for_shuffle_join(shingle_groups.drop("held_by")), "shingle"
        )
        .select(
            "shingle",
            "root",
            "node",
            F.col("size").cast("long"),
            max_match_size.alias("reach"),
        )
        .filter(100 * F.col("reach") >= threshold_pct * F.col("size"))
    )


def _bitmap_scale(size: Column) -> Column:
    """Return the scale of a set's bitmap: ``2 ** scale`` 64-bit words, or two to four bits per element."""
    return F.greatest(F.ceil(F.log2(size)) - 5, F.lit(0))


def _entry_bytes() -> Column:
    return 8 * F.pow(2, "scale") + _BYTES_PER_ENTRY


def _build_bucket_entries(prefixes: DataFrame, threshold_pct: int) -> DataFrame:
    """Assign each prefix row to the buckets where its set can be the smaller or the larger side of a pair.

    A pair is bucketed at the scale of its smaller set, whose ``reach`` must be at least its own size. Nodes in a
    shingle's most frequent component are paired only with other components, so pairs within a large group of
    duplicates are never generated.
    """
    root_counts = prefixes.groupBy("shingle", "root").count()
    main_roots = root_counts.groupBy("shingle").agg(
        F.max(F.struct("count", "root"))["root"].alias("main")
    )
    size = F.col("size")
    is_smaller = F.col("is_smaller")
    in_main = F.col("root") == F.col("main")
    min_size = F.when(is_smaller, size).otherwise(F.ceil(threshold_pct * size / 100))
    return (
        prefixes.join(materialize_for_shuffle_join(main_roots), "shingle")
        .withColumn("is_smaller", F.explode(F.lit([True, False])))
        .withColumn("of_main", F.explode(F.lit([True, False])))
        .filter(
            F.when(is_smaller, F.col("of_main") == in_main).otherwise(
                ~(F.col("of_main") & in_main)
            )
        )
        .filter(min_size <= F.col("reach"))
        .withColumn(
            "scale",
            F.explode(
                F.sequence(
                    _bitmap_scale(min_size), _bitmap_scale(F.least(size, "reach"))
                )
            ),
        )
        .drop("main")
    )


def _summarise_buckets(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Aggregate row counts, tile counts and size bounds for the smaller (``a``) and larger (``b``) side of each bucket.

    Buckets with an empty side or incompatible size bounds are dropped.
    """
    rows_per_tile = F.least(F.lit(tile_rows), F.ceil(_TILE_BYTES / _entry_bytes()))

    def summarise_side(in_side: Column) -> Column:
        n_rows = F.count_if(in_side)
        size = F.when(in_side, F.col("size"))
        reach = F.when(in_side, F.col("reach"))
        size_bounds = F.min(size).alias("size"), F.max(reach).alias("reach")
        return F.struct(
            n_rows.alias("rows"),
            F.ceil(n_rows / rows_per_tile).alias("tiles"),
            *size_bounds,
        )

    sides = summarise_side(F.col("is_smaller")).alias("a"), summarise_side(
        ~F.col("is_smaller")
    ).alias("b")
    return (
        entries.groupBy(*_BUCKET_KEYS)
        .agg(*sides)
        .filter("a.size <= b.reach AND b.size <= a.reach")
    )


def parity_bitmaps(nodes: DataFrame) -> DataFrame:
    """Return (node, size, bitmap) for each node.

    Each element flips one bit, so the Hamming distance between two bitmaps is a lower bound on the size of
    the sets' symmetric difference.
    """

    def build_bitmap(shingles: pa.ListScalar, scale: int) -> np.ndarray:
        bit_positions = splitmix64(shingles.values.to_numpy().view(np.uint64)).view(
            np.int64
        ) & ((64 << scale) - 1)
        return np.packbits(np.bincount(bit_positions, minlength=64 << scale) & 1).view(
            np.int64
        )

    def init_task():
        return lambda sets, scales: [list(map(build_bitmap, sets, scales.to_pylist()))]

    sets = nodes.select(
        "node", F.size("shingles").cast("long").alias("size"), "shingles"
    )
    return map_chunks(
        sets,
        "shingles",
        [F.col("shingles"), _bitmap_scale(F.col("size"))],
        "bitmap array<long>",
        init_task,
    )


def _can_reach_threshold(diff_size, total_size, threshold_pct: int):
    """Check whether two sets can meet the threshold, given their symmetric difference size and the sum of their sizes."""
    return (100 + threshold_pct) * diff_size <= (100 - threshold_pct) * total_size


def filter_pairs_by_bitmap(
    pairs: DataFrame, bitmaps: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep the pairs (a, b) not ruled out by their set sizes or ``parity_bitmaps``. Column ``a`` may have hot keys."""
    for side in "ba":
        pairs = pairs.join(bitmaps.toDF(side, f"size_{side}", f"bitmap_{side}"), side)
    n_words = F.least(F.size("bitmap_a"), F.size("bitmap_b"))
    zero = F.lit(0).cast("long")

    def hamming_distance(words: Column) -> Column:
        def xor_fold(offset: Column) -> Column:
            return F.aggregate(
                F.sequence(offset, F.size(words) - 1, n_words),
                zero,
                lambda acc, i: acc.bitwiseXOR(words[i]),
            )

        return F.aggregate(
            F.sequence(F.lit(0), n_words - 1),
            zero,
            lambda acc, offset: acc + F.bit_count(xor_fold(offset)),
        )

    size_a, size_b = F.col("size_a"), F.col("size_b")
    min_diff = F.greatest(
        F.abs(size_a - size_b),
        bind_once(F.concat("bitmap_a", "bitmap_b"), hamming_distance),
    )
    return pairs.filter(
        _can_reach_threshold(min_diff, size_a + size_b, threshold_pct)
    ).select("a", "b")


def compare_tiles(rows: pa.Table, threshold_pct: int) -> pa.Table:
    """Return each cell's (smaller, larger) pairs that pass the size and bitmap filters. All rows must have the same scale."""
    rows, n_words = rows.sort_by("cell"), 1 << rows["scale"][0].as_py()
    cell, node, root, size, reach = (
        rows[name].to_numpy() for name in ("cell", "node", "root", "size", "reach")
    )
    # XOR-folding a longer bitmap gives the bitmap that its set would have at this scale.
    bitmap_lists = rows["bitmap"].combine_chunks()
    segments = bitmap_lists.values.to_numpy().view(np.uint64).reshape(-1, n_words)
    bitmaps = np.bitwise_xor.reduceat(
        segments, bitmap_lists.offsets.to_numpy()[:-1] // n_words
    )

    is_smaller = rows["is_smaller"].to_numpy()
    smaller = np.flatnonzero(is_smaller)
    larger = np.flatnonzero(~is_smaller)
    lo, hi = (
        np.searchsorted(cell[larger], cell[smaller], side) for side in ("left", "right")
    )
    pair_ends = np.cumsum(hi - lo)
    n_pairs = (hi - lo).sum()
    batch_size = max(_WORD_BATCH_SIZE // n_words, 1)
    results = [(node[:0], node[:0], np.zeros(0))]
    for start in range(0, n_pairs, batch_size):
        pair_idx = np.arange(start, min(start + batch_size, n_pairs))
        smaller_idx = np.searchsorted(pair_ends, pair_idx, "right")
        a = smaller[smaller_idx]
        b = larger[hi[smaller_idx] - (pair_ends[smaller_idx] - pair_idx)]
        in_order = (size[a] < size[b]) | ((size[a] == size[b]) & (node[a] < node[b]))
        eligible = (
            in_order
            & (root[a] != root[b])
            & (size[b] <= reach[a])
            & (size[a] <= reach[b])
        )
        a, b = a[eligible], b[eligible]
        min_diff = np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(axis=1, dtype=np.int64)
        total_size = size[a] + size[b]
        is_candidate = _can_reach_threshold(min_diff, total_size, threshold_pct)
        results.append(
            (
                node[a[is_candidate]],
                node[b[is_candidate]],
                min_diff[is_candidate] / total_size[is_candidate],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*results, strict=True))), ["a", "b", "gap"]
    )
