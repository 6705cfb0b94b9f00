"""Exact top-k inner-product search with norm sorting and SVD-rotated bounds (Li et al., "FEXIPRO", 2017).

Vectors are dealt into blocks by descending length. The longest block gives each query a score to beat,
and the query is then sent only to the blocks whose vectors are long enough to beat it. Within a block
too, vectors are visited by descending length until no shorter one can reach the k-th best score.

After the rotation most of a vector's length lies in its leading coordinates. The product over those, plus
the Cauchy-Schwarz bound on the rest, rules out most of the remaining pairs; the others are scored exactly.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_ledger.llm.frames import (
    bounded_sample,
    named,
    integer_divide,
    get_shuffle_partitions,
)
from usage_ledger.llm.vectors import (
    LONG_MAX,
    Grid,
    count_rows_and_dimensions,
    int_dtype_for_bound,
    filter_finite_vectors,
)
from usage_ledger.operators.ordered import top_per_group
from usage_ledger.session import materialize

_QUERY_BATCH_SIZE = 512
_VECTOR_BATCH_SIZE = 2048
_MAX_BATCH_ELEMENTS = 1 << 20
_TIERS_PER_DOUBLING = 16
# Bounds are floating-point numbers, so they are widened by this share of the product of the lengths.
_BOUND_TOLERANCE = 1e-9


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    grid: Grid = Grid(),
    block_numbers: int = 1 << 21,
    sample_rows: int = 4096,
    energy: float = 0.9,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Each query's ``k`` highest inner products on the ``grid``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties go to the smaller id, and a query never meets a vector with its own id. A block holds about
    ``block_numbers`` components. The rotation is fitted on at most ``sample_rows`` vectors and keeps the
    leading coordinates that hold ``energy`` of their squared length; it affects only the speed.

    Vectors of any length take part and are scored exactly. It is an error only if a score that is to be
    returned doesn't fit a long. Rows with a null id, a null vector or a null or non-finite component take no
    part, and short vectors go on with zeros. Repeated vector rows each count, and are spread over the blocks
    however many share an id. Of queries with one id, the smallest vector is asked. An empty side gives no rows.
    """
    items, asked = (
        _select_valid_vectors(rows, vec_id, vector) for rows in (vectors, queries)
    )
    length = _norm_upper_bound(F.col("vector"), grid)
    items = materialize(
        items.withColumns(
            {"row": F.monotonically_increasing_id(), "tier": _norm_tier(length)}
        )
    )
    asked = materialize(asked.groupBy("id").agg(F.min("vector").alias("vector")))
    (n_items, item_width), (n_asked, asked_width) = (
        count_rows_and_dimensions(rows, "vector") for rows in (items, asked)
    )
    width = max(item_width, asked_width, 1)
    sample = bounded_sample(items, F.col("row"), sample_rows).toArrow()
    rotation = top_singular_vectors(grid.matrix(sample["vector"], width), energy)

    block_rows = max(block_numbers // width, 1)
    query_blocks = max(math.ceil(n_asked / block_rows), 1)
    block_rows = min(
        block_rows,
        n_items * query_blocks // get_shuffle_partitions(items.sparkSession) + 1,
    )
    tiers = _NormTierCounts(items)
    items = items.select(
        "id",
        "vector",
        integer_divide(tiers.place("tier", "row"), block_rows).alias("item_block"),
    )

    def search(query_rows: pa.Table, item_rows: pa.Table) -> pa.Table:
        sides = [
            (rows["id"].to_numpy(), grid.matrix(rows["vector"], width))
            for rows in (query_rows, item_rows)
        ]
        floors = query_rows["floor"].fill_null(-np.inf).to_numpy()
        query_ids, ids, scores = search_block(*sides[0], *sides[1], rotation, k, floors)
        held = np.clip(scores, -LONG_MAX - 1, LONG_MAX)
        columns = [
            query_ids,
            ids,
            held.astype(np.int64),
            np.sign(scores - held).astype(np.int32),
        ]
        return pa.table(columns, ["query_id", "vec_id", "score", "excess"])

    def searched(asking: DataFrame, blocks: Column, among: DataFrame) -> DataFrame:
        own_block = F.pmod(F.xxhash64("id"), F.lit(query_blocks))
        every_block = _inclusive_range(0, F.lit(query_blocks - 1))
        left = asking.withColumn("query_block", own_block).withColumn(
            "item_block", F.explode(blocks)
        )
        right = among.withColumn("query_block", F.explode(every_block))
        left, right = (
            side.toDF(*side.columns).groupBy("query_block", "item_block")
            for side in (left, right)
        )
        return left.cogroup(right).applyInArrow(
            search, "query_id long, vec_id long, score long, excess int"
        )

    def best(found: DataFrame) -> DataFrame:
        return top_per_group(
            found,
            ["query_id"],
            [F.desc("excess"), F.desc("score"), F.asc("vec_id")],
            k,
            "rank",
        )

    unbounded = asked.withColumn("floor", F.lit(None).cast("double"))
    first = materialize(
        best(
            searched(
                unbounded, _inclusive_range(0, F.lit(0)), items.filter("item_block = 0")
            )
        )
    )
    kth_best = first.filter((F.col("rank") == k) & (F.col("excess") >= 0))
    floors = kth_best.select(
        F.col("query_id").alias("id"), F.col("score").cast("double").alias("floor")
    )
    long_enough = tiers.at_least(
        _norm_tier(F.greatest(F.col("floor") / length, F.lit(1.0)))
    )
    further_blocks = _inclusive_range(1, integer_divide(long_enough - 1, block_rows))
    rest = searched(
        asked.join(floors, "id", "left"), further_blocks, items.filter("item_block > 0")
    )

    overflow = F.format_string(
        "the inner product of vectors %d and %d doesn't fit a long",
        "query_id",
        "vec_id",
    )
    score = F.when(F.col("excess") == 0, F.col("score")).otherwise(
        F.raise_error(overflow)
    )
    return best(first.drop("rank").unionByName(rest)).select(
        "query_id", "rank", "vec_id", score.alias("score")
    )


def _select_valid_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    pairs = rows.select(
        named(vec_id).cast("long").alias("id"), named(vector).alias("vector")
    )
    return filter_finite_vectors(pairs.filter("id IS NOT NULL"), "vector")


def _norm_upper_bound(vector: Column, grid: Grid) -> Column:
    """More than the vector's length on the grid, and more than 1."""
    if grid.shift:
        raise ValueError("a shifted grid would change the inner products")
    squares = F.aggregate(
        vector,
        F.lit(1.0),
        lambda total, x: total + (F.abs(x.cast("double")) * grid.scale + 1) ** 2,
    )
    return F.sqrt(squares) * (1 + _BOUND_TOLERANCE)


def _norm_tier(length: Column) -> Column:
    return F.floor(_TIERS_PER_DOUBLING * F.log2(length)).cast("int")


def _inclusive_range(first: int, last: Column) -> Column:
    return F.when(last >= first, F.sequence(F.lit(first), last.cast("long")))


class _NormTierCounts:
    """How many vectors reach each tier of length. The range of doubles allows only some thousand tiers."""

    def __init__(self, items: DataFrame):
        tiers, counts = (
            column.to_numpy()
            for column in items.groupBy("tier").count().toArrow().columns
        )
        per_tier = np.bincount(tiers, counts, minlength=1).astype(np.int64)
        self.counts = F.lit(np.cumsum(per_tier[::-1])[::-1].tolist()).cast(
            "array<long>"
        )

    def at_least(self, tier: Column) -> Column:
        return F.coalesce(F.get(self.counts, tier), F.lit(0))

    def place(self, tier: str, key: str) -> Column:
        """A place after all vectors of the longer tiers. Within its tier it is random, which takes no sort."""
        longer = self.at_least(F.col(tier) + 1)
        return longer + F.pmod(F.xxhash64(key), self.at_least(F.col(tier)) - longer)


def top_singular_vectors(sample: np.ndarray, energy: float) -> np.ndarray:
    """The leading right singular vectors, as columns."""
    rows = np.vstack([sample.astype(float), np.zeros(sample.shape[1])])
    _, singular, directions = np.linalg.svd(rows, full_matrices=False)
    held = np.cumsum(singular**2)
    return directions[: np.searchsorted(held, energy * held[-1]) + 1].T


def _compute_bound_vectors(
    vectors: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The lengths, and the leading coordinates followed by the length of the rest.

    The product of two such rows is the partial sum plus the Cauchy-Schwarz bound on the remainder.
    """
    real = vectors.astype(float)
    leading = real @ rotation
    rest = np.linalg.norm(real - leading @ rotation.T, axis=1)
    return np.linalg.norm(real, axis=1), np.column_stack([leading, rest])


def search_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    rotation: np.ndarray,
    k: int,
    floors: np.ndarray | float = -np.inf,
) -> list[np.ndarray]:
    """The query id, vector id and score of each query's best ``k`` in one block. Any below its floor may be missing."""
    (query_lengths, query_bounds), (lengths, bounds) = _compute_bound_vectors(
        queries, rotation
    ), _compute_bound_vectors(vectors, rotation)
    order = np.lexsort((ids, -lengths))
    ids = ids[order]
    vectors = vectors[order]
    lengths = lengths[order]
    bounds = bounds[order]
    lowest = -1 - int(2 * query_lengths.max(initial=0) * lengths.max(initial=0))
    best_scores = np.full((len(queries), k), lowest, int_dtype_for_bound(-lowest))
    best_ids = np.zeros((len(queries), k), np.int64)
    floors = np.broadcast_to(floors, len(queries))

    for first in range(0, len(queries), _QUERY_BATCH_SIZE):
        active = np.arange(first, min(first + _QUERY_BATCH_SIZE, len(queries)))
        start = 0
        while start < len(ids):
            ceiling = query_lengths[active] * lengths[start]
            needed = (
                np.maximum(best_scores[active, -1].astype(float), floors[active])
                - _BOUND_TOLERANCE * ceiling
            )
            active = active[ceiling >= needed]
            needed = needed[ceiling >= needed]
            if not len(active):
                break
            # The first steps are short, so that there is a score to beat early on.
            end = start + min(max(start, 2 * k), _VECTOR_BATCH_SIZE)
            rows, columns = np.nonzero(
                query_bounds[active] @ bounds[start:end].T >= needed[:, None]
            )
            rows, columns = active[rows], columns + start
            may_overflow = (query_lengths[rows] + 1) * (
                lengths[columns] + 1
            ) > LONG_MAX / 2
            scores = np.empty(len(rows), best_scores.dtype)
            for pairs, kind in ((~may_overflow, np.int64), (may_overflow, object)):
                scores[pairs] = _exact_scores(
                    queries, rows[pairs], vectors, columns[pairs], kind
                )
            to_beat = best_scores[rows, -1]
            rival = ids[columns]
            better = (scores > to_beat) | (
                (scores == to_beat) & (rival < best_ids[rows, -1])
            )
            better &= rival != query_ids[rows]
            _merge_top_k(
                best_scores, best_ids, rows[better], scores[better], rival[better]
            )
            start = end

    filled = best_scores > lowest
    return [
        np.repeat(query_ids, filled.sum(axis=1)),
        best_ids[filled],
        best_scores[filled],
    ]


def _exact_scores(
    queries: np.ndarray,
    rows: np.ndarray,
    vectors: np.ndarray,
    columns: np.ndarray,
    kind: type,
):
    scores = np.empty(len(rows), kind)
    step = max(_MAX_BATCH_ELEMENTS // queries.shape[1], 1)
    for part in (slice(start, start + step) for start in range(0, len(rows), step)):
        sides = queries[rows[part]].astype(kind, copy=False), vectors[
            columns[part]
        ].astype(kind, copy=False)
        scores[part] = np.einsum("ij,ij->i", *sides)
    return scores


def _merge_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
):
    """Merge new results into the sorted best of their queries."""
    touched, k = np.unique(rows), best_scores.shape[1]
    rows = np.concatenate([np.repeat(touched, k), rows])
    scores = np.append(best_scores[touched], scores)
    ids = np.append(best_ids[touched], ids)
    order = np.lexsort((ids, -scores, rows))
    top = order[np.searchsorted(rows[order], touched)[:, None] + np.arange(k)]
    best_scores[touched], best_ids[touched] = scores[top], ids[top]
