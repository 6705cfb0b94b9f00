"""Mix sources to target weights on a low-discrepancy schedule, using only built-in Spark operators.

Each source's documents are shuffled, concatenated, repeated if necessary, and split into fixed-size
blocks. The mixture is a sequence of slots, one per block. Slot ``i`` maps the golden-ratio point
``i / phi mod 1`` through the cumulative weights to a source, so every contiguous range of slots
approximates the target proportions. A source's n-th slot is then assigned its n-th block.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_ledger.llm.frames import (
    WORD_PATTERN,
    named,
    integer_divide,
    materialize_for_shuffle_join,
    unique_column_name,
)
from usage_ledger.llm.ordering import sort_by_uniform_key
from usage_ledger.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    prepare_lookup,
)
from usage_ledger.operators.ordered import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from usage_ledger.session import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_POINTS_PER_BIN = 1024


@dataclass(frozen=True)
class MixturePlan:
    """``documents`` has one row per input row: its ``size``, its source's ``source_size`` and ``target``, the
    number of words ``taken`` from it and the ``slots`` containing them. ``schedule`` describes the ``n_slots``
    blocks: each row puts ``n_words`` words of a document's ``epoch``, starting at ``first_word``, at ``offset`` in
    block ``slot`` (all zero-based). ``mostly_taken`` is true if that epoch includes at least half of the document.
    """

    documents: DataFrame
    schedule: DataFrame
    n_slots: int


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> MixturePlan:
    """Allocate ``budget_share`` of the corpus's words to the sources by weight, and schedule the blocks.

    ``weights`` is a mapping by source (unlisted sources get zero), or a list cycled over the sources in
    code point order. Each source is capped at ``max_epochs`` times its size, and the excess is redistributed
    by weight. Each source meets its target to the nearest word, so its last block may be partial.

    Null is a separate source and sorts last. A null or empty text has size 0 and no slot, and a long text
    spans several slots. Duplicate rows are separate documents, other columns are ignored, empty input returns
    an empty plan, and the result is deterministic.
    """
    word_count = F.coalesce(
        F.regexp_count(named(text), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")
    doc_sizes = materialize(
        docs.select(
            named(doc_id).alias("doc_id"),
            named(source).alias("source"),
            word_count.alias("size"),
            _row_hash(doc_id, text, source).alias("row_hash"),
        )
    )
    sources = _compute_target_sizes(
        _assign_source_weights(doc_sizes, weights), budget_share, max_epochs
    )
    quota = F.least(F.round("target").cast("long"), max_epochs * F.col("source_size"))
    sources = sources.withColumns(
        {"quota": quota, "blocks": integer_divide(quota + block_words - 1, block_words)}
    )
    sources = materialize(
        with_running_aggregates(
            sources, {"points_end": running_sum("blocks")}, ["source_no"]
        )
    )

    docs_with_quota = join_null_safe(
        doc_sizes,
        prepare_lookup(sources.drop("weight", "blocks", "points_end")),
        ["source"],
    )
    running_aggs = {"end": running_sum("size"), "place": running_count()}
    sort_keys = [F.xxhash64("row_hash", F.lit(seed)), "doc_id", "size"]
    doc_offsets = materialize(
        with_running_aggregates(docs_with_quota, running_aggs, sort_keys, ["source_no"])
    )

    n_slots = sources.agg(F.max("points_end")).first()[0] or 0
    slots = _rank_slots_by_source(sources, n_slots).hint("merge")
    scheduled = _split_documents_into_blocks(doc_offsets, max_epochs, block_words).join(
        slots, ["source_no", "block"]
    )
    # The collected slot set is bounded by the number of blocks that one document spans.
    usage_aggs = F.sum("n_words").alias("taken"), F.sort_array(
        F.collect_set("slot")
    ).alias("slots")
    documents = doc_offsets.join(
        scheduled.groupBy("source_no", "place").agg(*usage_aggs),
        ["source_no", "place"],
        "left",
    )
    documents = documents.fillna(0, ["taken"]).withColumn(
        "slots", F.coalesce("slots", F.array())
    )
    mostly_taken = (2 * (F.col("stop") - F.col("start")) >= F.col("size")).alias(
        "mostly_taken"
    )
    schedule_cols = (
        "slot",
        "offset",
        "source",
        "doc_id",
        "epoch",
        "first_word",
        "n_words",
        mostly_taken,
        "row_hash",
    )
    return MixturePlan(
        documents.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "slots",
            "row_hash",
        ),
        scheduled.select(*schedule_cols),
        n_slots,
    )


def resample_by_mixture(
    docs: DataFrame,
    plan: MixturePlan,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return whole rows of ``docs`` in schedule order, emitting a row at the start of each of its epochs.

    The order is global across partitions, and therefore across output files. A source's one partially sampled
    document is kept if at least half of it is sampled. Rows are deduplicated on id, source and text before
    resampling. Texts without words are dropped, and empty input returns no rows.
    """
    key_col = unique_column_name(docs, "row_hash")
    position_col = unique_column_name(docs, "place")
    doc_key = F.struct(
        named(doc_id).alias("doc_id"), _row_hash(doc_id, text, source).alias("row_hash")
    )
    keyed_docs = docs.withColumn(key_col, doc_key)
    plan_key = F.struct("doc_id", "row_hash").alias(key_col)
    duplicate_keys = materialize(
        plan.documents.groupBy(plan_key).count().filter("count > 1").select(key_col)
    )
    if duplicate_keys.count():
        duplicate_keys = broadcast_if_small(duplicate_keys)
        deduplicated = keyed_docs.join(
            duplicate_keys, key_col, "left_semi"
        ).dropDuplicates([key_col])
        keyed_docs = keyed_docs.join(duplicate_keys, key_col, "left_anti").union(
            deduplicated
        )

    epoch_starts = plan.schedule.filter("first_word = 0 AND mostly_taken")
    scheduled_docs = keyed_docs.join(
        materialize_for_shuffle_join(
            epoch_starts.select(
                plan_key, F.struct("slot", "offset").alias(position_col)
            )
        ),
        key_col,
    )
    sorted_docs = sort_by_uniform_key(
        scheduled_docs,
        F.col(position_col)["slot"],
        plan.n_slots,
        F.col(position_col)["offset"],
    )
    return sorted_docs.select(*map(named, docs.columns))


def _row_hash(doc_id: str, text: str, source: str) -> Column:
    return F.xxhash64(
        named(doc_id), F.struct(named(source).isNull(), named(source)), named(text)
    )


def _assign_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return one row per source with its rank in code point order, its size and its weight."""
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = with_running_aggregates(
        sources, {"source_no": running_count()}, [F.col("source").isNull(), "source"]
    )
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(F.lit(name)), float(value))
            for name, value in weights.items()
        ]
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    else:
        weight_index = (F.col("source_no") - 1) % len(weights)
        weight = F.get(
            F.lit([float(value) for value in weights]), weight_index.cast("int")
        )
    return materialize(numbered.withColumn("weight", weight))


def _compute_target_sizes(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit of weight until the capped sources fill the budget."""
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), level * weight)
            )
        level = next_level


def golden_stride(n_slots: int) -> int:
    """Return a stride near ``n_slots / phi`` that is coprime to ``n_slots``, so it visits each lattice point once.

    This gives each source exactly its number of blocks. Among nearby strides, the one with the
    smallest sum of continued-fraction terms is chosen because it spreads the points most evenly.
    """

    def continued_fraction_sum(stride: int) -> int:
        a, b, total = n_slots, stride, 0
        while b:
            a, b, total = b, a % b, total + a // b
        return total

    ideal = round(n_slots * (math.sqrt(5) - 1) / 2)
    candidates = [
        stride
        for stride in range(max(ideal - 64, 1), ideal + 65)
        if math.gcd(stride, n_slots) == 1
    ]
    return min(
        candidates,
        key=lambda stride: (continued_fraction_sum(stride), abs(stride - ideal)),
    )


def _rank_slots_by_source(sources: DataFrame, n_slots: int) -> DataFrame:
    """Assign each slot a source and a block index, which is the slot's rank within that source."""
    point = (
        F.col("slot").cast("decimal(19,0)")
        * golden_stride(max(n_slots, 1))
        % max(n_slots, 1)
    ).cast("long")
    points = sources.sparkSession.range(n_slots).toDF("slot").withColumn("point", point)

    # The cumulative weights define intervals of points; binning them turns the range join into an equi-join.
    first = F.col("points_end") - F.col("blocks")
    last = F.col("points_end") - 1
    bins = F.explode(
        F.sequence(
            integer_divide(first, _POINTS_PER_BIN),
            integer_divide(last, _POINTS_PER_BIN),
        )
    )
    intervals = sources.filter("blocks > 0").select(
        "source_no", first.alias("first"), last.alias("last"), bins.alias("bin")
    )
    slots = (
        points.withColumn("bin", integer_divide(F.col("point"), _POINTS_PER_BIN))
        .join(prepare_lookup(intervals), "bin")
        .filter(F.col("point").between(F.col("first"), F.col("last")))
        .select("source_no", "slot")
    )
    ranked = with_running_aggregates(
        slots, {"rank": running_count()}, ["slot"], ["source_no"]
    )
    return ranked.select("source_no", "slot", (F.col("rank") - 1).alias("block"))


def _split_documents_into_blocks(
    doc_offsets: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Split each document at its source's block boundaries, up to the source's quota."""
    start = F.col("epoch") * F.col("source_size") + F.col("end") - F.col("size")
    doc_epochs = (
        doc_offsets.withColumn("epoch", F.explode(F.lit(list(range(max_epochs)))))
        .withColumns({"start": start, "stop": F.least(start + F.col("size"), "quota")})
        .filter("start < stop")
    )
    blocks = F.sequence(
        integer_divide(F.col("start"), block_words),
        integer_divide(F.col("stop") - 1, block_words),
    )
    block_start = F.col("block") * block_words
    segment_start = F.greatest("start", block_start)
    segment_end = F.least("stop", block_start + block_words)
    return doc_epochs.withColumn("block", F.explode(blocks)).withColumns(
        {
            "offset": segment_start - block_start,
            "first_word": segment_start - F.col("start"),
            "n_words": segment_end - segment_start,
        }
    )
