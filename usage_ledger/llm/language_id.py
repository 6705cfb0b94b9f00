"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of all its n-grams. In a large corpus, quotations and mislabelled documents give
every language nearly all n-grams of related languages, so each also has a second filter of its typical n-grams.
The filters share hash functions and are interleaved, so one lookup returns a bitmask of all languages that
contain an n-gram. The predicted language is the one with the most hits after correcting for false positives.

The filters are stored as a table of fixed-size pages, sized for the language with the most distinct n-grams. All
cells of an n-gram are in one page. Small filters are broadcast. Large filters stay distributed, and the distinct
n-grams of each few-megabyte block of text are shuffled to them. Both strategies give the same result.
"""

import itertools
import math
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from usage_ledger.llm.batches import (
    CHUNK_BYTES,
    make_binary_array,
    map_texts,
    segment_sums,
    splitmix64,
    split_words,
    get_string_buffers,
    text_chunks,
    sanitize_utf8,
)
from usage_ledger.llm.frames import (
    columns_except,
    named,
    integer_divide,
    unique_column_name,
    with_result_columns,
)
from usage_ledger.llm.vectors import matrix_to_list_array
from usage_ledger.operators.joins import MAX_BROADCAST_BYTES, prepare_lookup
from usage_ledger.session import materialize

UNDETERMINED_LANGUAGE = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)
NUM_HASHES = 3
_PAGE_BITS = 16
CELLS_PER_PAGE = 1 << _PAGE_BITS
_NGRAMS_PER_GROUP = 1 << 18


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Per-language Bloom filters, with ``languages`` ordered by descending amount of training text.

    ``pages`` holds the packed ``masks`` of each ``page``, with one bit per filter in each cell.
    Filter ``i`` holds all n-grams of ``languages[i]``, and filter ``len(languages) + i`` holds its typical ones.
    """

    languages: list[str]
    pages: DataFrame
    page_count: int
    false_positive_rates: list[float]

    @property
    def mask_bytes(self) -> int:
        return math.ceil(len(self.false_positive_rates) / 8)


def _cell_indices(ngrams: np.ndarray) -> list[np.ndarray]:
    """Derive all cell indices from each n-gram's hash, skipping the low bits that mostly determine its page."""
    return [
        (ngrams.view(np.int64) >> (_PAGE_BITS * i)) & (CELLS_PER_PAGE - 1)
        for i in range(1, NUM_HASHES + 1)
    ]


def _lookup_masks(ngrams: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Return, for each n-gram, the packed bitmask of the filters that may contain it.

    ``masks`` holds either all pages or the single page that the n-grams map to.
    """
    page_start = ngrams.view(np.int64) % (len(masks) // CELLS_PER_PAGE) * CELLS_PER_PAGE
    return np.bitwise_and.reduce(
        [masks.take(page_start + cells, axis=0) for cells in _cell_indices(ngrams)]
    )


def hash_word_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the n-gram hashes and the index of each one's source word, in word order.

    Letters and marks are lower-cased. Any other character is a boundary, allowed only at either end of an n-gram.
    """
    joined = " ".join(["", *words.to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    word_ids = np.cumsum(code_points == ord(" "), dtype=np.int32) - 1
    lowercase_table = np.zeros(code_points.max() + 1, np.uint64)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lowercase_table[code_point] = ord(chr(code_point).lower()[0])
    letters = lowercase_table[code_points]
    is_letter = letters > 0
    hashes = splitmix64(letters + np.uint64(1))
    has_letter_interior = np.ones(len(letters), bool)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        count = max(len(letters) - length + 1, 0)
        if length > 1:
            hashes = splitmix64(hashes[:count] + letters[length - 1 :])
        if length > 2:
            has_letter_interior = (
                has_letter_interior[:count] & is_letter[length - 2 : length - 2 + count]
            )
        if length in NGRAM_LENGTHS:
            is_valid = (
                has_letter_interior
                if length > 2
                else is_letter[:count] | is_letter[length - 1 :]
            )
            yield hashes[is_valid], word_ids[:count][is_valid]


def build_language_filters(
    docs: DataFrame,
    false_positive_rate: float = 0.01,
    min_relative_frequency: float = 0.2,
    max_languages: int = 1_000,
    text: str = "text",
    lang: str = "lang",
) -> LanguageBloomFilters:
    """Build Bloom filters sized for ``false_positive_rate`` from all n-grams of the labelled texts, untruncated.

    An n-gram is typical of a language if its frequency there is at least ``min_relative_frequency`` times its
    frequency in any other. Rows with a null text or language are ignored, duplicate rows each count, and an empty
    input yields no languages. More than ``max_languages`` distinct labels suggests the wrong column was passed,
    and raises ``ValueError``.
    """

    def count_ngrams(batches):
        for chunk in text_chunks(batches, "text", 2 * CHUNK_BYTES):
            for language in pc.unique(chunk["lang"]):
                words = split_words(
                    chunk["text"].filter(pc.equal(chunk["lang"], language))
                )
                word_counts = np.bincount(words.ids, minlength=len(words.vocabulary))
                for ngrams, word_ids in hash_word_ngrams(words.vocabulary):
                    encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
                    counts = np.bincount(
                        encoded.indices.to_numpy(), word_counts[word_ids]
                    ).astype(np.int64)
                    columns = [
                        pa.repeat(language, len(counts)),
                        encoded.dictionary,
                        counts,
                    ]
                    yield pa.record_batch(columns, ["lang", "ngram", "uses"])

    labelled_df = docs.select(
        sanitize_utf8(named(lang)).alias("lang"),
        sanitize_utf8(named(text)).alias("text"),
    ).dropna()
    partial_counts_df = labelled_df.mapInArrow(
        count_ngrams, "lang string, ngram long, uses long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "ngram").agg(F.sum("uses").alias("uses"))
    )
    language_stats_df = counts_df.groupBy("lang").agg(
        F.sum("uses").alias("total"), F.count("*").alias("ngrams")
    )
    language_stats = (
        language_stats_df.orderBy(F.desc("total"), "lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(language_stats) > max_languages:
        raise ValueError(f"the column {lang} names more than {max_languages} languages")
    languages = [row.lang for row in language_stats]
    max_ngrams = max((row.ngrams for row in language_stats), default=0)
    num_cells = (
        -NUM_HASHES
        * max_ngrams
        / math.log1p(-(false_positive_rate ** (1 / NUM_HASHES)))
    )
    # An odd page count keeps an n-gram's page independent of its cell indices.
    page_count = math.ceil(num_cells / CELLS_PER_PAGE) | 1

    def build_page(rows: pa.Table) -> pa.Table:
        masks = np.zeros((CELLS_PER_PAGE, math.ceil(2 * len(languages) / 8)), np.uint8)
        byte, bit = np.divmod(rows["filter"].to_numpy(), 8)
        for cells in _cell_indices(rows["ngram"].to_numpy()):
            np.bitwise_or.at(masks, (cells, byte), (1 << bit).astype(np.uint8))
        hit_combinations = [
            int(np.count_nonzero(_get_bit(masks, i))) ** NUM_HASHES
            for i in range(2 * len(languages))
        ]
        return pa.table(
            {
                "page": rows["page"][:1],
                "masks": [masks.tobytes()],
                "chances": [hit_combinations],
            }
        )

    lang_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    ).cast("int")
    frequency = F.col("uses") / F.get(
        F.lit([row.total for row in language_stats]).cast("array<long>"), lang_index
    )
    is_typical = frequency >= min_relative_frequency * F.max(frequency).over(
        Window.partitionBy("page", "ngram")
    )
    partitioned_df = counts_df.withColumn(
        "page", F.pmod("ngram", F.lit(page_count))
    ).repartition("page")
    filter_ids = F.when(
        F.col("typical"), F.array(lang_index, lang_index + len(languages))
    ).otherwise(F.array(lang_index))
    entries_df = partitioned_df.withColumn("typical", is_typical).select(
        "page", "ngram", F.explode(filter_ids).alias("filter")
    )
    schema = "page long, masks binary, chances array<long>"
    pages_df = materialize(entries_df.groupBy("page").applyInArrow(build_page, schema))

    # A false positive occurs when all probed cells are set, so each filter's actual rate follows from its set bits.
    hit_combinations_df = (
        pages_df.select(F.posexplode("chances"))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(38,0)")))
    )
    fp_rates = [
        int(total) / (page_count * CELLS_PER_PAGE**NUM_HASHES)
        for _, total in sorted(hit_combinations_df.collect())
    ]
    return LanguageBloomFilters(
        languages, pages_df.drop("chances"), page_count, fp_rates
    )


def _get_bit(masks: np.ndarray, i: int) -> np.ndarray:
    return masks[:, i // 8] >> (i % 8) & 1


def identify_languages(
    docs: DataFrame,
    filters: LanguageBloomFilters,
    text: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Replace the text column with ``lang_pred``, its ``score``, and ``shares``, the n-gram hit rate per filter.

    A language's score is the mean of its two hit rates, and ties go to the language with the most training text.
    Texts that are null, empty or contain no letters get ``und`` with score 0, as does every text if ``filters``
    has no languages. Each row is classified independently and untruncated. An empty input gives an empty result.
    """
    has_letter_col, hits_col, shares_col = (
        unique_column_name(docs, name) for name in ("has_letter", "found", "corrected")
    )
    flagged_df = docs.withColumn(has_letter_col, named(text).rlike(r"\p{L}"))
    num_languages = len(filters.languages)
    can_broadcast = (
        filters.page_count * CELLS_PER_PAGE * filters.mask_bytes <= max_broadcast_bytes
    )
    hits_df = (_count_hits_by_broadcast if can_broadcast else _count_hits_by_shuffle)(
        flagged_df, filters, text, hits_col
    )

    def correct_hit_rate(hits, fp_rate):
        """Return a filter's hit rate, corrected for its expected false positives."""
        return F.greatest(
            (F.try_divide(hits, F.get(hits_col, 2 * num_languages)) - fp_rate)
            / (1 - fp_rate),
            F.lit(0.0),
        )

    fp_rates = F.lit(filters.false_positive_rates).cast("array<double>")
    hits_df = hits_df.withColumn(
        shares_col,
        F.transform(
            fp_rates, lambda fp_rate, i: correct_hit_rate(F.get(hits_col, i), fp_rate)
        ),
    )
    scores = F.zip_with(
        F.slice(shares_col, 1, num_languages),
        F.slice(shares_col, num_languages + 1, num_languages),
        lambda a, b: (a + b) / 2,
    )
    best_score = F.when(F.col(has_letter_col), F.array_max(scores))
    predicted_lang = F.get(
        F.lit(filters.languages).cast("array<string>"),
        (F.array_position(scores, best_score) - 1).cast("int"),
    )
    results = {
        "lang_pred": F.coalesce(predicted_lang, F.lit(UNDETERMINED_LANGUAGE)),
        "score": F.coalesce(best_score, F.lit(0.0)),
    }
    return with_result_columns(
        hits_df,
        results | {"shares": F.col(shares_col)},
        has_letter_col,
        hits_col,
        shares_col,
    )


def _count_filter_hits(
    texts: pa.Array, get_masks: Callable[[np.ndarray], np.ndarray], num_filters: int
) -> pa.Array:
    """Return, for each text, the number of n-gram hits per filter, followed by the total n-gram count."""
    words = split_words(texts)
    lookups = [
        (
            get_masks(ngrams),
            np.searchsorted(word_ids, np.arange(len(words.vocabulary) + 1)),
        )
        for ngrams, word_ids in hash_word_ngrams(words.vocabulary)
    ]
    hits = (
        sum(segment_sums(_get_bit(masks, i), offsets) for masks, offsets in lookups)
        for i in range(num_filters)
    )
    columns = [segment_sums(word_hits[words.ids], words.offsets) for word_hits in hits]
    columns.append(
        segment_sums(
            sum(np.diff(offsets) for _, offsets in lookups)[words.ids], words.offsets
        )
    )
    return matrix_to_list_array(np.column_stack(columns))


def _count_hits_by_broadcast(
    docs: DataFrame, filters: LanguageBloomFilters, text: str, found: str
) -> DataFrame:
    """Replace the text column with the ``_count_filter_hits`` result, named ``found``, without a shuffle."""
    pages = np.zeros(
        (filters.page_count, CELLS_PER_PAGE * filters.mask_bytes), np.uint8
    )
    num_filters = 2 * len(filters.languages)
    for row in filters.pages.collect():
        pages[row.page] = np.frombuffer(row.masks, np.uint8)
    broadcast_masks = docs.sparkSession.sparkContext.broadcast(
        pages.reshape(len(pages) * CELLS_PER_PAGE, filters.mask_bytes)
    )

    def count_hits(texts: pa.Array):
        return [
            _count_filter_hits(
                texts,
                lambda ngrams: _lookup_masks(ngrams, broadcast_masks.value),
                num_filters,
            )
        ]

    return map_texts(docs, text, f"{found} array<long>", lambda: count_hits)


def _count_hits_by_shuffle(
    docs: DataFrame, filters: LanguageBloomFilters, text: str, found: str
) -> DataFrame:
    """Compute the same result as ``_count_hits_by_broadcast`` for filters of any size.

    Each block of texts fetches the bitmasks of its distinct n-grams through a shuffle.
    """
    passthrough_cols = columns_except(docs, text)
    num_filters = 2 * len(filters.languages)
    mask_bytes = filters.mask_bytes
    blocks = assign_text_blocks(
        docs.select(
            F.struct(*map(named, passthrough_cols)).alias("row"),
            named(text).alias("text"),
        )
    )

    def count_hits(block: pa.Table, ngram_masks: pa.Table) -> pa.Table:
        ngram_masks = ngram_masks.sort_by("ngram")
        sorted_ngrams = ngram_masks["ngram"].to_numpy()
        masks = get_string_buffers(ngram_masks["mask"].combine_chunks())[0].reshape(
            len(sorted_ngrams), mask_bytes
        )
        texts = block["text"].combine_chunks()
        counts = _count_filter_hits(
            texts,
            lambda ngrams: masks[np.searchsorted(sorted_ngrams, ngrams.view(np.int64))],
            num_filters,
        )
        return pa.table({"row": block["row"], found: counts})

    schema = StructType([blocks.schema["row"]]).add(found, ArrayType(LongType()))
    masks_by_block = _fetch_masks(extract_block_ngrams(blocks), filters).groupBy(
        "block"
    )
    return (
        blocks.groupBy("block")
        .cogroup(masks_by_block)
        .applyInArrow(count_hits, schema)
        .select("row.*", found)
    )


def assign_text_blocks(rows: DataFrame) -> DataFrame:
    """Assign a ``block`` id to every few megabytes of ``text``, materialized so that task retries see the same ids."""

    def init_task():
        block_ids = itertools.count(TaskContext.get().partitionId() << 32)
        return lambda texts: [texts, np.full(len(texts), next(block_ids))]

    return materialize(map_texts(rows, "text", "text string, block long", init_task))


def extract_block_ngrams(blocks: DataFrame) -> DataFrame:
    """Return (block, ngram) pairs, deduplicated per Arrow batch. A block that spans batches may repeat n-grams."""

    def extract_ngrams(batches):
        for batch in batches:
            for block in pc.unique(batch["block"]):
                words = split_words(
                    batch["text"].filter(pc.equal(batch["block"], block))
                )
                for ngrams, _ in hash_word_ngrams(words.vocabulary):
                    distinct = pc.unique(pa.array(ngrams.view(np.int64)))
                    yield pa.record_batch(
                        [pa.repeat(block, len(distinct)), distinct], ["block", "ngram"]
                    )

    return blocks.select("block", "text").mapInArrow(
        extract_ngrams, "block long, ngram long"
    )


def _fetch_masks(ngrams_df: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add each n-gram's ``mask``. Pages are salted and replicated by lookup count, so every group fits in a task."""
    mask_bytes = filters.mask_bytes

    def lookup_page(ngram_rows: pa.Table, page: pa.Table) -> pa.Table:
        # Pages with no training n-grams aren't stored, so treat a missing page as all zeros.
        page_bytes = (
            page["masks"][0].as_py()
            if len(page)
            else bytes(CELLS_PER_PAGE * mask_bytes)
        )
        masks = _lookup_masks(
            ngram_rows["ngram"].to_numpy(),
            np.frombuffer(page_bytes, np.uint8).reshape(CELLS_PER_PAGE, mask_bytes),
        )
        packed = make_binary_array(
            masks.ravel(), np.arange(len(masks) + 1) * mask_bytes
        ).cast(pa.binary())
        return ngram_rows.select(["block", "ngram"]).append_column("mask", packed)

    ngrams_df = ngrams_df.withColumn("page", F.pmod("ngram", F.lit(filters.page_count)))
    replica_counts_df = prepare_lookup(
        ngrams_df.groupBy("page").agg(
            (integer_divide(F.count("*"), _NGRAMS_PER_GROUP) + 1).alias("copies")
        )
    )
    left = ngrams_df.join(replica_counts_df, "page").withColumn(
        "copy", F.pmod(F.xxhash64("block", "ngram"), "copies")
    )
    right = filters.pages.join(replica_counts_df, "page").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    left, right = (
        side.toDF(*side.columns).drop("copies").groupBy("page", "copy")
        for side in (left, right)
    )
    return left.cogroup(right).applyInArrow(
        lookup_page, "block long, ngram long, mask binary"
    )
