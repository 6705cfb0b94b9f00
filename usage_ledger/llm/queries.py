"""Queries that run the corpus operators on a data directory. Each takes ``(spark, data_dir)``.

The directory contains the tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

import hashlib
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_ledger.llm.frames import (
    assign_fold,
    read_table,
    read_vocabulary,
    row_key,
    materialize_for_shuffle_join,
)
from usage_ledger.llm.inner_products import top_inner_products
from usage_ledger.llm.language_id import identify_languages, build_language_filters
from usage_ledger.llm.language_model import score_texts
from usage_ledger.llm.mixing import mix_sources
from usage_ledger.llm.near_duplicates import near_duplicate_groups
from usage_ledger.llm.packing import ID_TYPE, pack_documents
from usage_ledger.llm.personal_data import (
    PATTERN_KINDS,
    find_personal_data,
    fit_personal_data_model,
    format_spans,
)
from usage_ledger.llm.pieces import PieceModel, encode_pieces
from usage_ledger.llm.quality_rules import apply_quality_rules, learn_quality_rules
from usage_ledger.llm.token_counts import (
    recount_tokens,
    replacement_edits,
    build_token_trees,
)
from usage_ledger.llm.url_filter import UrlRule, filter_urls, is_junk_page
from usage_ledger.llm.vector_codes import encode_vectors, fit_codebooks
from usage_ledger.llm.vectors import Grid
from usage_ledger.llm.whitening import fit_whitening, identity_error, whiten
from usage_ledger.operators.joins import join_null_safe, prepare_lookup
from usage_ledger.session import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
# Noise removed during cleaning: runs of symbols, pipe separators from menus and tables, and long numbers.
NOISE_PATTERN = r"[#*$%&!]{2,}| \||[0-9]{7,}"


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after noise removal, reusing its token tree to limit re-encoding."""
    docs = _read_texts(spark, data_dir)
    vocabulary = read_vocabulary(RANK_FILE, tokenizer_dir)
    trees = build_token_trees(docs, vocabulary)
    noisy_docs = docs.filter(F.col("text").rlike(NOISE_PATTERN)).withColumn(
        "row_key", row_key("doc_id", "text")
    )
    recounted = recount_tokens(
        noisy_docs, trees, vocabulary, replacement_edits(F.col("text"), NOISE_PATTERN)
    )
    defaults = {
        "n_edits": 0,
        "n_tokens_edited": F.col("n_tokens"),
        "recounted_chars": 0,
        "tree_reused": True,
    }
    counts = trees.join(
        materialize_for_shuffle_join(recounted.select("row_key", *defaults).distinct()),
        "row_key",
        "left",
    )
    recount_cols = (
        F.coalesce(name, F.lit(value)).alias(name) for name, value in defaults.items()
    )
    return counts.select("row_key.doc_id", "n_tokens", *recount_cols)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans found by pattern matching alone."""
    docs = _read_texts(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str):
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(docs, fit_personal_data_model(docs)).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, with a round-trip decoding check."""
    return encode_pieces(
        _read_texts(spark, data_dir),
        PieceModel.from_file(read_vocabulary(PIECE_FILE, tokenizer_dir)),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, by rule or by the share of blocked or junk pages with the same path template."""
    verdicts = filter_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, is_junk_page(F.col("html"))
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "bad_share"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base filter and the learned quality rules."""
    docs = _read_texts(spark, data_dir)
    return apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count and slots in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).documents.drop("row_hash")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep from each group."""
    return near_duplicate_groups(_read_texts(spark, data_dir)).drop("row_key")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by inner product of every 50th vector, with values quantized to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5, grid=Grid(256)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 80% of the corpus."""
    return score_texts(
        _read_texts(spark, data_dir), held_out=assign_fold(F.col("doc_id")) == 1
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", assign_fold(F.col("doc_id")).eqNullSafe(0)
    )
    filters = build_language_filters(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), filters).drop(
        "shares"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    sequences = pack_documents(
        _read_texts(spark, data_dir),
        read_vocabulary(TOKENIZER_FILE, tokenizer_dir),
        end_id=1,
    )
    pieces = sequences.select(
        "sequence_id",
        "token_ids",
        F.col("cost").alias("sequence_cost"),
        F.inline("pieces"),
    )
    byte_offset, byte_length = (
        (F.col(name) * ID_TYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    checksum = F.crc32(F.substring("token_ids", byte_offset + 1, byte_length)).alias(
        "ids_crc32"
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_cost",
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's top eight whitened components, their explained variance and the maximum whitening error.

    ``deviation`` is null if it overflows a long; ``wide_deviation`` holds the same value as a 38-digit decimal.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors, components=8, grid=Grid(1024, shift=100_000))
    whitened = materialize(whiten(vectors, model))
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.centre.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(identity_error(whitened)).alias("identity_error"),
        F.col("deviation").alias("wide_deviation"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-quantize each vector with eight 16-entry codebooks and report the error per vector and per label."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = fit_codebooks(vectors, parts=8, entries=16, rounds=6, grid=Grid(4096))
    encoded = materialize(encode_vectors(vectors, codebooks))
    label_error = F.when(F.count("error") == F.count("*"), F.try_sum("error")).alias(
        "label_error"
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    return join_null_safe(
        encoded, prepare_lookup(encoded.groupBy("label").agg(label_error)), ["label"]
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def reference_sql(name: str) -> str:
    """Return the DuckDB SQL over ``embeddings`` that defines the expected ``nearest_vectors`` or ``vector_codes`` output."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


CATALOG = {
    query.__name__: query
    for query in (
        token_counts,
        personal_data,
        sentence_pieces,
        url_verdicts,
        quality_verdicts,
        source_mix,
        near_duplicates,
        nearest_vectors,
        language_model_scores,
        languages,
        packed_sequences,
        whitened_vectors,
        vector_codes,
    )
}
