"""Pipeline from raw documents to training tokens: filter, deduplicate, mask PII, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All stages except
the last preserve their input columns. Every stage accepts an empty table and processes
texts of any length without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_ledger.llm.frames import (
    named,
    read_table,
    read_vocabulary,
    unique_column_name,
)
from usage_ledger.llm.mixing import mix_sources, resample_by_mixture
from usage_ledger.llm.near_duplicates import drop_near_duplicates
from usage_ledger.llm.ordering import sort_by_storage_order
from usage_ledger.llm.personal_data import fit_personal_data_model, mask_personal_data
from usage_ledger.llm.pieces import PieceModel, encode_pieces
from usage_ledger.llm.quality_rules import apply_quality_rules, learn_quality_rules
from usage_ledger.llm.queries import PIECE_FILE, SOURCE_WEIGHTS
from usage_ledger.session import new_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base check or the rules learned from ``labels``, including null and empty texts."""
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    row_col = unique_column_name(docs, "row")
    evaluated_df = apply_quality_rules(
        docs.select(F.struct(*map(named, docs.columns)).alias(row_col), "text"), rules
    )
    return evaluated_df.filter("kept").select(f"{row_col}.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Each text without words forms its own group."""
    return drop_near_duplicates(docs)


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null texts remain null."""
    masked_df = mask_personal_data(docs, fit_personal_data_model(docs))
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and interleave documents so every output range matches the source weights. Drop texts without words."""
    return resample_by_mixture(docs, mix_sources(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece ids, preserving the mix order and recording it in ``position``.

    A null text yields null ids, and an empty text yields an empty array.
    """
    return encode_pieces(
        sort_by_storage_order(docs), PieceModel.from_file(read_vocabulary(PIECE_FILE))
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal),
    ("source_mix", mix_to_weights),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the encoded rows in training order.

    Each stage's output is written to shared storage and read back by the next stage.
    """
    run_dir = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs.orderBy("position")
