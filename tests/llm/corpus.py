"""Builders for small test corpora. All texts, names, numbers and keys are synthetic."""

import math
import random
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = [
    "th",
    "er",
    "in",
    "an",
    "on",
    "re",
    "ha",
    "ed",
    "es",
    "ou",
    "ble",
    "wh",
    "ly",
]

# Names that collide with the operators' output and intermediate columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "size",
        "kept",
        "Score",
        "rule",
        "host",
        "spans",
        "counts",
        "row",
        "row_key",
        "row_hash",
        "copies",
        "shape",
    ),
    *(
        "found",
        "node",
        "n_tokens",
        "piece_ids",
        "held_out",
        "target",
        "id",
        "c0",
        "a.b",
        "x`y",
    ),
    *(
        "key",
        "pool",
        "vector",
        "tier",
        "code",
        "error",
        "whitened",
        "slot",
        "offset",
        "position",
        "page",
        "template",
    ),
]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice([" "] * 9 + [".\n"]) for word in words).strip()


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, empty and very long texts, unusual characters, and duplicate rows and ids."""
    texts = [
        *(
            None,
            "",
            " \t\n\x0b\x0c\r",
            "one",
            "One two THREE four",
            "a b c d e",
            "a\u00a0b\u2003c \x1c \x00",
        ),
        *(
            "😀 é ß İ 漢字 ▁x",
            "12 34",
            "no no no no no no\nno no\n\nno no",
            "x" * 30_000,
            generate_text(1, 40_000),
        ),
    ]
    rows = [
        (i, text, "en", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)
    ]
    duplicate_row = (20, generate_text(2, 80), "de", "s0", 1)
    invalid_id_rows = [
        (None, generate_text(3, 70), "en", "s1", 1),
        (21, generate_text(4, 90), None, None, None),
        (21, generate_text(5, 60), "fr", "", 1),
    ]
    return [*rows, duplicate_row, duplicate_row, *invalid_id_rows, (None,) * 5]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(3)


def make_docs_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(
        spark, [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    )


def make_embeddings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"
    ).repartition(3)


def make_invalid_vector_rows() -> list[tuple]:
    return [
        (-1, None, 1),
        (-2, [None, 1.0], 1),
        (-3, [math.nan], None),
        (-4, [0.5] * 99 + [-math.inf], 1),
        (None,) * 3,
    ]


def write_input_table(df: DataFrame, data_dir: Path, table_name: str) -> str:
    """Write ``df`` as a Parquet table under ``data_dir`` and return the path of ``data_dir``."""
    df.write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
