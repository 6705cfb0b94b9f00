"""Tests for the corpus pipeline. The email address and all texts are synthetic."""

from collections import Counter
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from usage_ledger.llm.frames import read_vocabulary
from usage_ledger.llm.mixing import mix_sources
from usage_ledger.llm.pieces import PieceModel, decode_pieces
from usage_ledger.llm.queries import PIECE_FILE, SOURCE_WEIGHTS

MODEL = PieceModel.from_file(read_vocabulary(PIECE_FILE))
INPUT_ROWS = [
    *make_edge_case_rows(),
    (30, "ONE", "en", "s2", 3),
    (31, "password: Tr0ub4dor&3xyz!Q", None, None, None),
]
INPUT_TEXT_COUNTS = Counter(row[:2] for row in INPUT_ROWS)
# The long text dominates the corpus, so source mixing samples it once and upsamples all other sources to the limit.
EXPECTED_BY_STAGE = {
    "quality_rules": Counter(
        row[:2] for row in INPUT_ROWS if len(split_on_whitespace(row[1])) >= 50
    ),
    "near_duplicates": Counter(set(INPUT_TEXT_COUNTS) - {(30, "ONE")}),
    "personal_data": Counter(
        (i, "password: [SECRET]" if i == 31 else text)
        for i, text in INPUT_TEXT_COUNTS.elements()
    ),
    "source_mix": Counter(
        [
            row[:2]
            for row in INPUT_ROWS
            if split_on_whitespace(row[1]) and row[3] != "s2"
        ]
        * 3
        + [INPUT_ROWS[11][:2]]
    ),
    "sentence_pieces": INPUT_TEXT_COUNTS,
}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_conflicting_columns(documents(spark, INPUT_ROWS))
    result = stage(spark, docs, data_dir)
    if name == corpus_pipeline.STAGES[-1][0]:
        result = decode_pieces(result, MODEL)
    else:
        assert result.dtypes == docs.dtypes
    sampling_dependent_rows = Counter(
        row[:2] for row in INPUT_ROWS if name == "source_mix" and row[0] in (5, 8, 30)
    )
    assert (
        Counter(collect_sorted_rows(result, "doc_id", "text")) - sampling_dependent_rows
        == EXPECTED_BY_STAGE[name]
    )
    assert not stage(spark, docs.limit(0), data_dir).collect()


def test_encoded_files_preserve_mixing_schedule_order(spark, tmp_path):
    docs = documents(
        spark,
        [(i, generate_text(i, 500 + i), "en", "abc"[i // 50], 0) for i in range(150)],
    )
    doc_starts_df = mix_sources(docs, SOURCE_WEIGHTS).schedule.filter(
        "first_word = 0 AND mostly_taken"
    )
    for name, stage in corpus_pipeline.STAGES[-2:]:
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    output = pa.concat_tables(
        map(pq.read_table, sorted(tmp_path.glob("sentence_pieces/*.parquet")))
    ).to_pydict()
    assert output["doc_id"] == [
        doc_id
        for *_, doc_id in collect_sorted_rows(doc_starts_df, "slot", "offset", "doc_id")
    ]
    assert output["position"] == list(range(len(output["position"])))
    assert max(len(list(run)) for _, run in groupby(output["source"])) < 10


def test_end_to_end_run_applies_every_stage(spark, tmp_path):
    texts = {i: generate_text(i, 100) for i in range(9)}
    texts[0] = "write to a.b@mail.example.com " + generate_text(0, 97)
    texts |= {10 + i: generate_text(10 + i, 100).replace(" ", "### ") for i in range(8)}
    texts |= {20: "too short", 21: texts[1], 22: texts[2] + " more"}
    rows = [(i, text, "en", "ab"[i < 3], len(text)) for i, text in texts.items()]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame(
        [(i, int(i < 10)) for i in texts if i < 16], "doc_id long, quality int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert [row.position for row in encoded_df.collect()] == list(range(9))
    result = collect_sorted_rows(encoded_df, "doc_id", "piece_ids")
    doc_ids = [doc_id for doc_id, _ in result]
    assert (
        doc_ids[:6] == [0, 0, 1, 1, 2, 2]
        and len(doc_ids) == 9
        and set(doc_ids[6:]) < set(range(3, 9))
    )
    decoded = MODEL.decode(pa.array([piece_ids for _, piece_ids in result]))
    assert decoded.to_pylist() == [
        texts[i].replace("a.b@mail.example.com", "[EMAIL]") for i in doc_ids
    ]
