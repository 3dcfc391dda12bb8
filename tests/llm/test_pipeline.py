"""Test that each pipeline stage is applied and leaves clean documents unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from civicline.scratch import materialize
from tests.llm.documents import (
    SCHEMA,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    collect_records,
    text_of,
)

CLEAN = text_of("clean", 200)
PASSAGE = text_of("passage", 60)
# This credential is fake test data.
SECRET = "password = made-up-for-the-test"
TEXTS = [
    CLEAN,
    "too short",
    CLEAN,
    f"{CLEAN} and a bit",
    f"{text_of(4, 150)} {PASSAGE}",
    f"{text_of(5, 150)} {PASSAGE}",
    f"{text_of(6, 50)} {SECRET}",
]


def test_each_stage_transforms_previous_stage_output(spark):
    docs = make_documents_df(spark, make_documents(TEXTS) + make_edge_case_documents())
    input_dtypes, stage_outputs = docs.dtypes, []
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(collect_records(docs))
    after_quality, after_doc_dedup, after_passage_dedup, after_redaction = (
        {row["doc_id"]: row["text"] for row in rows if row["doc_id"] in range(9)}
        for rows in stage_outputs
    )
    assert after_quality == {n: TEXTS[n] for n in (0, 2, 3, 4, 5, 6)}
    assert after_doc_dedup == {n: TEXTS[n] for n in (0, 4, 5, 6)}
    assert after_passage_dedup == after_doc_dedup | {5: TEXTS[5].removesuffix(PASSAGE)}
    assert after_redaction == after_passage_dedup | {
        6: TEXTS[6].replace(SECRET, "[SECRET]")
    }
    assert [len(rows) for rows in stage_outputs] == [6 + 9, 4 + 8, 4 + 8, 4 + 8]
    assert pack(spark, docs, "unused").filter("start = 0").count() == 12


def test_every_stage_handles_empty_input(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            collect_records(stage(spark, make_documents_df(spark, []), "unused")) == []
        )


def test_run_packs_retained_documents(spark, tmp_path):
    pq.write_table(
        pa.Table.from_pylist(make_documents(TEXTS), SCHEMA),
        tmp_path / "documents.parquet",
    )
    pieces = collect_records(corpus_pipeline.run(spark, str(tmp_path)))
    assert {piece["doc_id"] for piece in pieces} == {0, 4, 5, 6}
