"""Test the predefined queries on sample documents and every operator on empty input."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from civicline.llm import bpe, licenses, packing, queries, secrets, simhash
from civicline.llm.corpus import get_tokenizer_path
from tests.llm.documents import (
    SCHEMA,
    make_documents_df,
    make_edge_case_documents,
    collect_records,
)


@pytest.fixture(scope="module")
def documents(data_root):
    """Return the smallest sample dataset plus one edge-case row per non-null doc_id."""
    edge_cases = {
        row["doc_id"]: row
        for row in make_edge_case_documents()
        if row["doc_id"] is not None
    }
    rows = pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist() + list(
        edge_cases.values()
    )
    return pa.Table.from_pylist(rows, SCHEMA).sort_by("doc_id")


@pytest.fixture(scope="module")
def folder(documents, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(documents, path / "documents.parquet")
    return str(path)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def zip_with_texts(result_df, documents):
    texts = documents["text"].fill_null("").to_pylist()
    return zip(collect_records(result_df.orderBy("doc_id")), texts, strict=True)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_verdicts, queries.QUALITY_VERDICTS_SQL),
        (queries.lattice_scores, queries.WORD_COUNT_SCORES_SQL),
        (queries.jaccard_components, queries.JACCARD_COMPONENTS_SQL),
    ],
    ids=["quality", "scores", "components"],
)
def test_queries_match_reference_sql(spark, folder, documents, query, sql):
    with duckdb.connect() as connection:
        expected = connection.register("documents", documents).sql(sql).to_arrow_table()
    actual = query(spark, folder).select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    rows = (table.sort_by("doc_id").to_pylist() for table in (actual, expected))
    for actual_row, expected_row in zip(*rows, strict=True):
        assert actual_row == pytest.approx(expected_row, rel=1e-9)


def test_language_predictions_are_accurate_on_held_out_rows(spark, sample):
    labeled_rows = (
        pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    predictions = collect_records(
        queries.predicted_languages(spark, sample).orderBy("doc_id")
    )
    held_out = [
        zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 for row in labeled_rows
    ]
    is_correct = [
        pred["lang_pred"] == row["lang"]
        for pred, row in zip(predictions, labeled_rows, strict=True)
    ]
    assert [row["held_out"] for row in predictions] == held_out
    assert np.mean(is_correct, where=held_out) >= 0.97


def test_token_digests_match_reference_tokenizer(spark, folder, documents):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_VOCABULARY))
    for row, text in zip_with_texts(
        queries.token_round_trips(spark, folder), documents
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert (row["n_tokens"], row["ids_sha256"]) == (
            len(ids),
            sha256(",".join(map(str, ids))),
        )
        assert row["decoded_sha256"] == sha256(text)


def test_piece_checksums_match_reference_tokenizer(spark, folder, documents):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_VOCABULARY))
    token_ids_by_doc = {
        row["doc_id"]: [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            2,
        ]
        for row in documents.to_pylist()
    }
    pieces = collect_records(queries.packed_pieces(spark, folder))
    assert sum(piece["length"] for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        expected_ids = token_ids_by_doc[piece["doc_id"]][
            piece["start"] : piece["start"] + piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4"))
        assert piece["offset"] + piece["length"] <= 4096


def test_secret_digests_match_base_rule_spans(spark, folder, documents):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    base_rules = {
        "assign": (assignment_pattern, 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    total_spans = 0
    for row, text in zip_with_texts(queries.secret_spans(spark, folder), documents):
        spans = []
        for kind, (pattern, group, min_chars) in base_rules.items():
            matches = [
                match
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_chars
            ]
            assert row[f"n_{kind}"] == len(matches)
            spans += [(kind, *match.span()) for match in matches]
        serialized = ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda s: s[1])
        )
        assert (row["base_sha256"], row["spans"]) == (sha256(serialized), serialized)
        total_spans += len(spans)
    assert total_spans > 0


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.predicted_languages,
        queries.lattice_scores,
        queries.packed_pieces,
        queries.token_round_trips,
        queries.jaccard_components,
        queries.repeated_passages,
        queries.secret_spans,
    ],
)
def test_queries_return_no_rows_for_empty_input(spark, tmp_path, query):
    pq.write_table(SCHEMA.empty_table(), tmp_path / "documents.parquet")
    assert collect_records(query(spark, str(tmp_path))) == []


def test_other_operators_return_no_rows_for_empty_input(spark):
    docs = make_documents_df(spark, [])
    path = get_tokenizer_path(queries.BYTE_VOCABULARY)
    assert (
        collect_records(
            licenses.detect_licenses(docs.withColumnRenamed("source", "path"))
        )
        == []
    )
    assert collect_records(simhash.find_near_duplicates(docs)) == []
    assert collect_records(secrets.search(secrets.index(docs))) == []
    assert collect_records(bpe.decode(bpe.encode(docs, path), path)) == []
    assert collect_records(packing.assemble(packing.pack(docs, path))) == []
