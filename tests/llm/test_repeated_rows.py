"""Test data skew: a heavily duplicated row is spread across tasks without affecting other rows."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicline.llm import jaccard, likelihood, packing, substrings
from civicline.llm.blocks import HashBlocks
from civicline.llm.corpus import select_text, get_tokenizer_path
from civicline.llm.queries import PIECE_VOCABULARY, WORD_VOCABULARY
from civicline.session import setting
from tests.llm.documents import (
    make_document,
    make_documents_df,
    make_documents,
    collect_records,
    text_of,
    to_sorted_tuples,
)

REPEATED_TEXT = text_of("flood", 60)
BLOCK_BYTES = 10_000


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_are_distributed_across_blocks(spark, doc_id):
    rows = (
        make_documents(text_of(n, 60) for n in range(100))
        + [make_document(doc_id, REPEATED_TEXT)] * 200
    )
    blocks = HashBlocks(select_text(make_documents_df(spark, rows)), BLOCK_BYTES)
    sizes = blocks.map(lambda block: pa.table({"n": [len(block)]}), "n long")
    sizes = [block["n"] for block in collect_records(sizes)]
    assert sum(sizes) == 300
    assert max(sizes) < 50


def test_duplicates_across_blocks_share_component_with_near_duplicate(spark):
    rows = (
        make_documents([text_of(0, 60), f"{REPEATED_TEXT} more"])
        + [make_document(2, REPEATED_TEXT)] * 100
    )
    actual = jaccard.components(
        make_documents_df(spark, rows),
        jaccard.JaccardJoinConfig(block_bytes=BLOCK_BYTES),
    )
    actual = Counter(
        to_sorted_tuples(
            collect_records(actual), "doc_id", "component_id", "component_size"
        )
    )
    assert actual == {(0, 0, 1): 1, (1, 1, 101): 1, (2, 1, 101): 100}


def test_passage_is_kept_in_source_duplicates_and_removed_from_all_other_rows(spark):
    prefix = text_of("own", 30)
    rows = [make_document(1, REPEATED_TEXT)] * 100 + [
        make_document(2, f"{prefix} {REPEATED_TEXT}")
    ] * 100
    rules = substrings.PassageRules(block_bytes=BLOCK_BYTES)
    actual = collect_records(
        substrings.find_duplicate_passages(make_documents_df(spark, rows), rules)
    )
    actual = Counter(to_sorted_tuples(actual, "doc_id", "n_passages", "text"))
    assert actual == {(1, 0, REPEATED_TEXT): 100, (2, 1, f"{prefix} "): 100}


def test_duplicate_row_scores_are_independent_of_block_size(spark):
    docs = make_documents_df(
        spark,
        make_documents([text_of(0, 60)]) + [make_document(1, REPEATED_TEXT)] * 100,
    )

    def compute_scores(block_bytes):
        tokenizer_path = get_tokenizer_path(PIECE_VOCABULARY)
        scored_rows = collect_records(
            likelihood.score(docs, tokenizer_path, passes=1, block_bytes=block_bytes)
        )
        return sorted(row["score"] + row["base_score"] for row in scored_rows)

    assert compute_scores(BLOCK_BYTES) == pytest.approx(
        compute_scores(100 * BLOCK_BYTES)
    )


def test_duplicate_rows_are_packed_across_tasks_without_gaps(spark):
    rows = (
        make_documents(["a b", "a b", text_of(2, 20)])
        + [make_document(None, "a b")] * 3000
    )

    def pack_and_check_skew(docs):
        pieces = packing.pack(docs, get_tokenizer_path(WORD_VOCABULARY), 64)
        pieces = collect_records(pieces.withColumn("task", F.spark_partition_id()))
        partition_sizes = Counter(piece.pop("task") for piece in pieces)
        assert max(partition_sizes.values()) < 0.7 * len(pieces)
        return sorted(pieces, key=lambda piece: (piece["sequence_id"], piece["offset"]))

    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        pieces = pack_and_check_skew(make_documents_df(spark, rows))
        assert pieces == pack_and_check_skew(
            make_documents_df(spark, rows[::-1], partitions=5)
        )
    position = 0
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, 64)
        position += piece["length"]
    packed_doc_counts = Counter(
        piece["doc_id"] for piece in pieces if piece["start"] == 0
    )
    assert packed_doc_counts == Counter(row["doc_id"] for row in rows)
