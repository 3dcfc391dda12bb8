"""Test that sequence packing preserves all tokens, leaves no gaps and follows Hilbert order."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from civicline.llm import packing
from civicline.llm.corpus import get_tokenizer_path
from civicline.llm.queries import WORD_VOCABULARY
from tests.llm.documents import (
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    random_words,
    collect_records,
    text_of,
    to_sorted_tuples,
)


def pack_and_collect(docs, sequence_length):
    pieces = packing.pack(docs, get_tokenizer_path(WORD_VOCABULARY), sequence_length)
    return sorted(
        collect_records(pieces),
        key=lambda piece: (piece["sequence_id"], piece["offset"]),
    )


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = packing.compute_hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1)) == {1}


def test_sequences_are_full_and_contain_every_document_once(spark):
    rows = (
        make_documents([*(text_of(n, n) for n in range(60)), *["a copy"] * 40])
        + make_edge_case_documents()
    )
    pieces = pack_and_collect(make_documents_df(spark, rows), 128)
    assert pieces == pack_and_collect(
        make_documents_df(spark, rows[::-1], partitions=5), 128
    )

    position, documents = 0, []
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, 128)
        assert 0 < piece["length"] == len(piece["ids"]) // 4 <= 128 - piece["offset"]
        position += piece["length"]
        if piece["start"] == 0:
            documents.append(piece | {"ids": []})
        assert piece["start"] == len(documents[-1]["ids"])
        documents[-1]["ids"] += np.frombuffer(piece["ids"], "<u4").tolist()

    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_VOCABULARY))
    for row in rows:
        row["ids"] = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            2,
        ]
    assert to_sorted_tuples(documents, "doc_id", "ids") == to_sorted_tuples(
        rows, "doc_id", "ids"
    )
    assert all(len(doc["ids"]) == doc["doc_tokens"] for doc in documents)
    assert all(
        prev["curve_key"] <= curr["curve_key"] for prev, curr in pairwise(pieces)
    )


def test_documents_are_clustered_by_topic(spark):
    rng = random.Random(8)
    rows = make_documents(
        " ".join(rng.choices(random_words(n % 4, 15), k=300)) for n in range(120)
    )
    topics = [
        piece["doc_id"] % 4
        for piece in pack_and_collect(make_documents_df(spark, rows), 10**6)
    ]
    assert sum(prev != curr for prev, curr in pairwise(topics)) < 15


@pytest.mark.parametrize(("words", "last_ids"), [(9, 2), (10, 8)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, words, last_ids):
    docs = make_documents_df(spark, make_documents(["a " * words]))
    pieces = packing.pack(docs, get_tokenizer_path(WORD_VOCABULARY), 8)
    first, last = collect_records(
        packing.assemble(pieces, 8, pad_id=7).orderBy("sequence_id")
    )
    assert (first["doc_ids"], first["offsets"], first["n_tokens"]) == ([0], [0], 8)
    tail = np.frombuffer(last["ids"], "<u4").tolist()[last["n_tokens"] - 1 :]
    assert tail == [2] + [7] * (last_ids - last["n_tokens"])
