"""Test that shuffle relays, which limit each task's fan-in, do not affect results."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from civicline.llm import blocks, jaccard, substrings
from civicline.llm.corpus import select_text
from civicline.llm.shingles import Words
from tests.llm.documents import (
    make_documents_df,
    make_documents,
    collect_records,
    text_of,
    split_words,
)

PASSAGE = text_of("passage", 60)
TEXTS = [f"{text_of(n % 25, 90)} {PASSAGE} end{n}" for n in range(40)] + [
    None,
    "",
    "short",
]


@pytest.mark.parametrize(("fan_out", "hops"), [(1000, 1), (9, 2), (4, 3)])
def test_totals_are_exact_over_any_number_of_hops(spark, monkeypatch, fan_out, hops):
    def count_words(block):
        words = Words(block["text"].combine_chunks())
        hashes, positions = words.shingles(1)
        hashes, first_indices, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        unique_words = words.excerpts(
            positions[first_indices], positions[first_indices]
        )
        return (
            hashes,
            counts[:, None],
            lambda totals: pa.table({"w": unique_words, "n": totals[:, 0]}),
        )

    monkeypatch.setattr(blocks, "MAX_FAN_OUT", fan_out)
    hash_blocks = blocks.HashBlocks(
        select_text(make_documents_df(spark, make_documents(TEXTS))), block_bytes=1_000
    )
    assert fan_out ** (hops - 1) < hash_blocks.count <= fan_out**hops

    actual = collect_records(
        hash_blocks.with_totals(count_words, np.add, "w string, n long")
    )
    expected = Counter(word for text in TEXTS for word in split_words(text))
    assert {(row["w"], row["n"]) for row in actual} == set(expected.items())


def test_groups_near_duplicates_with_relays(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 6)
    config = jaccard.JaccardJoinConfig(block_bytes=2_000)
    actual = collect_records(
        jaccard.components(
            make_documents_df(spark, make_documents(TEXTS)), config
        ).orderBy("doc_id")
    )
    assert [row["component_id"] for row in actual] == [
        *(n % 25 for n in range(40)),
        40,
        41,
        42,
    ]


def test_removes_duplicate_passages_with_relays(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 6)
    rules = substrings.PassageRules(block_bytes=2_000)
    actual = collect_records(
        substrings.find_duplicate_passages(
            make_documents_df(spark, make_documents(TEXTS)), rules
        ).orderBy("doc_id")
    )
    assert [row["text"] for row in actual] == [
        TEXTS[0],
        *(text.replace(PASSAGE, "") for text in TEXTS[1:25]),
        *(f" end{n}" for n in range(25, 40)),
        *("", "", "short"),
    ]
