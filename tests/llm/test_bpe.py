"""Tests that compare BPE encoding and decoding with the `tokenizers` reference library."""

import json
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civicline.llm import bpe
from civicline.llm.corpus import get_tokenizer_path
from civicline.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tests.llm.documents import (
    make_documents_df,
    make_edge_case_documents,
    collect_records,
    to_sorted_tuples,
)

parametrize_vocabularies = pytest.mark.parametrize(
    "name", [BYTE_VOCABULARY, WORD_VOCABULARY]
)
FRAGMENTS = (
    *(
        "the",
        "The",
        "É",
        "ß",
        "ΟΔΟΣ",
        "e\u0301",
        "'s",
        "'",
        "ll",
        "1",
        "2024",
        ",",
        ".",
        "...",
    ),
    *(" ", " ", "  ", "\n", "\t", "\u00a0", "\x1c", "\x85", "\0", "日本", "\U0001f600"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|end", "!"),
)


@cache
def encoders(name):
    return bpe.Vocabulary(get_tokenizer_path(name)), Tokenizer.from_file(
        get_tokenizer_path(name)
    )


def assert_same_token_ids(name, texts):
    vocab, reference = encoders(name)
    expected = [
        encoded.ids
        for encoded in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert vocab.encode(pa.array(texts)).to_pylist() == expected


@parametrize_vocabularies
@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_reference(name, fragments):
    assert_same_token_ids(name, ["".join(parts) for parts in fragments])


@parametrize_vocabularies
def test_long_word_merges_match_reference(name):
    rng = random.Random(5)
    lengths = (255, 256, 257, 20_000)
    patterns = ["a", "-", "ab", "é", " ", "0"]
    texts = [pattern * length for pattern in patterns for length in lengths]
    texts += ["".join(rng.choices("etaoinshr", k=length)) for length in lengths]
    assert_same_token_ids(name, texts)


@parametrize_vocabularies
def test_latin_character_tokenization_matches_reference(name):
    assert_same_token_ids(
        name, [f"{c} a{c}b {c}{c}, {c}" for c in map(chr, range(0x300))]
    )


def test_decoding_arbitrary_ids_matches_reference():
    vocab, reference = encoders(BYTE_VOCABULARY)
    rng = random.Random(6)
    candidate_ids = [*range(90, 260), 50_256, 60_000, *rng.sample(range(50_000), 100)]
    ids = [rng.choices(candidate_ids, k=rng.randint(0, 12)) for _ in range(300)]
    decoded = vocab.decode(pa.array([*ids, None, [None]], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        *reference.decode_batch(ids, skip_special_tokens=False),
        "",
        "",
    ]


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    spec = json.loads(
        Path(get_tokenizer_path(BYTE_VOCABULARY)).read_text(encoding="utf-8")
    )
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="not supported"):
        bpe.Vocabulary(str(tmp_path / "other.json"))


def test_round_trip_preserves_edge_case_documents(spark):
    path = get_tokenizer_path(BYTE_VOCABULARY)
    docs = make_documents_df(spark, make_edge_case_documents())
    expected = to_sorted_tuples(
        [r | {"text": r["text"] or ""} for r in make_edge_case_documents()],
        "doc_id",
        "text",
    )
    decoded = bpe.decode(bpe.encode(docs, path), path)
    assert to_sorted_tuples(collect_records(decoded), "doc_id", "text") == expected
    assert (
        to_sorted_tuples(
            collect_records(bpe.round_trip(docs, path)), "doc_id", "decoded"
        )
        == expected
    )
