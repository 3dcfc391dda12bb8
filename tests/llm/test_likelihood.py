"""Test lattice scores against a brute-force enumeration of all segmentations."""

import math
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from civicline.llm import likelihood
from civicline.llm.corpus import get_tokenizer_path
from civicline.llm.lattice import Lattice, PieceVocabulary
from civicline.llm.queries import PIECE_VOCABULARY
from tests.llm.documents import (
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    collect_records,
    to_sorted_tuples,
    split_words,
)


@pytest.fixture(scope="module")
def pieces():
    return PieceVocabulary(get_tokenizer_path(PIECE_VOCABULARY))


def enumerate_segmentations(data, piece_ids):
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in piece_ids:
            yield from (
                [piece_ids[data[:end]], *rest]
                for rest in enumerate_segmentations(data[end:], piece_ids)
            )


def brute_force_expectations(word, pieces, probs):
    """Return the word's marginal probability and the expected count of each piece."""
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces.spellings)}
    marginal = 0.0
    weighted_counts = np.zeros(len(probs))
    for segmentation in enumerate_segmentations(f" {word}".encode(), piece_ids):
        weight = probs[segmentation].prod()
        marginal += weight
        np.add.at(weighted_counts, segmentation, weight)
    return marginal, weighted_counts / marginal


def test_lattice_marginalizes_over_all_segmentations(pieces):
    words = ["the", "unbelieved", "a", "aaaaaa", "déjà", "\U0001f9a9x"]
    word_counts = [3, 1, 0, 2, 5, 1]
    probs = np.exp(pieces.log_probs)
    marginals, piece_counts = zip(
        *(brute_force_expectations(word, pieces, probs) for word in words), strict=True
    )
    lattice = Lattice(pieces, pa.array(words))
    assert probs.sum() == pytest.approx(1)
    assert lattice.log_likelihoods(pieces.log_probs) == pytest.approx(np.log(marginals))
    expected_counts = lattice.expected_counts(pieces.log_probs, np.array(word_counts))
    np.testing.assert_allclose(
        expected_counts, np.dot(word_counts, piece_counts), atol=1e-12
    )


def write_unigram_model(path, scores):
    """Write a SentencePiece model protobuf with the text, score and type of each piece."""
    normal_type, unknown_type = 1, 2
    entries = [
        ("<unk>", 0, unknown_type),
        *((piece, score, normal_type) for piece, score in scores.items()),
    ]

    def encode_field(data):
        return b"\n" + bytes([len(data)]) + data

    path.write_bytes(
        b"".join(
            encode_field(
                encode_field(piece.encode())
                + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
            )
            for piece, score, piece_type in entries
        )
    )
    return str(path)


def test_unigram_model_scores_are_read_as_log_probabilities(tmp_path):
    weights = {"▁ab": 0.4, "▁a": 0.3, "b": 0.2, "bc": 0.09, "c": 0.01}
    scores = {piece: math.log(weight) for piece, weight in weights.items()}
    pieces = PieceVocabulary(write_unigram_model(tmp_path / "unigram.model", scores))
    # Each of the 254 fallback bytes gets the same weight as the rarest piece.
    p = {piece: weight / (1 + 254 * 0.01) for piece, weight in weights.items()}
    prefix_prob = p["▁a"] + p["c"] ** 2
    expected = (p["▁ab"] + prefix_prob * p["b"]) * p["c"] + prefix_prob * p["bc"]
    actual = Lattice(pieces, pa.array(["abc"])).log_likelihoods(pieces.log_probs)
    assert actual == pytest.approx([math.log(expected)])


def test_model_is_fitted_on_training_rows_only(spark, pieces):
    texts = ["The cat sat", "the cat\tran\n", None, "a dog", "THE dog sat down", ""]
    training_counts = Counter(word for text in texts[:3] for word in split_words(text))
    prior = np.append(likelihood.PRIOR_PIECES * np.exp(pieces.log_probs), 1)
    probs = prior / prior.sum()
    for _ in range(2):
        counts = prior + sum(
            n * brute_force_expectations(word, pieces, probs)[1]
            for word, n in training_counts.items()
        )
        counts[-1] += 3
        probs = counts / counts.sum()

    docs = make_documents_df(spark, make_documents(texts))
    scored_df = likelihood.score(
        docs, get_tokenizer_path(PIECE_VOCABULARY), "doc_id > 2", block_bytes=99
    )
    for row, text in zip(
        collect_records(scored_df.orderBy("doc_id")), texts, strict=True
    ):
        frequencies = [*(training_counts[word] for word in split_words(text)), 3]
        marginals = [
            *(
                brute_force_expectations(word, pieces, probs)[0]
                for word in split_words(text)
            ),
            probs[-1],
        ]
        assert (row["n_tokens"], row["n_known"]) == (
            len(frequencies),
            np.count_nonzero(frequencies),
        )
        assert (row["held_out"], row["train_tokens"]) == (row["doc_id"] > 2, 9)
        assert row["base_score"] == pytest.approx(
            sum(math.log10((n + 0.5) / 12) for n in frequencies)
        )
        assert row["score"] == pytest.approx(sum(map(math.log10, marginals)))


@pytest.mark.parametrize("held_out", ["doc_id % 2 = 0", "true"])
def test_edge_case_rows_have_finite_scores_even_without_training_data(spark, held_out):
    rows = make_edge_case_documents()
    tokenizer_path = get_tokenizer_path(PIECE_VOCABULARY)
    actual = collect_records(
        likelihood.score(make_documents_df(spark, rows), tokenizer_path, held_out)
    )
    expected = [row | {"n_tokens": len(split_words(row["text"])) + 1} for row in rows]
    assert to_sorted_tuples(actual, "doc_id", "n_tokens") == to_sorted_tuples(
        expected, "doc_id", "n_tokens"
    )
    assert all(
        -math.inf < row["score"] < 0 and math.isfinite(row["base_score"])
        for row in actual
    )
