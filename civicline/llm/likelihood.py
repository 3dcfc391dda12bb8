"""Language model scoring: document likelihood marginalized over all subword segmentations.

The unigram model samples pieces independently from a fixed vocabulary until it emits an
end-of-sequence (EOS) token. Piece probabilities are initialized from the vocabulary's scores and
fitted to the training documents by expectation maximization (EM). Pieces never cross word
boundaries, so the forward algorithm runs once per distinct word in the corpus, and a document's
log probability is a sum over its words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from civicline.functions.sql import exprs, collect_aggregates
from civicline.llm.arrays import slice_batches
from civicline.llm.blocks import BLOCK_BYTES, HashBlocks
from civicline.llm.corpus import select_text
from civicline.llm.lattice import Lattice, PieceVocabulary
from civicline.scratch import materialize_large, workspace

# Total pseudocount given to the vocabulary's scores, so no piece ends up with zero probability.
PRIOR_PIECES = 10_000

_LATTICE_BYTES = 1 << 18
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


@dataclass(frozen=True)
class _TrainingTotals:
    """Training set totals. Token counts include words plus one EOS token per document."""

    documents: int
    tokens: int
    distinct_tokens: int

    def base_scores(self, counts: np.ndarray | int) -> np.ndarray:
        return np.log10(
            (counts + 0.5) / (self.tokens + 0.5 * (self.distinct_tokens + 1))
        )


def score(
    docs: DataFrame,
    vocabulary_path: str,
    held_out: str = "false",
    passes: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every input row after `passes` EM iterations over the rows that are not `held_out`.

    `held_out` is a SQL predicate on the input. Tokens are ASCII-lowercased words plus an EOS token.

    - `score` is the text's log10 probability; `perplexity` is its inverse probability per token.
    - `base_score` is a baseline score from whole-word counts with add-0.5 smoothing.
    - `n_known` counts how many of the text's `n_tokens` occur among the `train_tokens`.

    Null text is treated as empty and contains only EOS. Texts and words are never truncated.
    Duplicate rows are each counted and null IDs are preserved; rows where the predicate is null are
    used for training. With no training rows, the vocabulary's scores are used unchanged. Other
    columns are ignored, and empty input returns no rows.
    """
    vocabulary = PieceVocabulary(vocabulary_path)
    df = select_text(docs, f"coalesce({held_out}, false) AS held_out")
    blocks = HashBlocks(df, block_bytes)
    with workspace(docs.sparkSession) as materialize_outer:
        # Release the word tables and their shuffle data before shuffling the texts again.
        with workspace(docs.sparkSession) as materialize:
            block_word_counts = materialize(
                blocks.map(_count_words, "block long, slot int, text string, n long")
            )
            word_counts = materialize(
                block_word_counts.groupBy("text").agg(*exprs("sum(n) AS n"))
            )
            train_words = word_counts.filter("n > 0")
            num_train_docs = df.filter("NOT held_out").count()
            totals = collect_aggregates(
                train_words, "coalesce(sum(n), 0) AS words", "count(*) AS distinct"
            )
            training = _TrainingTotals(
                num_train_docs,
                totals["words"] + num_train_docs,
                totals["distinct"] + (num_train_docs > 0),
            )

            log_probs, eos_log_prob = _fit_log_probs(
                vocabulary, train_words, num_train_docs, passes
            )
            scorer = partial(_score_words, vocabulary, log_probs)
            word_scores = materialize(
                word_counts.mapInArrow(scorer, "text string, n long, log_prob double")
            )
            block_word_scores = materialize_outer(
                block_word_counts.drop("n").join(word_scores, "text").drop("text")
            )
        doc_scores = blocks.meet(
            block_word_scores,
            partial(_score_documents, training, eos_log_prob),
            _SCORES_SCHEMA,
        )
        return materialize_large(doc_scores).selectExpr(
            "*", "power(10, -score / n_tokens) AS perplexity"
        )


def _fit_log_probs(
    vocabulary: PieceVocabulary, word_counts: DataFrame, num_docs: int, passes: int
) -> tuple[np.ndarray, float]:
    """Fit piece and EOS log probabilities. Only per-piece counts are collected to the driver."""
    prior = np.append(PRIOR_PIECES * np.exp(vocabulary.log_probs), 1.0)
    log_probs = np.log(prior / prior.sum())
    for _ in range(passes):
        e_step = partial(_compute_expected_counts, vocabulary, log_probs[:-1])
        expected_counts = (
            word_counts.mapInArrow(e_step, "piece long, n double")
            .groupBy("piece")
            .sum("n")
            .toArrow()
        )
        counts = prior.copy()
        counts[expected_counts[0].to_numpy()] += expected_counts[1].to_numpy()
        counts[-1] += num_docs
        log_probs = np.log(counts / counts.sum())
    return log_probs[:-1], float(log_probs[-1])


def _compute_expected_counts(
    vocabulary: PieceVocabulary,
    log_probs: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(log_probs))
    for batch in slice_batches(batches, _LATTICE_BYTES, _LATTICE_BYTES):
        counts += Lattice(vocabulary, batch["text"]).expected_counts(
            log_probs, batch["n"].to_numpy()
        )
    yield pa.record_batch({"piece": np.flatnonzero(counts), "n": counts[counts > 0]})


def _score_words(
    vocabulary: PieceVocabulary,
    log_probs: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _LATTICE_BYTES, _LATTICE_BYTES):
        log_likelihoods = Lattice(vocabulary, batch["text"]).log_likelihoods(log_probs)
        yield batch.append_column("log_prob", pa.array(log_likelihoods))


def _words_of(rows: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a block's distinct words, plus the dictionary index and row index of each occurrence.

    Texts are sorted first so that dictionary indices (`slot`) do not depend on input row order.
    """
    sort_order = pc.sort_indices(rows["text"]).cast(pa.int64())
    tokens = pc.ascii_split_whitespace(
        pc.ascii_lower(rows["text"].take(sort_order).combine_chunks())
    )
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    row_indices = sort_order.take(tokens.value_parent_indices().filter(is_word))
    return words.dictionary, words.indices.to_numpy(), row_indices.to_numpy()


def _count_words(rows: pa.Table) -> pa.Table:
    words, word_indices, row_indices = _words_of(rows)
    return pa.table(
        {
            "block": pa.repeat(rows["block"][0], len(words)),
            "slot": np.arange(len(words), dtype=np.int32),
            "text": words,
            "n": np.bincount(
                word_indices[~rows["held_out"].to_numpy()[row_indices]],
                minlength=len(words),
            ),
        }
    )


def _score_documents(
    training: _TrainingTotals,
    eos_log_prob: float,
    rows: pa.Table,
    word_scores: pa.Table,
) -> pa.Table:
    _, word_indices, row_indices = _words_of(rows)
    score_indices = word_scores["slot"].to_numpy().argsort()[word_indices]
    counts = word_scores["n"].to_numpy()

    def sum_per_document(word_values: np.ndarray, eos_value: float) -> np.ndarray:
        return (
            np.bincount(row_indices, word_values[score_indices], len(rows)) + eos_value
        )

    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "held_out": rows["held_out"],
            "n_tokens": np.bincount(row_indices, minlength=len(rows)) + 1,
            "n_known": sum_per_document(counts > 0, training.documents > 0).astype(
                np.int64
            ),
            "train_tokens": np.full(len(rows), training.tokens),
            "base_score": sum_per_document(
                *map(training.base_scores, (counts, training.documents))
            ),
            "score": sum_per_document(word_scores["log_prob"].to_numpy(), eos_log_prob)
            / math.log(10),
        }
    )
