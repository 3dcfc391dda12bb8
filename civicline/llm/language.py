"""Language identification using ranked character n-gram profiles.

A profile lists the top character n-grams of a text or language by descending frequency. Each text
is assigned the language whose profile has the smallest out-of-place distance (Cavnar and Trenkle,
"N-gram-based text categorization", 1994). N-grams are one to three characters long and are
extracted from lowercased runs of letters, padded with a space on each side.
"""

import unicodedata
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicline.functions.sql import exprs
from civicline.llm.arrays import expand_sizes, run_offsets, slice_batches, count_values
from civicline.llm.corpus import select_text

PROFILE_SIZE = 400
UNDETERMINED = "und"

# Profiles are serialized with every task. More labels than this indicates the wrong input column.
MAX_LANGUAGES = 10_000

# Each 64-bit key packs a text or language index within the batch and three code points.
_LETTER_BITS = 18
_GRAM_BITS = 3 * _LETTER_BITS
_SLICE_ROWS = 1 << (64 - _GRAM_BITS)
_SLICE_CHARS = 1 << 20
_SPACE = ord(" ")

# Maps each language to its n-grams by descending frequency, each packed as three code points.
Profiles = dict[str, list[int]]


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Build a profile for each `lang` from the n-gram counts of all its texts.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken alphabetically.
    """
    labelled_docs = select_text(docs, "CAST(lang AS STRING) AS lang").filter(
        "lang IS NOT NULL"
    )
    profiles = (
        labelled_docs.select("lang", "text")
        .mapInArrow(
            partial(_count_ngrams_by_language, _build_letter_table()),
            "lang string, gram long, n long",
        )
        .groupBy("lang", "gram")
        .agg(*exprs("sum(n) AS n"))
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY lang ORDER BY n DESC, gram) AS rank"
        )
        .filter(f"rank <= {size}")
        .groupBy("lang")
        .agg(*exprs("sort_array(collect_list(struct(rank, gram))).gram AS grams"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {MAX_LANGUAGES} different values"
        )
    return dict(profiles)


def identify_language(
    docs: DataFrame, profiles: Profiles, size: int = PROFILE_SIZE
) -> DataFrame:
    """Return `doc_id`, the predicted language `lang_pred` and a `score` for each input row.

    The score is 1 if all of the text's top n-grams have the same rank in the language's profile,
    and 0 if none appear in it. Ties are broken by language name. The result is `und` with score 0
    if the text is null or has no letters, or if there are no profiles. Predictions use only the
    text, without truncation. Ids are passed through, and empty input returns no rows.
    """
    text_df = select_text(docs).selectExpr(
        "doc_id", r"IF(text RLIKE '\\p{L}', text, '') AS text"
    )
    profile_arrays = {
        lang: np.array(grams[:size], np.uint64)
        for lang, grams in sorted(profiles.items())
    }
    return text_df.mapInArrow(
        partial(_identify_batches, _build_letter_table(), profile_arrays, size),
        "doc_id long, lang_pred string, score double",
    )


def spell(gram: int) -> str:
    """Decode a packed profile n-gram to a string."""
    code_points = (
        gram >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1
        for position in (2, 1, 0)
    )
    return "".join(chr(code_point) for code_point in code_points if code_point)


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table: lowercase for letters and combining marks, else a space."""
    characters = map(chr, range(1 << _LETTER_BITS))
    normalized = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")


def _count_ngrams_by_language(
    letter_table: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_CHARS, _SLICE_ROWS):
        langs = batch["lang"].dictionary_encode()
        lang_idx, grams, counts = _count_ngrams(
            letter_table, batch["text"], langs.indices.to_numpy()
        )
        yield pa.record_batch(
            {
                "lang": langs.dictionary.take(lang_idx),
                "gram": grams.astype(np.int64),
                "n": counts,
            }
        )


def _identify_batches(
    letter_table: np.ndarray,
    profiles: dict[str, np.ndarray],
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([UNDETERMINED, *profiles])
    for batch in slice_batches(batches, _SLICE_CHARS, _SLICE_ROWS):
        row_idx, grams, counts = _count_ngrams(
            letter_table, batch["text"], np.arange(len(batch))
        )
        grams = grams[np.lexsort((-counts, row_idx))]
        _, ranks = expand_sizes(np.diff(run_offsets(row_idx)))
        row_idx, grams, ranks = (
            column[ranks < size] for column in (row_idx, grams, ranks)
        )
        unique_grams, gram_idx = np.unique(grams, return_inverse=True)

        max_distance = size * np.bincount(row_idx, minlength=len(batch))
        best_distance = max_distance + 1.0
        best_lang_idx = np.zeros(len(batch), np.int64)
        for lang_idx, profile in enumerate(profiles.values(), start=1):
            _, matched_idx, matched_ranks = np.intersect1d(
                unique_grams, profile, True, return_indices=True
            )
            rank_in_profile = np.full(len(unique_grams), 2 * size)
            rank_in_profile[matched_idx] = matched_ranks
            out_of_place = np.minimum(abs(rank_in_profile[gram_idx] - ranks), size)
            distance = np.bincount(row_idx, out_of_place, len(batch))
            best_lang_idx[(distance < best_distance) & (max_distance > 0)] = lang_idx
            best_distance = np.minimum(best_distance, distance)
        score = np.where(
            best_lang_idx > 0, 1 - best_distance / np.maximum(max_distance, 1), 0.0
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(best_lang_idx),
                "score": score,
            }
        )


def _count_ngrams(
    letter_table: np.ndarray, strings: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (group id, n-gram, count) arrays, counting text i under `group_ids[i]`."""
    padded = [f" {text} " for text in strings.to_pylist()]
    code_points = np.frombuffer(f"{''.join(padded)} ".encode("utf-32-le"), "<u4")
    char_group_ids = group_ids.astype(np.uint16).repeat([len(text) for text in padded])
    partial_counts = []
    for start in range(0, len(char_group_ids) - 1, _SLICE_CHARS):
        chunk = letter_table.take(
            code_points[start : start + _SLICE_CHARS + 2], mode="clip"
        )
        is_letter = chunk != _SPACE
        chunk = chunk.astype(np.uint64)
        unigrams = (
            char_group_ids[start : start + len(chunk) - 2].astype(np.uint64)
            << _GRAM_BITS
        )
        unigrams |= chunk[:-2] << 2 * _LETTER_BITS
        bigrams = unigrams | chunk[1:-1] << _LETTER_BITS
        first_is_letter = is_letter[:-2]
        second_is_letter = is_letter[1:-1]
        grams = [
            unigrams[first_is_letter],
            bigrams[first_is_letter | second_is_letter],
            (bigrams | chunk[2:])[second_is_letter],
        ]
        partial_counts.append(count_values(np.concatenate(grams)))
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    if len(partial_counts) > 1:
        keys, key_idx = np.unique(keys, return_inverse=True)
        counts = np.bincount(key_idx, counts).astype(np.int64)
    return (keys >> _GRAM_BITS).astype(np.int64), keys & (1 << _GRAM_BITS) - 1, counts
