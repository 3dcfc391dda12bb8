"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

Each word is a contiguous array of token ids, with a parallel array of merge ranks for adjacent
pairs. The lowest-ranked pair is merged and its neighbors' ranks are updated until no merge applies.
Words with the same token count are processed together as the rows of one matrix, and each distinct
word is encoded only once per batch. No shuffle is required.
"""

import heapq
import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from civicline.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    get_byte_buffers,
    to_list_array,
    slice_batches,
)
from civicline.llm.corpus import select_text

SLICE_BYTES = 4 << 20
SLICE_ROWS = 10_000

# Scanning for the lowest rank takes quadratic time, so longer words use a heap instead.
_SHORT_WORD_BYTES = 256

# Latin-1 letters with an optional leading space form a single word and can skip the pre-tokenizer.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Sample text used to validate this encoder against the vocabulary file's reference tokenizer.
_PROBE_TEXT = (
    "It's 1999, isn't it?  Déjà Vu...\n\n\tÆON x\u0301 日本語 \U0001f600 e.g.,a "
)


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Tokenize each document, returning one row of `doc_id` and token `ids` per input row.

    The ids match the tokenizers library with no added tokens, padding or truncation. A special
    token that appears literally in the text maps to its id. Null or empty text yields no ids.
    Document ids are passed through, other columns are ignored, and empty input returns no rows.
    """
    vocabulary = Vocabulary(vocabulary_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES, SLICE_ROWS):
            yield batch.select(["doc_id"]).append_column(
                "ids", vocabulary.encode(batch["text"])
            )

    return select_text(docs).mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode token `ids`, returning one row of `doc_id` and `text` per input row.

    Null arrays, null ids and unknown ids decode to an empty string; invalid UTF-8 becomes U+FFFD.
    """
    vocabulary = Vocabulary(vocabulary_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc_id"]).append_column(
                "text", vocabulary.decode(batch["ids"])
            )

    ids_df = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(ids AS ARRAY<INT>) AS ids"
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


def round_trip(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Like `encode`, but also return the `decoded` text to audit lossy tokenization."""
    vocabulary = Vocabulary(vocabulary_path)

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES, SLICE_ROWS):
            ids = vocabulary.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "decoded": vocabulary.decode(ids),
                }
            )

    return select_text(docs).mapInArrow(
        round_trip_batches, "doc_id long, ids array<int>, decoded string"
    )


class Vocabulary:
    """A byte-level BPE vocabulary in the tokenizers format, with an optional end-of-word suffix.

    It is loaded once and serialized with each task. When encoding, the tokenizers library is used
    only to normalize and pre-tokenize chunks that are not plain words.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        spec |= {"truncation": None, "padding": None}
        token_to_id = spec["model"]["vocab"]
        word_suffix = spec["model"]["end_of_word_suffix"] or ""
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.size = max([*token_to_id.values(), *special_tokens.values()]) + 1

        alphabet = _build_byte_alphabet()
        self._as_latin1 = {
            ord(character): byte for byte, character in enumerate(alphabet)
        }
        self._byte_ids = np.array(
            [token_to_id[character] for character in alphabet], np.int32
        )
        self._last_byte_ids = np.array(
            [token_to_id[c + word_suffix] for c in alphabet], np.int32
        )
        self._pairs = pd.Index(
            [
                token_to_id[left] * self.size + token_to_id[right]
                for left, right in merges
            ]
        )
        self._merged_ids = np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        )
        self._specials = special_tokens
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._marks_word_ends = bool(word_suffix)
        empty_model = {
            "model": spec["model"] | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._splitter = Tokenizer.from_str(json.dumps(spec | empty_model))

        token_bytes = [b""] * (self.size + 1)
        for token, token_id in token_to_id.items():
            ends_word = self._marks_word_ends and token.endswith(word_suffix)
            token_bytes[token_id] = (
                self._to_bytes(token.removesuffix(word_suffix)) + b" " * ends_word
            )
        for token, token_id in special_tokens.items():
            token_bytes[token_id] = token.encode()
        self._spellings = pa.array(token_bytes, pa.large_binary())

        sample_text = _PROBE_TEXT.join(["", *special_tokens, ""])
        expected = Tokenizer.from_str(json.dumps(spec)).encode(
            sample_text, add_special_tokens=False
        )
        if self.encode(pa.array([sample_text])).to_pylist() != [expected.ids]:
            raise ValueError(
                f"{path} splits or normalizes text in a way that is not supported"
            )

    def encode(self, strings: pa.Array) -> pa.ListArray:
        """Encode each string as a list of token ids."""
        data, text_offsets = get_byte_buffers(strings)
        is_boundary = _find_definite_word_starts(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        words, word_offsets, order = self._split(chunks.dictionary.view(pa.string()))
        ids, id_offsets = self._merge(words)
        ids_by_chunk = to_list_array(ids, id_offsets[word_offsets]).take(
            order[chunks.indices.to_numpy()]
        )
        first_chunks = np.searchsorted(chunk_offsets, text_offsets)
        return to_list_array(
            ids_by_chunk.values, ids_by_chunk.offsets.to_numpy()[first_chunks]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string. End-of-word suffixes become spaces."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        data, token_offsets = get_byte_buffers(
            self._spellings.take(np.minimum(flat_ids, self.size))
        )
        text_offsets = token_offsets[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        byte_strings = to_binary_array(data, text_offsets).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def _split(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the words, their offsets by chunk, and each chunk's index into those offsets."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN)
        plain_words = chunks.filter(is_plain)
        if self._marks_word_ends:
            plain_words = pc.utf8_lower(pc.ascii_ltrim(plain_words, " "))
        fallback_chunks = chunks.filter(pc.invert(is_plain)).to_pylist()
        fallback_words = pa.array(
            [list(self._words_of(c)) for c in fallback_chunks], pa.list_(pa.binary())
        )
        words = pa.concat_arrays([plain_words.cast(pa.binary()), fallback_words.values])
        offsets = np.concatenate(
            [
                np.arange(len(plain_words)),
                len(plain_words) + fallback_words.offsets.to_numpy(),
            ]
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        order = (
            np.where(
                is_plain, is_plain.cumsum(), len(plain_words) + (~is_plain).cumsum()
            )
            - 1
        )
        return words, offsets, order

    def _words_of(self, chunk: str) -> Iterator[bytes]:
        normalizer = self._splitter.normalizer
        pre_tokenizer = self._splitter.pre_tokenizer
        for part in self._special_pattern.split(chunk):
            if part in self._specials:
                yield part.encode()
            elif part:
                normalized = normalizer.normalize_str(part) if normalizer else part
                yield from (
                    self._to_bytes(w)
                    for w, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )

    def _to_bytes(self, token: str) -> bytes:
        return token.translate(self._as_latin1).encode("latin-1")

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return the token ids with their offsets by word."""
        data, offsets = get_byte_buffers(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        byte_ids = self._byte_ids[data]
        byte_ids[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        # Each word's ids are written from its start offset; unused slots remain -1.
        result = np.full(len(data), -1, np.int32)
        for token, token_id in self._specials.items():
            is_special = pc.equal(words, token.encode()).to_numpy(zero_copy_only=False)
            result[starts[is_special]] = token_id
            lengths[is_special] = 0
        is_short = lengths <= _SHORT_WORD_BYTES
        self._merge_short(byte_ids, starts[is_short], lengths[is_short], result)
        if not is_short.all():
            ranks = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
            for start, length in zip(
                starts[~is_short], lengths[~is_short], strict=True
            ):
                ids = self._merge_long(byte_ids[start : start + length].tolist(), ranks)
                result[start : start + len(ids)] = ids
        return result[result >= 0], sizes_to_offsets(result >= 0)[offsets]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each id pair's merge rank. Unmergeable pairs get -1, which wraps to uint32 max."""
        pair_keys = left.astype(np.int64) * self.size + right
        return self._pairs.get_indexer(pair_keys).astype(np.uint32)

    def _merge_short(
        self,
        byte_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        result: np.ndarray,
    ) -> None:
        """Merge one pair per active word at each step, batching words by descending token count."""
        no_merge_rank = np.iinfo(np.uint32).max
        initial_ranks = self._ranks(byte_ids, np.roll(byte_ids, -1))
        active_starts = starts[:0]
        ids = byte_ids[:0]
        ranks = initial_ranks[:0]
        for width in range(lengths.max(initial=0), 0, -1):
            columns = np.arange(width)
            new_starts = starts[lengths == width]
            byte_indices = (new_starts[:, None] + columns).ravel()
            active_starts = np.concatenate([active_starts, new_starts])
            ids = np.concatenate([ids, byte_ids[byte_indices]]).reshape(-1, width)
            ranks = np.concatenate([ranks, initial_ranks[byte_indices]]).reshape(
                -1, width
            )
            ranks[:, -1] = no_merge_rank

            best_cols = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(active_starts)), best_cols] != no_merge_rank
            result[active_starts[~can_merge, None] + columns] = ids[~can_merge]
            active_starts = active_starts[can_merge]
            best_cols = best_cols[can_merge]
            ids = ids.compress(can_merge, 0).ravel()
            ranks = ranks.compress(can_merge, 0).ravel()

            merge_pos = np.arange(len(active_starts)) * width + best_cols
            ids[merge_pos] = self._merged_ids[ranks[merge_pos]]
            ids = np.delete(ids, merge_pos + 1)
            ranks = np.delete(ranks, merge_pos + 1)
            merge_pos -= np.arange(len(active_starts))
            for boundary in (merge_pos - 1, merge_pos):
                ranks[boundary] = self._ranks(
                    ids[boundary], ids.take(boundary + 1, mode="wrap")
                )

    def _merge_long(self, ids: list[int], ranks: dict[int, int]) -> list[int]:
        """Apply merges in the same order as `_merge_short`, using a heap and a linked list."""
        end, tombstone = len(ids), -1
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_rank(pos: int) -> int | None:
            if pos < 0 or ids[pos] == tombstone or next_pos[pos] == end:
                return None
            return ranks.get(ids[pos] * self.size + ids[next_pos[pos]])

        heap = [
            (rank, pos) for pos in range(end) if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = int(self._merged_ids[rank]), tombstone
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for boundary in (prev_pos[pos], pos):
                if (rank := get_rank(boundary)) is not None:
                    heapq.heappush(heap, (rank, boundary))
        return [token_id for token_id in ids if token_id != tombstone]


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    ]


def _find_definite_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking bytes that start a word in any context.

    These are spaces adjacent to an ASCII letter, and commas or periods that follow one.
    """
    is_letter = _IS_LETTER[data]
    is_space = data == ord(" ")
    is_delimiter = is_space | (data == ord(",")) | (data == ord("."))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_letter[:-1] & is_delimiter[1:]
    is_word_start[:-2] |= is_space[:-1] & is_letter[1:]
    return is_word_start
