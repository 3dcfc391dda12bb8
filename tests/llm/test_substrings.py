"""Test compact windows against a Cartesian tree and passage deduplication against exact n-grams."""

import random
import re
from itertools import combinations, groupby
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from civicline.llm import substrings
from civicline.llm.arrays import mix64
from civicline.llm.shelves import SourceShard
from civicline.llm.shingles import Words
from civicline.llm.windows import build_compact_windows
from tests.builders import measured
from tests.llm.documents import (
    make_document,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    random_words,
    collect_records,
    get_ngrams,
    text_of,
    to_sorted_tuples,
    split_words,
)


def cartesian_tree(ranks, left, right, width):
    if right - left + 1 >= width:
        root = left + int(ranks[left : right + 1].argmin())
        yield from cartesian_tree(ranks, left, root - 1, width)
        yield left, root, right
        yield from cartesian_tree(ranks, root + 1, right, width)


def get_covered_word_indices(text, passages):
    """Return the indices of the words that start inside any of the passages."""
    starts = (word.start() for word in re.finditer(r"\S+", text))
    return {
        i
        for i, pos in enumerate(starts)
        for p in passages
        if p["start"] <= pos < p["end"]
    }


def find_repeated_words(texts, width):
    """For each text, yield the indices of words in `width`-grams seen in an earlier text."""
    seen = set()
    for text in texts:
        ngrams = get_ngrams(split_words(text), width)
        yield {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(width)
        }
        seen.update(ngrams)


@pytest.mark.parametrize(
    ("distinct_tokens", "width"), [(1, 4), (5, 7), (10**9, 1), (10**9, 12)]
)
def test_windows_match_cartesian_tree_nodes_meeting_min_width(distinct_tokens, width):
    sizes = [3, 300, 12, 11, 90]
    tokens = mix64(
        np.random.default_rng(2).integers(1, distinct_tokens + 1, sum(sizes), np.uint64)
    )
    ranks = tokens * (mix64(np.ones(1, np.uint64)) | 1) >> 32
    ends = np.cumsum(sizes)
    trees = map(cartesian_tree, [ranks] * 5, ends - sizes, ends - 1, [width] * 5)

    windows = build_compact_windows(
        tokens, np.arange(5).repeat(sizes), width, functions=1
    )
    chains = [
        list(c)
        for tree in trees
        for _, c in groupby(tree, lambda node: tokens[node[1]])
    ]
    expected = [(*chain[0][:2], *chain[-1][1:]) for chain in chains]
    assert list(zip(*windows[1:], strict=True)) == expected
    first, stop = windows.starts(width)
    assert sum(stop - first) == sum(max(size - width + 1, 0) for size in sizes)


def test_removes_all_exact_duplicates_despite_earlier_partial_copies(spark):
    rng = random.Random(4)
    book = random_words("book", 700)
    # The first documents cover the whole book, but each excerpt is below the minimum length.
    excerpts = [book[start : start + 35] for start in range(0, 700, 20)]
    excerpts += [
        book[pos : pos + rng.randint(45, 90)] for pos in rng.choices(range(600), k=60)
    ]
    texts = [
        " ".join(
            [
                *random_words(i, rng.randint(0, 80)),
                *excerpt,
                *random_words(-i - 1, rng.randint(0, 80)),
            ]
        )
        for i, excerpt in enumerate(excerpts)
    ]
    docs_df = make_documents_df(spark, make_documents(texts))
    rules = substrings.PassageRules(block_bytes=8_000)
    actual = collect_records(
        substrings.find_duplicate_passages(docs_df, rules).orderBy("doc_id")
    )
    bounds = zip(
        find_repeated_words(texts, 50), find_repeated_words(texts, 5), strict=True
    )
    assert sum(row["n_passages"] for row in actual) > 20
    for row, text, (required, allowed) in zip(actual, texts, bounds, strict=True):
        assert required <= get_covered_word_indices(text, row["passages"]) <= allowed
        assert len(row["text"]) == len(text) - row["removed_chars"]


def test_removes_near_duplicates_and_keeps_dissimilar_or_short_passages(spark):
    def replace_every_nth(words, n):
        return [f"edit{i}" if i % n == n // 2 else word for i, word in enumerate(words)]

    cases = {
        "one word in fifty changed": (
            lambda words: replace_every_nth(words[:150], 50),
            True,
        ),
        "one change in a short passage": (
            lambda words: replace_every_nth(words[:52], 52),
            True,
        ),
        "words added and lost": (
            lambda w: [*w[:60], "new", *w[60:120], *w[123:]],
            True,
        ),
        "just long enough": (lambda words: words[:50], True),
        "one word too short": (lambda words: words[:49], False),
        "one word in ten changed": (lambda words: replace_every_nth(words, 10), False),
    }
    rows, expected = [], []
    for i, (name, (make_copy, is_removed)) in enumerate(list(cases.items()) * 5):
        words, prefix, suffix = (
            random_words((name, i), 200),
            text_of(i, 40),
            text_of(~i, 40),
        )
        source = f"Früher {' '.join(words)}"
        text = f"{prefix}\n{' '.join(make_copy(words))} {suffix}"
        rows += [make_document(i, source), make_document(100 + i, text)]
        expected += [(i, source, [])]
        expected += [
            (100 + i, *((f"{prefix}\n {suffix}", [i]) if is_removed else (text, [])))
        ]
    result_df = substrings.find_duplicate_passages(
        make_documents_df(spark, rows)
    ).select("*", "passages.source_id")
    assert to_sorted_tuples(
        collect_records(result_df), "doc_id", "text", "source_id"
    ) == sorted(expected, key=repr)


def test_scores_similarity_across_long_edit_and_keeps_inserted_words(spark):
    short_edit = random_words("clause", 8)
    long_edit = random_words("aside", 30)
    first = random_words("inserted", 90)
    second = random_words("replaced", 100)
    third = random_words("too loose", 90)
    copies = [
        [*first[:45], *short_edit, *first[45:]],
        [*second[:46], *short_edit[::-1], *second[54:]],
        [*third[:45], *long_edit, *third[45:]],
    ]
    docs_df = make_documents_df(
        spark, make_documents(map(" ".join, [first, second, third, *copies]))
    )
    actual = collect_records(
        substrings.find_duplicate_passages(docs_df).orderBy("doc_id")
    )
    expected = [first, second, third, short_edit, short_edit[::-1], copies[2]]
    assert [row["text"].split() for row in actual] == expected


@pytest.mark.parametrize("seed", range(20))
def test_dense_ranges_cover_all_ranges_meeting_similarity_threshold(seed):
    rng = np.random.default_rng(seed)
    positions = np.flatnonzero(
        rng.random(400) < rng.choice([0.2, 0.8, 1.0], 10).repeat(40)
    )
    expected = set()
    for first, last in combinations(range(len(positions)), 2):
        n_matches = last - first + 1
        length = positions[last] - positions[first] + 1
        if length >= 46 and n_matches / (2 * length - n_matches) >= 0.75:
            expected.update(range(first, last + 1))
    ranges = substrings._find_dense_ranges(
        positions, positions + 7, substrings.DEFAULT_RULES
    )
    assert {match for start, stop in ranges for match in range(start, stop)} == expected


@pytest.mark.parametrize("crowd", [0, 150])
def test_removes_near_duplicates_despite_earlier_variants(spark, crowd):
    def make_variant(words, name, *positions):
        return [
            f"{name}-{i}" if i in positions else word for i, word in enumerate(words)
        ]

    def jaccard(a, b):
        a = set(get_ngrams(a, 5))
        b = set(get_ngrams(b, 5))
        return len(a & b) / len(a | b)

    documents, expected_sources = [], {}
    for group_id in range(30):
        words = random_words(("family", group_id), 50)
        # Low-similarity variants come first and collectively cover the true source's min-hashes.
        variants = [
            make_variant(words, f"loose{group_id}-{i}", *range(i % 12, 50, 12))
            for i in (range(crowd) if group_id == 0 and crowd else (0, 3, 6, 9))
        ]
        variants += [words, make_variant(words, f"near{group_id}", 25)]
        for index, variant in enumerate(variants):
            if any(jaccard(variant, earlier) >= 0.75 for earlier in variants[:index]):
                expected_sources[len(documents) + index] = [len(documents) + index - 1]
        documents += variants
    docs_df = make_documents_df(spark, make_documents(map(" ".join, documents)))
    actual = collect_records(
        substrings.find_duplicate_passages(docs_df).select("*", "passages.source_id")
    )
    assert len(expected_sources) == 30
    assert {
        row["doc_id"]: row["source_id"] for row in actual if row["passages"]
    } == expected_sources
    assert {row["doc_id"] for row in actual if not row["text"]} == set(expected_sources)


def test_low_similarity_variants_avoid_quadratic_shuffle(spark):
    words = random_words("form letter", 50)
    n_variants = 700
    # Each pair differs in two words: enough overlap to collide, but below the removal threshold.
    texts = [
        " ".join(
            f"own{variant_id}-{i}" if i in (15, 35) else word
            for i, word in enumerate(words)
        )
        for variant_id in range(n_variants)
    ]
    # Variant-specific words also occur earlier, so no variant can be pruned without comparison.
    earlier_texts = [" ".join([*words[:20], *text.split()[20:]]) for text in texts]
    with measured(spark) as metrics:
        actual = collect_records(
            substrings.find_duplicate_passages(
                make_documents_df(spark, make_documents(earlier_texts + texts))
            )
        )
    duplicate_ids = {row["doc_id"] for row in actual if row["passages"]}
    assert 0 not in duplicate_ids and len(duplicate_ids) > 0.95 * 2 * n_variants
    assert metrics["rows_shuffled"] < n_variants * n_variants


@pytest.mark.parametrize("seed", range(10))
def test_pruning_sources_by_bound_misses_no_duplicates(seed):
    rng = random.Random(seed)
    rules = substrings.DEFAULT_RULES
    base = random_words(("family", seed), 150)

    def make_variant():
        words = list(base)
        for _ in range(rng.randint(2, 9)):
            pos = rng.randrange(len(words))
            copy_start = rng.randrange(len(base))
            replacement = rng.choice(
                [
                    random_words(rng.random(), rng.choice([0, 1, 1, 14])),
                    base[copy_start:][:6],
                ]
            )
            words[pos : pos + rng.choice([0, 1, 1, 3])] = replacement
        return " ".join(words)

    sources = [
        {"source_id": i, "text": make_variant(), "hashes": [1]} for i in range(40)
    ]
    shard = SourceShard(pa.Table.from_pylist(sources), rules.shingle_words)
    windows = pa.array([{"min_hash": 1, "first": 0, "stop": 1}] * rules.hashes)
    segment = {"holder": len(sources), "passages": [], "windows": windows}
    for _ in range(10):
        words = Words(pa.array([make_variant()]))
        shingles, first_words = words.shingles(rules.shingle_words)
        spans = words.spans(first_words, first_words + rules.shingle_words - 1)
        expected = []
        for source in sources:
            source_shingles, _ = Words(pa.array([source["text"]])).shingles(
                rules.shingle_words
            )
            positions = np.flatnonzero(np.isin(shingles, source_shingles))
            source_positions = (shingles[positions, None] == source_shingles).argmax(
                axis=1
            )
            expected += substrings._find_similar_runs(
                shingles, source_shingles, positions, source_positions, rules
            )
        actual, expected = (
            {pos for run in runs for pos in range(spans[0][run[0]], spans[1][run[1]])}
            for runs in (
                substrings._find_additional_runs(
                    segment, shingles, spans, shard, rules
                ),
                expected,
            )
        )
        assert actual == expected


def test_small_candidate_groups_are_batch_hashed_but_match_only_own_source(monkeypatch):
    passages = [text_of(("lot", i), 60) for i in range(200)]
    # Each group has two candidates: a copy of its own source and one of the previous group's.
    candidate_groups = [
        {
            "source_id": i,
            "text": passage,
            "candidates": [
                {"doc_id": 1000 + i, "text_hash": 0, "start": 7, "text": passage},
                {
                    "doc_id": 2000 + i,
                    "text_hash": 0,
                    "start": 0,
                    "text": passages[i - 1],
                },
            ],
        }
        for i, passage in enumerate(passages)
    ]
    words_spy = Mock(wraps=Words)
    monkeypatch.setattr(substrings, "Words", words_spy)
    batches = pa.Table.from_pylist(candidate_groups).to_batches(150)
    actual = substrings._align_with_sources(substrings.DEFAULT_RULES, iter(batches))
    assert {tuple(row.values()) for batch in actual for row in batch.to_pylist()} == {
        (1000 + i, 0, 7, 7 + len(passage), i) for i, passage in enumerate(passages)
    }
    assert words_spy.call_count <= 20


def test_rejects_low_similarity_variant_without_building_shingle_sets():
    materialized_sizes = []

    class SpyArray(np.ndarray):
        def tolist(self):
            if self.dtype == np.uint64:
                materialized_sizes.append(len(self))
            return super().tolist()

    positions = np.arange(2000)
    source = mix64(positions.astype(np.uint64))
    # Changing one word in twenty changes five shingles in twenty.
    match_positions = np.flatnonzero(positions % 20 >= 5)
    candidate = np.where(positions % 20 >= 5, source, ~source)
    spies = candidate.view(SpyArray), source.view(SpyArray)
    assert (
        list(
            substrings._find_similar_runs(
                *spies, match_positions, match_positions, substrings.DEFAULT_RULES
            )
        )
        == []
    )
    assert materialized_sizes == []


def test_shingles_and_windows_are_independent_of_batching():
    def compute_shingles_and_windows(texts):
        words = Words(pa.array(texts))
        shingles, first_words = words.shingles(5)
        text_indices = words.text_of(first_words)
        min_hash, *positions = build_compact_windows(
            shingles, text_indices, width=46, functions=1
        )
        text_offsets = text_indices.searchsorted(text_indices[positions[0]])
        return shingles, min_hash, *(pos - text_offsets for pos in positions)

    texts = [text_of(i, 37 * i % 1500) for i in range(150)]
    batched = compute_shingles_and_windows(texts)
    per_text = [compute_shingles_and_windows([text]) for text in texts]
    assert len(batched[0]) > 100_000
    for actual, parts in zip(batched, zip(*per_text, strict=True), strict=True):
        assert actual.tolist() == np.concatenate(parts).tolist()


def test_keeps_one_copy_of_common_passage_and_preserves_edge_case_rows(spark):
    passage = text_of("everywhere", 64)
    passage_docs = [
        make_document(i, f"{text_of(i, 20)} {passage}") for i in [*range(400), None]
    ]
    dropped_docs = [
        make_document(500, passage.replace("a", "A")),
        make_document(9999, "la " * 60),
    ]
    docs_df = make_documents_df(
        spark, passage_docs + dropped_docs + make_edge_case_documents()
    )
    deduped_df = substrings.remove_duplicate_passages(
        docs_df, substrings.PassageRules(block_bytes=50_000)
    )

    trimmed_docs = [
        make_document(row["doc_id"], row["text"].removesuffix(passage))
        for row in passage_docs[1:]
    ]
    expected = [passage_docs[0], *trimmed_docs, *make_edge_case_documents()]
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(
        collect_records(deduped_df), *passage_docs[0]
    ) == to_sorted_tuples(expected, *passage_docs[0])
