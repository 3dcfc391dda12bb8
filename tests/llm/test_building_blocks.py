"""Tests for interval coverage, shingle hashing, corpus-wide totals and connected components."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from civicline.llm.arrays import (
    find_covered_intervals,
    slice_batches,
    sort_hashes,
    count_values,
)
from civicline.llm.blocks import HashBlocks
from civicline.llm.corpus import select_text
from civicline.llm.shingles import Words
from civicline.llm.stars import find_connected_components
from civicline.scratch import workspace
from tests.llm.documents import (
    make_documents_df,
    groups_of,
    make_documents,
    get_ngrams,
    split_words,
)

relaxed_settings = settings(deadline=None, database=None)
fragments = st.lists(st.sampled_from(["a", "A", "é", "\0", " ", "\n", "abcdefgh"]))


@relaxed_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 8))), st.integers(1, 4))
def test_finds_maximal_intervals_with_minimum_coverage(intervals, min_depth):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    depths = Counter(
        pos for start, length in intervals for pos in range(start, start + length)
    )
    begins, stops = find_covered_intervals(starts, starts + lengths, min_depth)
    actual = [
        pos
        for begin, stop in zip(begins, stops, strict=True)
        for pos in range(begin, stop)
    ]
    assert actual == sorted(pos for pos, count in depths.items() if count >= min_depth)
    assert all(begins[1:] > stops[:-1])


@relaxed_settings
@given(st.lists(fragments, min_size=1))
def test_shingle_hashes_match_iff_words_match(fragment_lists):
    texts = ["".join(parts) for parts in fragment_lists]
    words = Words(pa.array(texts))
    hashes, starts = words.shingles(2)
    expected = [ngram for text in texts for ngram in get_ngrams(split_words(text), 2)]
    pairs = set(zip(hashes.tolist(), expected, strict=True))
    assert len(pairs) == len(set(hashes.tolist())) == len(set(expected))
    spans = zip(words.text_of(starts), *words.spans(starts, starts + 1), strict=True)
    assert [
        tuple(split_words(texts[i][start:end])) for i, start, end in spans
    ] == expected


@relaxed_settings
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1 << 40, 1 << 63]), st.integers(0, 9)).map(sum)
    ),
    st.sampled_from([np.uint64, np.int64]),
)
def test_sort_hashes_is_stable_when_only_low_bits_differ(values, dtype):
    hashes = np.array(values, np.uint64).view(dtype)
    sorted_hashes, order = sort_hashes(hashes)
    assert order.tolist() == hashes.argsort(kind="stable").tolist()
    assert sorted_hashes.tolist() == sorted(hashes.tolist())


def test_slice_batches_respects_limits_without_splitting_texts():
    batch = pa.record_batch({"text": ["aaaa", "b" * 20, "cc", "dd", "", "", "eeeeeee"]})
    assert [len(rows) for rows in slice_batches([batch], max_bytes=8, max_rows=3)] == [
        1,
        1,
        3,
        2,
    ]


def test_every_block_receives_corpus_wide_totals(spark):
    texts = [f"common word{i % 7} own{i}" for i in range(60)] + [""] * 20

    def count_words(block):
        hashes, counts = count_values(
            Words(block["text"].combine_chunks()).shingles(1)[0]
        )
        return (
            hashes,
            counts[:, None],
            lambda totals: pa.table({"n": totals[:, 0].repeat(counts)}),
        )

    blocks = HashBlocks(
        select_text(make_documents_df(spark, make_documents(texts))), block_bytes=200
    )
    totals = (
        blocks.with_totals(count_words, np.add, "n long").toArrow()["n"].to_pylist()
    )
    counts = Counter(word for text in texts for word in text.split())
    assert blocks.count > 20
    assert sorted(totals) == sorted(counts[word] for word in counts.elements())


def test_finds_connected_components_of_chains_stars_and_cycles(spark):
    nodes = random.Random(1).sample(range(70), 70)
    edges = [
        *zip(nodes[:30], nodes[1:31], strict=True),
        *((nodes[31], node) for node in nodes[32:60]),
        *zip(nodes[60:66], [*nodes[61:66], nodes[60]], strict=True),
        (nodes[67], nodes[67]),
    ]
    with workspace(spark) as store:
        roots = dict(
            find_connected_components(spark.createDataFrame(edges), store).collect()
        )
    components = enumerate(groups_of(70, edges))
    assert roots == {
        node: min(members) for node, members in components if node != min(members)
    }
