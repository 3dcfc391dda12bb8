"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from civicline.llm import crowds, jaccard
from tests.llm.documents import (
    make_document,
    make_documents_df,
    groups_of,
    min_doc_id,
    make_documents,
    make_edge_case_documents,
    random_words,
    collect_records,
    get_ngrams,
    text_of,
    to_sorted_tuples,
    split_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size")


def collect_all_pairs(rows, config):
    words = [split_words(row["text"]) for row in rows]
    shingle_sets = [
        set(get_ngrams(w, config.shingle_words) or ([tuple(w)] if w else []))
        for w in words
    ]

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= config.percent * (
            len(left) + len(right) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    components = groups_of(len(rows), edges)
    results = [
        (
            row["doc_id"],
            len(shingles),
            min_doc_id(rows[member] for member in component),
            len(component),
        )
        for row, shingles, component in zip(rows, shingle_sets, components, strict=True)
    ]
    return sorted(results, key=repr)


def make_near_duplicates(count):
    """Generate texts through successive random edits, so many pairs fall near any threshold."""
    rng = random.Random(count)
    variants = [
        random_words(seed, rng.randint(6, 90)) + random_words("footer", 8)
        for seed in range(12)
    ]
    while len(variants) < count:
        words = list(rng.choice(variants))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 3)] = random_words(
                rng.randint(0, 9), rng.randint(0, 3)
            )
        variants.append(words)
    return [" ".join(words) for words in rng.sample(variants, count)]


@pytest.mark.parametrize(
    "join",
    [
        jaccard.JaccardJoinConfig(block_bytes=20_000),
        jaccard.JaccardJoinConfig(2, 90, max_probes=1),
    ],
)
def test_components_match_brute_force(spark, join):
    at_threshold = [
        " ".join(random_words("edge", count + 4)) for count in (75, 100, 134)
    ]
    short_texts = ["Just three words", "JUST three\twords", "just three", "É", "é"]
    rows = (
        make_documents(make_near_duplicates(400) + at_threshold + short_texts)
        + make_edge_case_documents()
    )
    actual = collect_records(jaccard.components(make_documents_df(spark, rows), join))
    assert to_sorted_tuples(actual, *COLUMNS) == collect_all_pairs(rows, join)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_near_duplicates(300)
    doc_ids_by_shingles = {}
    for doc_id, text in enumerate(texts):
        doc_ids_by_shingles.setdefault(
            frozenset(get_ngrams(split_words(text), 5)), []
        ).append(doc_id)
    expected = [
        (
            left_ids[0],
            right_ids[0],
            len(left & right) / len(left | right),
            len(left_ids),
            len(right_ids),
        )
        for (left, left_ids), (right, right_ids) in combinations(
            doc_ids_by_shingles.items(), 2
        )
        if 4 * len(left & right) >= 3 * len(left | right)
    ]
    actual = jaccard.find_similar_pairs(
        make_documents_df(spark, make_documents(texts))
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.fixture
def counts(monkeypatch):
    """Record the number of distinct candidate pairs passed to each verification call."""
    counts, original_verify = [], jaccard._verified

    def verify_spy(candidates, *args):
        counts.append(candidates.distinct().count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    return counts


def test_dense_cluster_is_connected_without_enumerating_all_pairs(
    spark, counts, monkeypatch
):
    monkeypatch.setattr(crowds, "TILE_TOKENS", 30_000)
    monkeypatch.setattr(crowds, "_TOKENS_PER_PRODUCT", 64)
    rng, variants = random.Random(1), []
    for doc_id in range(500):
        edit_positions = rng.sample(range(170), rng.choice([2, 3, 3, 4, 4, 4]))
        words = (
            f"{doc_id}" if n in edit_positions else word
            for n, word in enumerate(random_words("one", 170))
        )
        variants.append(" ".join(words))
    actual = collect_records(
        jaccard.components(make_documents_df(spark, make_documents(variants)))
    )
    assert to_sorted_tuples(actual, *COLUMNS) == collect_all_pairs(
        make_documents(variants), jaccard.DEFAULT_JOIN_CONFIG
    )
    assert 1 < len({row["component_id"] for row in actual}) < 400
    assert sum(counts) < 10 * len(variants)


def test_candidate_count_is_linear_for_large_groups(spark, counts):
    near_duplicates = [f"{text_of('near', 100)} {text_of(n, 4)}" for n in range(600)]
    below_threshold = [
        f"{text_of('not quite', 100)} {text_of(-n, 17)}" for n in range(1, 601)
    ]
    docs = make_documents_df(
        spark,
        make_documents(near_duplicates + below_threshold + [text_of("copy", 50)] * 600),
    )
    sizes = {
        r["component_id"]: r["component_size"]
        for r in collect_records(jaccard.components(docs))
    }
    assert sizes == {0: 600, **dict.fromkeys(range(600, 1200), 1), 1200: 600}
    assert sum(counts) < 3 * 1200


def test_prefixes_extend_only_over_low_frequency_shingles():
    uniform = [5] * 200
    skewed = [5] * 21 + [10_000] * 179
    singleton = [5]
    counts = np.array(uniform + skewed + singleton)
    bounds = np.array([0, 200, 400, 401])
    assert jaccard.choose_required_matches(
        counts, bounds, np.array([20, 20, 1]), 8
    ).tolist() == [8, 2, 1]


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark):
    text = text_of("kept", 60)
    expected = [
        make_document(3, f"{text} more", source="b"),
        make_document(7, None),
        make_document(8, None),
    ]
    docs = make_documents_df(
        spark,
        [
            *expected,
            *expected,
            make_document(5, text),
            make_document(None, text.replace("a", "A")),
        ],
    )
    deduplicated_df = jaccard.deduplicate_by_component(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_sorted_tuples(
        collect_records(deduplicated_df), *expected[0]
    ) == to_sorted_tuples(expected, *expected[0])
