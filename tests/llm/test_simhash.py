"""Test SimHash fingerprints against a pure-Python reference and clusters against brute force."""

import random
from itertools import permutations

import pytest
import xxhash

from civicline.llm import simhash
from tests.llm.documents import (
    make_documents_df,
    groups_of,
    min_doc_id,
    make_documents,
    make_edge_case_documents,
    random_words,
    collect_records,
    text_of,
    to_sorted_tuples,
    split_words,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def plain_fingerprint(row):
    terms = set(split_words((row["text"] or "").lower()))
    features = [
        (xxhash.xxh64_intdigest(term.encode(), 42), min(len(term), 12))
        for term in terms
    ]
    bit_scores = [
        sum(w if bits >> bit & 1 else -w for bits, w in features) for bit in range(64)
    ]
    fingerprint = sum(1 << bit for bit, score in enumerate(bit_scores) if score > 0)
    return row | {"fingerprint": to_signed_int64(fingerprint), "n_terms": len(terms)}


def test_fingerprints_match_reference_implementation(spark):
    rows = make_documents(["ab cd", "AB\ncd cd"]) + make_edge_case_documents()
    actual = collect_records(
        simhash.compute_fingerprints(make_documents_df(spark, rows), "source")
    )
    columns = ("doc_id", "source", "fingerprint", "n_terms")
    assert to_sorted_tuples(actual, *columns) == to_sorted_tuples(
        map(plain_fingerprint, rows), *columns
    )


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (5, 7)])
def test_block_tables_find_all_pairs_within_radius_despite_bucket_skew(
    spark, radius, blocks
):
    rng = random.Random(radius)
    values = [rng.getrandbits(64) for _ in range(25)] + [0]
    for _ in range(250):
        flipped_bits = rng.sample(range(64), rng.randint(0, radius + 1))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values += [values[0] ^ rng.getrandbits(11) << 53 for _ in range(150)]
    rows = [
        {
            "doc_id": None if i % 17 == 0 else i,
            "fingerprint": to_signed_int64(bits),
            "n_terms": 1,
        }
        for i, bits in enumerate(values)
    ]
    rows += [{"doc_id": doc_id, "fingerprint": 0, "n_terms": 0} for doc_id in (-1, -2)]
    pairs = permutations(range(len(values)), 2)
    edges = [(a, b) for a, b in pairs if (values[a] ^ values[b]).bit_count() <= radius]

    fingerprints_df = spark.createDataFrame(
        rows, "doc_id long, fingerprint long, n_terms long"
    )
    actual = collect_records(
        simhash.cluster_fingerprints(fingerprints_df, radius, blocks, tile_size=16)
    )
    for i, component in enumerate(groups_of(len(rows), edges)):
        rows[i]["class_id"] = min_doc_id(rows[member] for member in component)
        rows[i]["n_links"] = sum(a == i for a, _ in edges)
    columns = ("doc_id", "fingerprint", "class_id", "n_links")
    assert to_sorted_tuples(actual, *columns) == to_sorted_tuples(rows, *columns)


def test_clusters_near_duplicates_and_separates_unrelated_texts(spark):
    words = random_words("original", 2000)
    texts = [
        " ".join(words),
        " ".join([*words[:-1], "changed"]),
        text_of(2, 2000),
        None,
        "",
    ]
    actual = collect_records(
        simhash.find_near_duplicates(make_documents_df(spark, make_documents(texts)))
    )
    assert to_sorted_tuples(actual, "doc_id", "class_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
