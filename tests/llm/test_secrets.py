"""Test that trigram queries have no false negatives and the indexed scan matches a full scan."""

import random
import re

import pyarrow as pa

from civicline.llm import secrets
from civicline.llm.trigrams import MATCH_ALL, Query, build_index, build_trigram_query
from civicline.scratch import materialize
from tests.llm.documents import (
    make_document,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    collect_records,
    to_sorted_tuples,
)

# All of these credentials are fake test data.
FAKE_SECRETS = {
    "assign": 'Api_Key": "' + "made.up-value",
    "access": "AKIA" + "MADEUP0" * 2,
    "hex": "0123456789abcdef",
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZQ==\n-----END RSA PRIVATE KEY-----",
    "github_token": "ghp_" + "MadeUp" * 6,
    "slack_token": "xoxb-" + "made-up-token",
    "google_key": "AIza" + "MadeUp_" * 5,
    "stripe_key": "sk_live_" + "MadeUp" * 3,
    "web_token": "eyJ" + "MadeUpMadeUp.eyJMadeUpMadeUp.MadeUpMadeUp",
    "bearer_token": "Bearer " + "MadeUp" * 4,
    "url_password": "https://user:" + "madeup@",
}
NEAR_MISSES = (
    "token = short",
    "token=secret = ",
    "AKIA" + "X" * 13,
    "a" * 15,
    "toKen=",
    "é ",
)


def scan_everything(row):
    spans = [
        {"kind": rule.kind, "start": match.start(), "end": match.end()}
        for rule in secrets.RULES
        for match in re.finditer(rule.pattern, row["text"] or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    ]
    return row | {"spans": sorted(spans, key=lambda span: span["start"])}


def random_pattern(rng, depth):
    if depth == 0:
        return rng.choice(r"a ab Bc abc cab é [ab] [^a] [a-c] . \w \b ^".split())
    templates = ["{}{}"] * 5 + [
        "(?:{}|{})",
        "(?:{})?{}",
        "({}){{2}}{}",
        "(?i:{}){}",
        "(?!{}){}",
    ]
    templates += ["(?:{})+{}", "(?:{})*{}"] if depth == 1 else []
    return rng.choice(templates).format(
        random_pattern(rng, depth - 1), random_pattern(rng, depth - 1)
    )


def test_trigram_query_matches_regex_structure():
    or_query = Query(False, (Query(True, (b"foo",)), Query(True, (b"bar", b"ars"))))
    assert build_trigram_query(r"AKIA\d+(foo.|bars)") == Query(
        True, (b"aki", b"kia", or_query)
    )
    unindexed = [
        rule.kind
        for rule in secrets.RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ]
    assert unindexed == ["hex"]


def test_trigram_index_has_no_false_negatives():
    rng = random.Random(7)
    texts = ["".join(rng.choices("aabbcBé ", k=rng.randint(0, 25))) for _ in range(256)]
    index = build_index(pa.array(texts))
    n_selective_queries = 0
    for pattern in (random_pattern(rng, rng.randint(1, 3)) for _ in range(500)):
        candidates = set(index.candidates(build_trigram_query(pattern)).tolist())
        matches = {
            n for n, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
        }
        assert matches <= candidates, pattern
        n_selective_queries += bool(matches) and len(candidates) < len(texts)
    assert n_selective_queries > 50


def test_indexed_scan_matches_full_scan_with_and_without_materialization(spark):
    rng = random.Random(9)
    parts = [*FAKE_SECRETS.values(), *NEAR_MISSES, " ", " ", "\n", "\U0001f600"]
    mixed_texts = ["".join(rng.choices(parts, k=rng.randint(1, 8))) for _ in range(700)]
    rows = (
        make_documents([*FAKE_SECRETS.values(), *NEAR_MISSES, *mixed_texts])
        + make_edge_case_documents()
    )
    scanned_rows = list(map(scan_everything, rows))
    single_case_rows = scanned_rows[: len(FAKE_SECRETS) + len(NEAR_MISSES)]
    kinds = [[span["kind"] for span in row["spans"]] for row in single_case_rows]
    assert kinds == [[kind] for kind in FAKE_SECRETS] + [[]] * len(NEAR_MISSES)

    docs = make_documents_df(spark, rows)
    expected = to_sorted_tuples(scanned_rows, "doc_id", "spans")
    assert (
        to_sorted_tuples(collect_records(secrets.scan(docs)), "doc_id", "spans")
        == expected
    )
    materialized_index = materialize(secrets.index(docs))
    assert (
        to_sorted_tuples(
            collect_records(secrets.search(materialized_index)), "doc_id", "spans"
        )
        == expected
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_rows(spark):
    text = f"é token={FAKE_SECRETS['hex']}XY, then {FAKE_SECRETS['access']}."
    docs = make_documents_df(
        spark, [make_document(1, text), *make_edge_case_documents()]
    )
    expected = [
        make_document(1, "é [SECRET], then [SECRET]."),
        *make_edge_case_documents(),
    ]
    redacted_df = secrets.redact(docs)
    assert redacted_df.dtypes == docs.dtypes
    assert to_sorted_tuples(
        collect_records(redacted_df), *expected[0]
    ) == to_sorted_tuples(expected, *expected[0])
