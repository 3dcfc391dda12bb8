"""Test rank-order n-gram language identification against a reference implementation."""

import unicodedata
from collections import Counter

import pytest

from civicline.llm import language
from tests.llm.documents import (
    make_document,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    collect_records,
    to_sorted_tuples,
)

SAMPLES = {
    "de": "Der schnelle braune Fuchs springt über den faulen Hund, und die Straße ist schön.",
    "en": "The quick brown fox jumps over the lazy dog, and then the other thing happens.",
    "hi": "तेज़ भूरी लोमड़ी आलसी कुत्ते के ऊपर कूदती है",
    "ru": "Быстрая бурая лиса прыгает через ленивую собаку.",
}


def build_reference_profile(texts, size):
    counts = Counter()
    for text in texts:
        normalized = (
            c.lower()[0] if unicodedata.category(c)[0] in "LM" else " "
            for c in text or ""
        )
        for word in (f" {word} " for word in "".join(normalized).split()):
            counts.update(
                word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def compute_reference_prediction(row, profiles, size):
    if not any(map(str.isalpha, row["text"] or "")):
        return row | {"lang_pred": "und", "score": 0.0}
    doc_profile = build_reference_profile([row["text"]], size)
    distance, lang = min(
        (
            sum(
                abs(i - ngrams.index(g)) if g in ngrams else size
                for i, g in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, ngrams in profiles.items()
    )
    return row | {"lang_pred": lang, "score": 1 - distance / (size * len(doc_profile))}


@pytest.mark.parametrize("slice_chars", [1 << 20, 997])
def test_profiles_and_predictions_match_reference(spark, monkeypatch, slice_chars):
    monkeypatch.setattr(language, "_SLICE_CHARS", slice_chars)
    samples = SAMPLES | {"zz": SAMPLES["en"]}
    training_rows = [
        make_document(1, text, lang=lang) for lang, text in samples.items()
    ] * 2
    training_rows += [
        make_document(2, "no label", lang=None),
        make_document(3, "123", lang="xx"),
    ]
    profiles = language.learn_profiles(
        make_documents_df(spark, [*training_rows, make_document(4, None)]), size=60
    )
    expected_profiles = {
        lang: build_reference_profile([text], 60) for lang, text in samples.items()
    }
    assert {
        lang: list(map(language.spell, ngrams)) for lang, ngrams in profiles.items()
    } == expected_profiles

    rows = make_documents(
        ["the other dog", "über die Straße", "лиса", "कुत्ते", "\u0301"]
    )
    rows += make_edge_case_documents()
    actual = collect_records(
        language.identify_language(make_documents_df(spark, rows), profiles, size=60)
    )
    columns = ("doc_id", "lang_pred", "score")
    expected = [
        compute_reference_prediction(row, expected_profiles, 60) for row in rows
    ]
    assert to_sorted_tuples(actual, *columns) == to_sorted_tuples(expected, *columns)
    assert [row["lang_pred"] for row in expected[:5]] == ["en", "de", "ru", "hi", "und"]


def test_language_is_undetermined_without_profiles(spark):
    actual = collect_records(
        language.identify_language(
            make_documents_df(spark, make_documents(["some text"])), {}
        )
    )
    assert actual == [{"doc_id": 0, "lang_pred": "und", "score": 0.0}]
