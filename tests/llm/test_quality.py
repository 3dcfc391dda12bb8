"""Test quality rules against a reference implementation and at each threshold."""

import random
import re
from collections import Counter

from civicline.llm import quality
from tests.llm.documents import (
    make_document,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    collect_records,
    get_ngrams,
    text_of,
    to_sorted_tuples,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_figures(row):
    text = row["text"] or ""
    words = split_words(row["text"], lower=False)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = get_ngrams(words, 5)
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_metrics_match_reference(spark):
    rng = random.Random(3)
    parts = ["a ", "a ", "A ", "b ", "\n", "\n", "#<\t", "\r\n"]
    rows = make_documents(
        "".join(rng.choices(parts, k=rng.randint(0, 200))) for _ in range(60)
    )
    rows += make_edge_case_documents()
    actual = collect_records(quality.evaluate_quality(make_documents_df(spark, rows)))
    columns = ("doc_id", *METRIC_COLUMNS)
    assert to_sorted_tuples(actual, *columns) == to_sorted_tuples(
        map(plain_figures, rows), *columns
    )
    assert not any(row["kept"] and row["base_failed"] for row in actual)


def test_strips_boilerplate_above_both_host_thresholds_and_drops_failing_documents(
    spark,
):
    def make_page(doc_id, host, footer, n_words=30):
        return make_document(
            doc_id, f"{text_of(doc_id, n_words)}\n\n---\n{footer}", source=host
        )

    footer = "Sign up for our newsletter, and get all the news first!"
    repeated_phrase = "a b c d e"
    with_boilerplate = [
        *(make_page(doc_id, "news", footer) for doc_id in (1, 2)),
        make_page(3, "news", f"  {footer.upper().replace(',', '')}\r"),
        *(make_page(doc_id, None, "No host") for doc_id in range(10, 14)),
    ]
    unchanged = [
        *(make_page(doc_id, "three pages", footer) for doc_id in (20, 21, 22)),
        *(
            make_page(0, "copies", footer) | {"doc_id": doc_id}
            for doc_id in range(30, 40)
        ),
        *(
            make_page(n, "one in a hundred", footer if n < 104 else f"Page {n}")
            for n in range(100, 500)
        ),
        make_document(50, text_of("ten words", 10)),
        make_document(
            51, f"{repeated_phrase} {text_of('a fifth repeats', 40)} {repeated_phrase}"
        ),
    ]
    rejected = [
        make_page(4, "news", footer, n_words=3),
        make_document(60, text_of("nine words", 9)),
        make_document(
            61, f"{repeated_phrase} {text_of('more repeats', 39)} {repeated_phrase}"
        ),
    ]
    docs = make_documents_df(spark, with_boilerplate + unchanged + rejected)
    filtered_df = quality.filter_by_quality(docs)

    without_footer = [
        make_document(r["doc_id"], r["text"].rpartition("\n")[0])
        for r in with_boilerplate
    ]
    columns = ("doc_id", "text", "n_chars")
    assert filtered_df.dtypes == docs.dtypes
    assert to_sorted_tuples(collect_records(filtered_df), *columns) == to_sorted_tuples(
        without_footer + unchanged, *columns
    )
