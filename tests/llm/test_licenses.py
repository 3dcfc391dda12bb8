"""Tests for license detection: notice matching, TF-IDF cosine similarity and inheritance."""

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from civicline.llm import licenses
from civicline.llm.license_templates import TEMPLATES
from tests.llm.documents import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    collect_records,
    text_of,
    to_sorted_tuples,
)

# The notices and copyright holders are fictional test data.
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
GPL = "This work is licensed under the GNU General Public License, version 3."


def get_license_text(spdx):
    return max((text for name, text in TEMPLATES if name == spdx), key=len)


def make_license_header(spdx):
    lines = [
        "Copyright 2020 Example Ltd.",
        "All rights reserved.",
        *textwrap.wrap(get_license_text(spdx)),
    ]
    return "\n".join(f"# {line}" for line in lines)


def scan_licenses(spark, rows, **options):
    files_df = make_documents_df(spark, rows).withColumnRenamed("source", "path")
    return collect_records(licenses.detect_licenses(files_df, **options))


def test_detects_notices_anywhere_in_text(spark):
    notices = {
        MIT: "MIT",
        APACHE: "Apache-2.0",
        GPL: "GPL-3.0",
        "Distributed under the GNU General Public Licence version 2": "GPL-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "// SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "All rights reserved.": "LicenseRef-Proprietary",
        "Copyright (c) 2019 Example Widgets and Gadgets Ltd. All rights reserved.": (
            "LicenseRef-Proprietary"
        ),
        **{
            make_license_header(spdx): spdx
            for spdx in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "LGPL-2.1")
        },
        "She lost her driving license under the sofa last week.": None,
        "You need permission to park here.": None,
        "Licensed under the Example License.": None,
    }
    rows = [
        make_document(
            doc_id,
            f"{text_of(doc_id, 300)}\n{notice}\n{text_of(-doc_id, 9)}",
            source="f.txt",
        )
        for doc_id, notice in enumerate(notices)
    ]
    actual = {row["doc_id"]: row["license"] for row in scan_licenses(spark, rows)}
    assert (
        dict(zip(notices, map(actual.get, range(len(notices))), strict=True)) == notices
    )


@pytest.mark.parametrize(
    "templates", [TEMPLATES, [("Tea", "Buy the author a cup of tea")]]
)
def test_detects_every_template_embedded_in_regular_file(spark, templates):
    rows = [
        make_document(
            doc_id,
            f"{text_of(doc_id, 30)}\n{text}\n{text_of(~doc_id, 30)}",
            source="f.txt",
        )
        for doc_id, (_, text) in enumerate(templates)
    ]
    actual = {
        row["doc_id"]: row["license"]
        for row in scan_licenses(spark, rows, templates=templates)
    }
    assert actual == {doc_id: name for doc_id, (name, _) in enumerate(templates)}


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        ("A", "red licence for red apples"),
        ("A", "apples"),
        ("B", "green licence"),
    ]
    notice = "a red licence for apples and apples"

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter([*words, *map(" ".join, pairwise(words))])

    def vectorize(text):
        weights = {}
        for term, count in count_terms(text).items():
            licenses_with_term = {
                name for name, template in templates if term in count_terms(template)
            }
            weights[term] = (1 + math.log(count)) * (
                1 + math.log(3 / (1 + len(licenses_with_term)))
            )
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        w * vectorize(templates[0][1]).get(term, 0)
        for term, w in vectorize(notice).items()
    )
    [actual] = scan_licenses(
        spark, [make_document(1, notice)], templates=templates, min_similarity=0.1
    )
    assert (actual["license"], actual["similarity"]) == ("A", pytest.approx(cosine))


def test_files_inherit_from_nearest_ancestor_license_file(spark):
    cases_by_path = {
        "repo/LICENSE": (get_license_text("MIT"), "MIT", "own", "repo/LICENSE"),
        "repo/a.py": ("x = 1", "MIT", "inherited", "repo/LICENSE"),
        "/repo//deep/er/b.py": (None, "MIT", "inherited", "repo/LICENSE"),
        "repo/deep/own.py": (GPL, "GPL-3.0", "own", "repo/deep/own.py"),
        "repo/lib/COPYING.txt": (APACHE, "Apache-2.0", "own", "repo/lib/COPYING.txt"),
        "repo/lib/x/c.py": ("", "Apache-2.0", "inherited", "repo/lib/COPYING.txt"),
        "repo/library/d.py": ("", "MIT", "inherited", "repo/LICENSE"),
        "repo/odd/LICENCE": ("Ask first.", "NOASSERTION", "own", "repo/odd/LICENCE"),
        "repo/odd/e.py": ("", "NOASSERTION", "inherited", "repo/odd/LICENCE"),
        "tie/LICENSE-A": (MIT, "MIT", "own", "tie/LICENSE-A"),
        "tie/LICENSE-B": (MIT, "MIT", "own", "tie/LICENSE-B"),
        "tie/f.py": ("", "MIT", "inherited", "tie/LICENSE-B"),
        "other/license.py": ("", None, "none", None),
        "": ("", None, "none", None),
    }
    files = [
        make_document(None, text, source=path)
        for path, (text, *_) in cases_by_path.items()
    ] * 2
    expected = [(path, *outcome) for path, (_, *outcome) in cases_by_path.items()] * 2
    expected += [
        (row["source"], None, "none", None) for row in make_edge_case_documents()
    ]
    actual = scan_licenses(spark, files + make_edge_case_documents())
    columns = ("path", "license", "origin", "license_path")
    assert to_sorted_tuples(actual, *columns) == sorted(expected, key=repr)


def test_single_word_in_prose_is_not_detected_as_notice(spark):
    texts = [
        "Kaffee mit oder ohne Milch. Mit. Danke sehr.",
        "A small parser. GNU GPL v3. Enjoy it.",
    ]
    files_df = spark.createDataFrame(
        [(n, f"{n}.txt", text) for n, text in enumerate(texts)],
        "doc_id long, path string, text string",
    )
    assert [
        row.license
        for row in licenses.detect_licenses(files_df).orderBy("doc_id").collect()
    ] == [
        None,
        "GPL-3.0",
    ]
