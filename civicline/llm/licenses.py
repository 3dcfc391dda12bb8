"""License detection by TF-IDF cosine similarity, with inheritance through the directory tree.

A candidate notice is an entire license file or, anywhere in any file, a sentence containing a
license keyword or a window of lines starting there. Notices are deduplicated and scored with a
sparse join of their unigrams and bigrams against the templates. Inheritance is resolved by joining
each distinct directory's ancestors to the directories that contain a license file, so file rows
are joined without their text.

Lines and sentences without a keyword are also scored if they could match a template, and a line
containing only template words starts a multi-line candidate. Single-word sentences in ordinary
prose are skipped, since a word in another language may be spelled like a license name.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicline.functions.sql import exprs, literal, create_small_dataframe
from civicline.llm.corpus import join_on_row_key, with_non_inlined_columns, select_text
from civicline.llm.license_templates import TEMPLATES
from civicline.scratch import Materializer, materialize_large, workspace

MIN_SIMILARITY = 0.6
UNKNOWN = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser))?$"
)
_WORD_PATTERN = r"\p{L}+|\d+(\.\d+)?"
# License headers usually start with these keywords, sometimes several lines before the text that
# identifies the license.
_NOTICE_KEYWORDS = (
    *(
        "licen",
        "copyright",
        "rights reserved",
        "permission",
        "redistribut",
        "free software",
    ),
    *(
        "public domain",
        "released under",
        "terms of",
        "creative commons",
        "cc by",
        "cc-by",
        "cc0",
    ),
)
# Headers have no end delimiter, so try each of these window sizes (in lines).
_NOTICE_LINES = (1, 2, 4, 8, 16, 32)


def detect_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the ID, path and `license` for each row of `files` (`doc_id`, `path`, `text`).

    `origin` is `own` if the file contains a notice, `inherited` if the license comes from a license
    file in the same directory or the nearest ancestor, and otherwise `none` with a null license.
    `license_path` and `similarity` give the notice's location and its similarity to the matched
    template. `templates` contains (license, text) pairs. If a file or directory has multiple
    notices, the one with the largest weighted overlap with its template is selected, with ties
    broken by license name and path, descending. An unrecognized license file yields NOASSERTION,
    which overrides licenses from ancestor directories.

    Null text is treated as empty. Files without a path neither inherit nor propagate a license, and
    redundant slashes in paths are ignored. Null IDs and duplicate rows are preserved, other columns
    are ignored, and empty input returns no rows.
    """
    path_parts = "array_remove(split(path, '/'), '')"
    df = select_text(files, "CAST(path AS STRING) AS path").selectExpr(
        "*",
        "xxhash64(path, text) AS text_hash",
        f"slice({path_parts}, 1, greatest(size({path_parts}) - 1, 0)) AS folder",
        f"coalesce(try_element_at({path_parts}, -1) RLIKE {literal(_LICENSE_FILE_PATTERN)}, false) AS declares",
    )
    with workspace(files.sparkSession) as materialize:
        vectors = materialize(_build_template_vectors(files.sparkSession, templates))
        notices = materialize(
            _extract_candidate_notices(df, vectors.collect(), min_similarity)
        )
        distinct_notices = notices.select("notice_hash", "notice").dropDuplicates(
            ["notice_hash"]
        )
        matches = materialize(
            _find_nearest_templates(
                distinct_notices, vectors, _unseen_term_idf(templates)
            )
        )
        best_matches = (
            notices.join(
                matches.filter(f"found.similarity >= {min_similarity}"), "notice_hash"
            )
            .groupBy("doc_id", "text_hash")
            .agg(
                *exprs(
                    "max(struct(found.shared, found.license, found.similarity)) AS found"
                )
            )
        )
        unknown_match = (
            f"struct(0D AS shared, '{UNKNOWN}' AS license, double(NULL) AS similarity)"
        )
        file_licenses = materialize(
            join_on_row_key(df.drop("text"), best_matches)
            .withColumn(
                "found", F.expr(f"coalesce(found, IF(declares, {unknown_match}, NULL))")
            )
            .selectExpr("*", "IF(found IS NULL, NULL, struct(found.*, path)) AS own")
        )
        return materialize_large(
            file_licenses.join(
                materialize(_resolve_inherited_licenses(file_licenses, materialize)),
                "folder",
                "left",
            )
            .selectExpr("*", "coalesce(own, inherited) AS applies")
            .selectExpr(
                *("doc_id", "path", "applies.license"),
                "CASE WHEN own IS NOT NULL THEN 'own' WHEN inherited IS NOT NULL THEN 'inherited'"
                " ELSE 'none' END AS origin",
                *("applies.path AS license_path", "applies.similarity"),
            )
        )


def _select_prefilter_words(terms: Sequence[Row], min_overlap: float) -> set[str]:
    """Select the words used to prefilter candidate notices.

    A notice must contain at least one to cover `min_overlap` of a template's squared weight. Long,
    high-weight words are selected first because they are rare in ordinary text.
    """
    weights_by_template = defaultdict(dict)
    for term in terms:
        for posting in term.holders:
            weights_by_template[posting.number][tuple(term.term.split(" "))] = (
                posting.weight / posting.norm
            ) ** 2
    prefilter_words = set()
    for remaining in weights_by_template.values():
        while remaining and sum(remaining.values()) >= min_overlap:
            word_scores = Counter()
            for words, weight in remaining.items():
                word_scores.update({word: weight * len(word) ** 2 for word in words})
            _, best_word = max(
                (round(score, 9), word) for word, score in word_scores.items()
            )
            prefilter_words.add(best_word)
            remaining = {
                words: weight
                for words, weight in remaining.items()
                if best_word not in words
            }
    return prefilter_words


def _extract_candidate_notices(
    df: DataFrame, terms: Sequence[Row], min_similarity: float
) -> DataFrame:
    """Extract notices that could reach `min_similarity`, given the templates' `terms`."""
    # In both vectors, shared terms account for at least cosine^2 of the total squared weight.
    min_overlap = max(min_similarity - 1e-6, 0) ** 2
    prefilter_words = _select_prefilter_words(terms, min_overlap)
    vocabulary = {term.term for term in terms}

    def word_in(words: set[str]) -> str:
        return (
            f"word IN ({', '.join(map(literal, sorted(words)))})" if words else "false"
        )

    def has_keyword(text: str) -> str:
        return f"({' OR '.join(f'contains({text}, {literal(keyword)})' for keyword in _NOTICE_KEYWORDS)})"

    def has_prefilter_word(text: str) -> str:
        return f"exists({_tokenize(text)}, word -> {word_in(prefilter_words)})"

    lowercased_df = with_non_inlined_columns(df, lowered="lower(text)")
    line_windows = ", ".join(
        f"array_join(slice(lines, i + 1, {n}), ' ')" for n in _NOTICE_LINES
    )
    sentences = rf"filter(split(line, '(?<=\\.)\\s+'), sentence -> {has_prefilter_word('sentence')})"
    header_candidates = f"concat({sentences}, array({line_windows}))"
    multiword_sentences = (
        f"filter({sentences}, sentence -> size({_tokenize('sentence')}) > 1)"
    )
    line_candidates = (
        f"CASE WHEN {has_keyword('line')} THEN {header_candidates} WHEN NOT {has_prefilter_word('line')} THEN array()"
        f" WHEN forall({_tokenize('line')}, word -> {word_in(vocabulary)}) THEN {header_candidates}"
        f" ELSE array_append({multiword_sentences}, line) END"
    )
    candidates_by_line = f"transform(lines, (line, i) -> {line_candidates})"
    notices = f"array_union(flatten({candidates_by_line}), IF(declares, array(lowered), array()))"
    candidates_df = with_non_inlined_columns(
        lowercased_df, lines="split(lowered, '\\n')"
    ).selectExpr("doc_id", "text_hash", f"explode({notices}) AS notice")
    # In units of the squared maximum IDF, each occurrence of a template term contributes less than
    # 1.5, and each distinct out-of-vocabulary (OOV) term contributes at least 1.
    max_shared_weight = f"1.5D * size(filter(terms, word -> {word_in(vocabulary)}))"
    min_oov_weight = f"size(array_distinct(transform(filter(terms, word -> NOT {word_in(vocabulary)}),"
    min_oov_weight += " word -> hash(word))))"
    return (
        _with_terms(candidates_df)
        .filter(
            f"{1 - min_overlap}D * {max_shared_weight} >= {min_overlap}D * {min_oov_weight}"
        )
        .selectExpr(
            "doc_id", "text_hash", "notice", "unhex(md5(notice)) AS notice_hash"
        )
    )


def _tokenize(lowercase_expr: str) -> str:
    return f"regexp_extract_all(replace({lowercase_expr}, 'licenc', 'licens'), {literal(_WORD_PATTERN)}, 0)"


def _with_terms(df: DataFrame) -> DataFrame:
    df = with_non_inlined_columns(df, words=_tokenize("lower(notice)"))
    bigrams = "array_compact(transform(words, (word, i) -> concat(word, ' ', get(words, i + 1))))"
    return with_non_inlined_columns(df, terms=f"concat(words, {bigrams})")


def _compute_term_frequencies(df: DataFrame, *key_columns: str) -> DataFrame:
    """Compute the sublinear frequency `tf` of each word, version number and bigram in `notice`."""
    terms = _with_terms(df).selectExpr(*key_columns, "explode(terms) AS term")
    return terms.groupBy(*key_columns, "term").agg(*exprs("1 + ln(count(*)) AS tf"))


def _unseen_term_idf(templates: Sequence[tuple[str, str]]) -> str:
    """Return a SQL expression for the IDF of a term that appears in no license."""
    return f"(1 + ln({1 + len({name for name, _ in templates})}))"


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of each `term`, its `idf` and its per-template weights (`holders`).

    IDF is computed over the licenses, so scores are independent of the other files being scanned.
    """
    templates_df = create_small_dataframe(
        spark,
        (
            {"number": template_id, "license": name, "notice": text}
            for template_id, (name, text) in enumerate(templates)
        ),
        StructType.fromDDL("number int, license string, notice string"),
    )
    return (
        _compute_term_frequencies(templates_df, "number", "license")
        .selectExpr(
            "*", "size(collect_set(license) OVER (PARTITION BY term)) AS licenses"
        )
        .selectExpr("*", f"{_unseen_term_idf(templates)} - ln(1 + licenses) AS idf")
        .selectExpr(
            "*", "sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY number)) AS norm"
        )
        .groupBy("term", "idf")
        .agg(
            *exprs(
                "collect_list(struct(number, license, norm, tf * idf AS weight)) AS holders"
            )
        )
    )


def _find_nearest_templates(
    notices: DataFrame, vectors: DataFrame, unseen_idf: str
) -> DataFrame:
    """Return each notice's nearest template by cosine similarity, and their dot product, as `found`.

    Only the templates are broadcast; they are caller-supplied and do not grow with the data.
    """
    notice_norm = "sqrt(sum(pow(own_weight, 2)) OVER (PARTITION BY notice_hash))"
    # Round so that floating-point summation order does not affect tie-breaking.
    similarity = "round(product / (norm * own_norm), 9) AS similarity"
    return (
        _compute_term_frequencies(notices, "notice_hash")
        .join(F.broadcast(vectors), "term", "left")
        .selectExpr("*", f"tf * coalesce(idf, {unseen_idf}) AS own_weight")
        .selectExpr("*", f"{notice_norm} AS own_norm")
        .selectExpr("notice_hash", "own_weight", "own_norm", "inline(holders)")
        .groupBy("notice_hash", "own_norm", "number", "license", "norm")
        .agg(*exprs("sum(own_weight * weight) AS product"))
        .groupBy("notice_hash")
        .agg(
            *exprs(
                f"max(struct({similarity}, license, round(product, 6) AS shared)) AS found"
            )
        )
    )


def _resolve_inherited_licenses(
    file_licenses: DataFrame, materialize: Materializer
) -> DataFrame:
    """Resolve each directory's license from the nearest license file at or above it."""
    declared_licenses = (
        file_licenses.filter("declares")
        .groupBy("folder")
        .agg(F.max("own"))
        .toDF("ancestor", "own")
    )
    ancestors = "transform(sequence(0, size(folder)), depth -> slice(folder, 1, depth))"
    return (
        file_licenses.select("folder")
        .distinct()
        .selectExpr("folder", f"explode({ancestors}) AS ancestor")
        .join(materialize(declared_licenses), "ancestor")
        .groupBy("folder")
        .agg(*exprs("max_by(own, size(ancestor)) AS inherited"))
    )
