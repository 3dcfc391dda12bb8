"""Quality filtering: remove per-host boilerplate lines and apply document quality rules.

Menus, footers and notices are detected by their high document frequency within a host. Line hashes
are stored in a narrow table and deduplicated before counting, so large hosts and very common lines
do not cause task skew. Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from civicline.functions.sql import exprs
from civicline.llm.corpus import (
    WHITESPACE_CHARS,
    join_on_row_key,
    select_text_with_original,
    with_non_inlined_columns,
    restore_original,
    split_words,
)
from civicline.scratch import materialize_large, workspace


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A line is boilerplate for a host if it exceeds both `max_line_*` limits."""

    host_column: str = "source"
    max_line_documents: int = 3
    max_line_share: float = 0.01
    max_removed_share: float = 0.5
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20


DEFAULT_RULES = QualityRules()


def evaluate_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return metrics on the original text, pass/fail flags and the cleaned `text` for each row.

    - `n_words`, `word_chars` and `n_symbols` count words, their characters, and any of #*$%&|<>.
    - `n_dup_lines` counts non-blank lines that duplicate an earlier line in the text.
    - `n_repeat_words` counts words covered by a repeated n-gram (five words by default).
    - `base_failed` flags texts with too few words or too many repeated words.
    - `n_removed_lines` counts boilerplate lines, which held `removed_share` of the alphanumerics.
    - `kept` is false if the base rules failed or too much text was removed as boilerplate.

    Lines are compared by their lowercased alphanumeric characters; lines with none are always kept.
    Identical texts, including duplicate rows, count as one document per host, so duplication alone
    never makes a text boilerplate. Rows with a null host are grouped as one host. Null text is
    treated as empty and fails, null IDs are preserved, and empty input returns no rows. Other
    columns are ignored.
    """
    return _apply_quality_rules(docs, rules).drop("original")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return rows that pass `evaluate_quality`, with their original columns and no boilerplate."""
    return restore_original(_apply_quality_rules(docs, rules).filter("kept"))


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    df = select_text_with_original(
        docs, f"xxhash64(CAST(`{rules.host_column}` AS STRING)) AS host"
    )
    df = df.selectExpr("*", "xxhash64(host, text) AS text_hash")
    boilerplate_flags = _find_boilerplate(df, rules)
    base_failed = (
        f"(n_words < {rules.min_words}"
        f" OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words)"
    )
    retained_lines = (
        "zip_with(split(text, '\\n'), removed, (line, gone) -> IF(gone, NULL, line))"
    )
    return join_on_row_key(
        _with_text_metrics(df, rules.repeat_window), boilerplate_flags
    ).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        f"{base_failed} AS base_failed",
        f"NOT {base_failed} AND coalesce(share, 0) <= {rules.max_removed_share} AS kept",
        "coalesce(size(array_remove(removed, false)), 0L) AS n_removed_lines",
        "coalesce(share, 0) AS removed_share",
        f"IF(removed IS NULL, text, array_join({retained_lines}, '\\n')) AS text",
        "original",
    )


def _find_boilerplate(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return per-line removal flags and the removed fraction (`share`) for rows with boilerplate."""
    with workspace(df.sparkSession) as materialize:
        lines = materialize(
            df.selectExpr("*", "posexplode(split(text, '\\n')) AS (line_no, line)")
            .selectExpr(
                "*", r"regexp_replace(lower(line), '[^\\p{L}\\p{N}]+', '') AS content"
            )
            .selectExpr(
                *("doc_id", "text_hash", "host", "line_no"),
                "xxhash64(host, content) AS line_hash",
                "length(content) AS size",
            )
        )
        nonempty_lines = lines.filter("size > 0")
        host_doc_counts = nonempty_lines.groupBy("host").agg(
            *exprs("count(DISTINCT text_hash) AS on_host")
        )
        boilerplate = materialize(
            nonempty_lines.groupBy("host", "line_hash")
            .agg(*exprs("count(DISTINCT text_hash) AS with_line"))
            .filter(f"with_line > {rules.max_line_documents}")
            .join(materialize(host_doc_counts), "host")
            .filter(f"with_line > {rules.max_line_share} * on_host")
            .selectExpr("line_hash", "true AS gone")
        )
        removal_flags = (
            "sort_array(collect_set(struct(line_no, gone IS NOT NULL AS gone))).gone"
        )
        removed_share = "try_divide(sum(size) FILTER (WHERE gone), sum(size))"
        return materialize_large(
            lines.join(boilerplate, "line_hash", "left")
            .groupBy("doc_id", "text_hash")
            .agg(*exprs(f"{removal_flags} AS removed", f"{removed_share} AS share"))
            .filter("share > 0")
        )


def _with_text_metrics(df: DataFrame, ngram_size: int) -> DataFrame:
    """Add per-document text metrics, computed in near-linear time in the text length."""
    df = with_non_inlined_columns(
        df,
        words=split_words("text"),
        lines=f"filter(split(text, '\\n'), line -> line RLIKE '[^{WHITESPACE_CHARS}]')",
    )
    ngram_hash = (
        f"xxhash64({', '.join(f'words[i + {offset}]' for offset in range(ngram_size))})"
    )
    placeholders = f"array_repeat(0, size(words) - {ngram_size - 1})"
    df = with_non_inlined_columns(
        df, windows=f"transform({placeholders}, (zero, i) -> {ngram_hash})"
    )
    # Sort to make duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
    sorted_ngrams = (
        "sort_array(transform(windows, (hash, i) -> struct(hash, i AS start)))"
    )
    all_distinct = "size(array_distinct(windows)) = size(windows)"
    df = with_non_inlined_columns(
        df, ordered=f"IF({all_distinct}, array(), {sorted_ngrams})"
    )
    is_duplicate = "one.hash IN (get(ordered, i - 1).hash, get(ordered, i + 1).hash)"
    df = with_non_inlined_columns(
        df, twins=f"sort_array(filter(ordered, (one, i) -> {is_duplicate}).start)"
    )
    covered_word_counts = f"transform(twins, (start, i) -> least({ngram_size}, start - get(twins, i - 1)))"
    return with_non_inlined_columns(
        df,
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_symbols="bigint(regexp_count(text, '[#*$%&|<>]'))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=f"aggregate({covered_word_counts}, 0L, (total, count) -> total + count)",
    )
