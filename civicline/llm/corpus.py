"""Shared helpers for corpus operators: document schema, word splitting and row passthrough.

A document is a row with `doc_id` and `text` columns. Operators select only the columns they need,
so other column names cannot conflict. Operators that return the input columns pack each row into
an `original` struct during processing.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicline.session import configure

# Word delimiters: space and the five characters from tab to carriage return.
WHITESPACE_CHARS = r" \\t-\\r"

# Identifies a row; exact duplicates share a key. The struct makes id comparison null-safe.
ROW_KEY = "struct(doc_id, text_hash)"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configure the session for the corpus operators and read a dataset's `documents` table."""
    return configure(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/documents.parquet"
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def split_words(text_expr: str) -> str:
    """Return a SQL expression that splits `text_expr` into an array of words."""
    return f"array_remove(split({text_expr}, '[{WHITESPACE_CHARS}]+'), '')"


def select_text(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select `doc_id`, `text` and any `extra_exprs`, replacing null text with an empty string."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "coalesce(CAST(text AS STRING), '') AS text",
        *extra_exprs,
    )


def select_text_with_original(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Like `select_text`, but also keep the full input row in an `original` struct."""
    return select_text(docs, "struct(*) AS original", *extra_exprs)


def restore_original(df: DataFrame) -> DataFrame:
    """Expand `original` into columns, updating `text` and any `n_chars` where the text changed."""
    original_schema = df.schema["original"].dataType
    updated_row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in original_schema.names:
        updated_row = updated_row.withField("n_chars", F.length("text"))
    is_unchanged = F.expr("text = coalesce(original.text, '')")
    row = F.when(is_unchanged, F.col("original")).otherwise(updated_row)
    return df.select(row.alias("original")).select("original.*")


def join_on_row_key(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join on `doc_id` and `text_hash`; `lookup_df` must have at most one row per key.

    The hash distinguishes rows with null or duplicate ids, and the id avoids skew from duplicate
    texts. A shuffle hash join with `lookup_df` as the build side avoids sorting the texts.
    """
    keyed_df = lookup_df.selectExpr("*", f"{ROW_KEY} AS found_for").drop(
        "doc_id", "text_hash"
    )
    join_condition = F.expr(f"{ROW_KEY} = found_for")
    return df.join(keyed_df.hint("shuffle_hash"), join_condition, "left").drop(
        "found_for"
    )


def with_non_inlined_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns that the optimizer cannot inline into downstream expressions.

    An array inlined into a lambda or a pushed-down filter would be recomputed for each of its
    elements. Generator output is never inlined.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")
