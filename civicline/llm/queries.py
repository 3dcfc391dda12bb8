"""Queries that run the corpus operators on a dataset's full `documents` table with default settings.

Large outputs are returned as digests, so runs or implementations can be compared cheaply.
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicline.functions.sql import is_in
from civicline.llm import (
    bpe,
    jaccard,
    language,
    likelihood,
    packing,
    quality,
    secrets,
    substrings,
)
from civicline.llm.corpus import read_documents, get_tokenizer_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# DuckDB reference queries for cross-checking the output columns that can be expressed in SQL.
_SQL_DIR = files("civicline.llm") / "sql"
QUALITY_VERDICTS_SQL = (_SQL_DIR / "quality_verdicts.sql").read_text(encoding="utf-8")
WORD_COUNT_SCORES_SQL = (_SQL_DIR / "word_count_scores.sql").read_text(encoding="utf-8")
JACCARD_COMPONENTS_SQL = (_SQL_DIR / "jaccard_components.sql").read_text(
    encoding="utf-8"
)


def in_fold(fold: int) -> str:
    """Return a SQL predicate selecting one of five folds by ID hash. Null IDs go to fold 0."""
    return f"(crc32(coalesce(CAST(doc_id AS STRING), '')) % 5 = {fold})"


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate line count and pass/fail flags."""
    return quality.evaluate_quality(read_documents(spark, sf_dir)).drop("text")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    docs = read_documents(spark, sf_dir)
    profiles = language.learn_profiles(docs.filter(f"NOT {in_fold(0)}"))
    return language.identify_language(docs, profiles).selectExpr(
        "doc_id", f"{in_fold(0)} AS held_out", "lang_pred", "score"
    )


def lattice_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a model fitted on the training split."""
    docs = read_documents(spark, sf_dir)
    return likelihood.score(
        docs, get_tokenizer_path(PIECE_VOCABULARY), held_out=in_fold(1)
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position and checksum of each document chunk in packed 4,096-token sequences."""
    chunks = packing.pack(
        read_documents(spark, sf_dir), get_tokenizer_path(WORD_VOCABULARY)
    )
    return chunks.selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "curve_key"),
    )


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    tokens = bpe.round_trip(
        read_documents(spark, sf_dir), get_tokenizer_path(BYTE_VOCABULARY)
    )
    return tokens.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents with Jaccard >= 0.75 on five-word shingles."""
    return jaccard.components(read_documents(spark, sf_dir))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's passages of 50+ words seen in an earlier one, and its remaining text."""
    return substrings.find_duplicate_passages(read_documents(spark, sf_dir))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with base-rule counts and a digest."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = [rule.kind for rule in secrets.BASE_RULES]
    counts = (
        f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in kinds
    )
    base_spans = format_spans(f"filter(spans, s -> {is_in('s.kind', kinds)})")
    return (
        secrets.scan(read_documents(spark, sf_dir))
        .selectExpr(
            "doc_id", *counts, f"sha2({base_spans}, 256) AS base_sha256", "spans"
        )
        .withColumn("spans", F.expr(format_spans("spans")))
    )
