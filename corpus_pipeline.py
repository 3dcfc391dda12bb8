"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the dataset directory.
All but the last preserve their input columns and update `n_chars` when they modify the text.
See each stage's operator for how it handles nulls, duplicate rows, ties and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from civicline.llm import jaccard, packing, quality, secrets, substrings
from civicline.llm.corpus import read_documents, get_tokenizer_path
from civicline.llm.queries import WORD_VOCABULARY
from civicline.scratch import materialize_large, workspace
from civicline.session import configure


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop short, repetitive or boilerplate-heavy documents."""
    configure(spark)
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    configure(spark)
    return jaccard.deduplicate_by_component(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping each in the first document that has it."""
    configure(spark)
    return substrings.remove_duplicate_passages(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder."""
    configure(spark)
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 4,096 tokens."""
    configure(spark)
    return packing.pack(docs, get_tokenizer_path(WORD_VOCABULARY))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, last_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_large(last_stage(spark, docs, sf_dir))
