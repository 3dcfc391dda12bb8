"""Test document builders and pure Python reference implementations for the corpus operators."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    *(
        "original",
        "text_hash",
        "block",
        "words",
        "lines",
        "kept",
        "host",
        "score",
        "held_out",
    ),
    *(
        "ids",
        "spans",
        "passages",
        "start",
        "component_id",
        "fingerprint",
        "label",
        "count",
        "a.b",
    ),
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(seed: object, num_words: int) -> list[str]:
    """Generate random words. Sequences from different seeds share no 5-grams."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(3, 11)))
        for _ in range(num_words)
    ]


def text_of(seed: object, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def make_document(doc_id: int | None, text: str | None, **overrides: object) -> dict:
    n_chars = None if text is None else len(text)
    defaults = {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": "a",
        "n_chars": n_chars,
    }
    return defaults | overrides


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Build documents with nulls in each column, blank or long text, and duplicate rows and IDs."""
    return [
        make_document(9001, None),
        make_document(9002, ""),
        make_document(9003, " \t\r\n\x0b\x0c"),
        make_document(9004, "One"),
        make_document(9005, "12 34 56 !!"),
        make_document(
            9006,
            "Ünï\u00a0cöde\u2003İ ǅ 日本語 \U0001f600\x00 e\u0301\x1c\x85 ${x} \\n",
        ),
        make_document(9007, text_of("long", 30_000)),
        make_document(9008, "x" * 5_000 + "é" * 300),
        make_document(9009, "la " * 3_000),
        make_document(
            9010, text_of("no labels", 70), lang=None, source=None, n_chars=None
        ),
        *[make_document(9011, text_of("twice", 80))] * 2,
        make_document(9012, text_of("first of two", 60)),
        make_document(9012, text_of("second of two", 60)),
        make_document(None, text_of("no id", 60)),
        make_document(None, None, lang=None, source=None),
        make_document(-(2**63), text_of("least id", 60)),
        make_document(2**63 - 1, text_of("greatest id", 60)),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[dict], partitions: int = 2
) -> DataFrame:
    """Build a DataFrame from `rows`, adding a column for each name in `CONFLICTING_COLUMNS`."""
    table = pa.Table.from_pylist(rows, SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_sorted_tuples(rows: Iterable[dict], *columns: str) -> list[tuple]:
    """Return the given columns of each row as tuples, sorted deterministically."""
    return sorted((tuple(row[column] for column in columns) for row in rows), key=repr)


def split_words(text: str | None, lower: bool = True) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWERCASE_TABLE) if lower else text
    )


def get_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def groups_of(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def min_doc_id(rows: Iterable[dict]) -> int | None:
    return min(
        (row["doc_id"] for row in rows if row["doc_id"] is not None), default=None
    )
