"""Secret detection and redaction using a trigram inverted index.

The index is partitioned by document: each shard holds a few hundred rows and the posting lists for
their trigrams. Each rule's regex is compiled to a Boolean trigram query and runs only on the texts
that match it; a rule with no required trigrams runs on every text. Posting lists are bounded by the
shard size, and no shuffle is needed. Persist the index to try new rules without rebuilding it.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from civicline.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    to_list_array,
    slice_batches,
)
from civicline.llm.corpus import (
    select_text_with_original,
    restore_original,
    select_text,
)
from civicline.llm.spans import replace_spans
from civicline.llm.trigrams import (
    SHARD_TEXTS,
    TrigramIndex,
    build_index,
    build_trigram_query,
)

PLACEHOLDER = "[SECRET]"

_SHARD_BYTES = 1 << 20
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Rule:
    """A secret detection rule.

    Reports the leftmost non-overlapping matches of `pattern` whose capture `group` has at least
    `min_chars` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[\sA-Za-z0-9+/=]*+-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s+[A-Za-z0-9+/=]{16,})*)",
    ),
    Rule("github_token", r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"\bAIza[\w-]{35}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer_token", r"\bBearer +[\w.~+/-]{20,}=*"),
    Rule("url_password", r"\b[a-z][a-z0-9+]{1,20}://[^\s:/@]+:[^\s/@]{3,}@"),
)


def scan(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan documents for secrets, returning `doc_id` and `spans` for each input row.

    Each span covers a full match and holds the rule's `kind`, a `start` and an exclusive `end` in
    code points. Spans are sorted by start, then by rule order, and different kinds may overlap.
    Patterns are compiled with `re.ASCII`. Null or empty texts have no spans, and a long text gets
    its own shard. Null IDs and duplicate rows are preserved, other columns are ignored, and empty
    input returns no rows.
    """
    return _scan_rows(select_text(docs), rules, PLACEHOLDER).select("doc_id", "spans")


def redact(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace the spans found by `scan` with `placeholder`, merging overlapping spans."""
    scanned = _scan_rows(select_text_with_original(docs), rules, placeholder)
    return restore_original(
        scanned.selectExpr("original", "coalesce(redacted, original.text, '') AS text")
    )


def index(docs: DataFrame) -> DataFrame:
    """Build the index with one row per shard: its `rows`, `trigrams` and per-trigram `postings`."""
    text_df = select_text(docs)
    shard_schema = StructType.fromDDL("trigrams array<int>, postings array<binary>")
    return text_df.mapInArrow(
        _build_shards, shard_schema.add("rows", ArrayType(text_df.schema))
    )


def search(shards: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Search a prebuilt `index` for secrets, returning the same output as `scan`."""
    schema = _findings_schema(shards.schema["rows"].dataType.elementType)
    return shards.mapInArrow(
        partial(_search_shards, rules, PLACEHOLDER), schema
    ).select("doc_id", "spans")


def _scan_rows(df: DataFrame, rules: Sequence[Rule], placeholder: str) -> DataFrame:
    def index_and_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_shards(rules, placeholder, _build_shards(batches))

    return df.mapInArrow(index_and_search, _findings_schema(df.schema))


def _findings_schema(input_schema: StructType) -> StructType:
    findings_ddl = (
        "spans array<struct<kind: string, start: long, end: long>>, redacted string"
    )
    passthrough_fields = [field for field in input_schema if field.name != "text"]
    return StructType([*passthrough_fields, *StructType.fromDDL(findings_ddl)])


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slice_batches(batches, _SHARD_BYTES, SHARD_TEXTS):
        trigram_index = build_index(rows["text"])
        columns = {
            "trigrams": trigram_index.trigrams,
            "postings": to_binary_array(trigram_index.postings, trigram_index.bounds),
            "rows": rows.to_struct_array(),
        }
        yield pa.record_batch(
            {
                name: to_list_array(values, np.array([0, len(values)]))
                for name, values in columns.items()
            }
        )


def _search_shards(
    rules: Sequence[Rule], placeholder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    compiled_rules = [
        (r, re.compile(r.pattern, re.ASCII), build_trigram_query(r.pattern))
        for r in rules
    ]
    for shard in (shard for batch in batches for shard in batch.to_struct_array()):
        rows = pa.RecordBatch.from_struct_array(shard["rows"].values)
        postings, offsets = get_byte_buffers(shard["postings"].values)
        trigram_index = TrigramIndex(
            len(rows), shard["trigrams"].values.to_numpy(), offsets, postings
        )
        texts = rows["text"].to_pylist()
        spans = [[] for _ in texts]
        for rule, pattern, query in compiled_rules:
            for row_idx in trigram_index.candidates(query).tolist():
                spans[row_idx] += [
                    {"kind": rule.kind, "start": match.start(), "end": match.end()}
                    for match in pattern.finditer(texts[row_idx])
                    if len(match[rule.group] or "") >= rule.min_chars
                ]
        spans = [
            sorted(row_spans, key=lambda span: span["start"]) for row_spans in spans
        ]
        redacted = [
            replace_spans(text, row_spans, placeholder) if row_spans else None
            for text, row_spans in zip(texts, spans, strict=True)
        ]
        findings = rows.drop_columns("text").append_column(
            "spans", pa.array(spans, _SPANS_TYPE)
        )
        yield findings.append_column("redacted", pa.array(redacted, pa.string()))
