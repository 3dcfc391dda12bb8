"""A trigram inverted index over a shard of texts, and Boolean queries derived from regexes.

See Cox, "Regular expression matching with a trigram index", 2012. Trigrams are three bytes of UTF-8
with A-Z lower-cased, so one index serves both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from functools import reduce
from re import _parser as syntax
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civicline.llm.arrays import get_byte_buffers, run_offsets, count_values

# Each posting stores a shard-local text ID in a single byte.
SHARD_TEXTS = 256

# Maximum number of exact strings to track for a subpattern before falling back to a query.
_MAX_STRINGS = 16


class Query(NamedTuple):
    """An AND (if `needs_all`) or OR of trigrams and subqueries."""

    needs_all: bool
    terms: tuple["Query | bytes", ...]


MATCH_ALL = Query(True, ())


class TrigramIndex(NamedTuple):
    """Sorted trigrams; the posting list of trigram i is postings[bounds[i] : bounds[i + 1]]."""

    n_texts: int
    trigrams: np.ndarray
    bounds: np.ndarray
    postings: np.ndarray

    def candidates(self, query: Query | bytes) -> np.ndarray:
        """Return the IDs of the texts that satisfy `query`."""
        if isinstance(query, bytes):
            trigram = int.from_bytes(query)
            positions = self.trigrams.searchsorted(
                np.array([trigram, trigram + 1], np.int32)
            )
            return self.postings[slice(*self.bounds[positions])]
        if not query.needs_all:
            return reduce(np.union1d, map(self.candidates, query.terms))
        text_ids = np.arange(self.n_texts)
        for term in query.terms:
            if len(text_ids):
                text_ids = np.intersect1d(
                    text_ids, self.candidates(term), assume_unique=True
                )
        return text_ids


def build_index(strings: pa.Array) -> TrigramIndex:
    """Build a trigram index over at most `SHARD_TEXTS` strings."""
    data, offsets = get_byte_buffers(pc.ascii_lower(strings))
    text_ids = np.arange(len(strings), dtype=np.uint8).repeat(np.diff(offsets))
    data = data.astype(np.uint32)
    entries = data[:-2] << 24 | data[1:-1] << 16 | data[2:] << 8 | text_ids[2:]
    entries, _ = count_values(entries[text_ids[:-2] == text_ids[2:]])
    posting_offsets = run_offsets(entries >> 8)
    trigrams = (entries[posting_offsets[:-1]] >> 8).astype(np.int32)
    return TrigramIndex(
        len(strings), trigrams, posting_offsets, entries.astype(np.uint8)
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query that every text matching `pattern` satisfies.

    Returns `MATCH_ALL` if no trigram is required. The pattern is parsed with `re.ASCII`.
    """
    strings, query = _analyze_sequence(syntax.parse(pattern, re.ASCII))
    return _and_queries([query, _query_for_strings(strings)])


# Analysis result for a subpattern: the exact set of strings it matches if small, else a query.
_RegexInfo = tuple[set[bytes] | None, Query]


def _analyze_sequence(nodes: Iterable[tuple[Any, Any]]) -> _RegexInfo:
    exact, required = {b""}, []
    for node in nodes:
        strings, query = _analyze_node(*node)
        if strings and len(exact) * len(strings) <= _MAX_STRINGS:
            exact = {prefix + suffix for prefix in exact for suffix in strings}
        else:
            required += [_query_for_strings(exact), query]
            exact = strings or {b""}
    return (
        (None, _and_queries([*required, _query_for_strings(exact)]))
        if required
        else (exact, MATCH_ALL)
    )


def _analyze_node(opcode: Any, argument: Any) -> _RegexInfo:
    match opcode:
        case syntax.LITERAL:
            return {chr(argument).encode(errors="replace").lower()}, MATCH_ALL
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}, MATCH_ALL
        case syntax.RANGE if argument[1] - argument[0] < _MAX_STRINGS:
            codes = range(argument[0], argument[1] + 1)
            return _analyze_alternation(
                [_analyze_node(syntax.LITERAL, code) for code in codes]
            )
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in argument])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.SUBPATTERN if not argument[1] & re.UNICODE:
            return _analyze_sequence(argument[3])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation(
                    [_analyze_sequence([]), _analyze_sequence(body)]
                )
            strings, query = _analyze_sequence(list(body) * min(min_repeats, 3))
            return None, _and_queries([query, _query_for_strings(strings)])
    return None, MATCH_ALL


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(strings for strings, _ in branches):
        return set().union(*(strings for strings, _ in branches)), MATCH_ALL
    return None, _or_queries(
        [
            _and_queries([query, _query_for_strings(strings)])
            for strings, query in branches
        ]
    )


def _query_for_strings(strings: set[bytes] | None) -> Query:
    """Build a query for texts that contain any of `strings`."""
    trigram_lists = (
        [s[i : i + 3] for i in range(len(s) - 2)] for s in sorted(strings or [b""])
    )
    return _or_queries([Query(True, tuple(trigrams)) for trigrams in trigram_lists])


def _and_queries(queries: list[Query]) -> Query:
    terms = (
        term
        for query in queries
        for term in (query.terms if query.needs_all else [query])
    )
    return Query(True, tuple(dict.fromkeys(terms)))


def _or_queries(queries: list[Query]) -> Query:
    if MATCH_ALL in queries:
        return MATCH_ALL
    return queries[0] if len(queries) == 1 else Query(False, tuple(queries))
