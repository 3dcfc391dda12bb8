"""Substring deduplication: cut the passages that an earlier document has too, verbatim or nearly.

1. Each text's shingles give compact windows under several hash functions (see `windows`).
2. Every min-hash learns the first and the last document that has it. That is an aggregate, so a
   passage that a third of the corpus shares costs no more than any other.
3. An interval join of a text's windows finds the stretches where enough hashes collide at once.
4. Those candidates are verified in two ways. Where enough hashes name the same first document,
   the stretch is aligned with that document and must reach the Jaccard threshold. The first holder
   of a min-hash may have only a part of a passage, though, and hide its true source. So the
   stretches are also matched word for word with one another.
5. Equal stretches are collapsed. Where one still has words that some earlier text might cut, it
   meets every earlier holder of its min-hashes, many at a time (see `shelves`). Each holder with
   enough collisions is aligned, unless an upper bound on its similarity shows that it adds nothing.
   For variants that are alike, but too loose to be cut, that bound is worked out for every pair.

Every verbatim repeat is found. A near one is found with high probability, as with any min-hash.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicline.functions.sql import exprs, union_all
from civicline.llm import shelves
from civicline.llm.arrays import (
    CACHE_CHUNK_SIZE,
    sizes_to_offsets,
    find_covered_intervals,
    to_list_array,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
    sort_hashes,
    breaks_to_offsets,
)
from civicline.llm.blocks import BLOCK_BYTES, HashBlocks, PartialAggregate
from civicline.llm.corpus import (
    WHITESPACE_CHARS,
    join_on_row_key,
    select_text_with_original,
    with_non_inlined_columns,
    restore_original,
    select_text,
)
from civicline.llm.shingles import Words
from civicline.llm.spans import replace_spans
from civicline.llm.windows import CartesianTrees, build_compact_windows
from civicline.scratch import Materializer, materialize_large, workspace


@dataclass(frozen=True)
class PassageRules:
    """A passage has `min_words` words or more, and repeats another from `similarity` Jaccard on."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.75
    hashes: int = 8
    min_collisions: int = 4
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not (
            0 < self.shingle_words < self.min_words
            and 0 < self.min_collisions <= self.hashes
        ):
            raise ValueError(
                "need 0 < shingle_words < min_words and 0 < min_collisions <= hashes"
            )

    @property
    def width(self) -> int:
        """The shingles of the shortest passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def longest_step(self) -> int:
        """How far apart two matching shingles may be for the words between them to be cut too."""
        return int(self.width * (1 - self.similarity)) + 1


DEFAULT_RULES = PassageRules()

# A stretch of a document's text from code point `start` on.
_CANDIDATES_SCHEMA = (
    "doc_id long, text_hash long, start long, text string, source_id long"
)
_DUPLICATES_SCHEMA = "doc_id long, text_hash long, start long, end long, source_id long"
# `min_hashes` are those of all windows, and `windows` those that may collide with an earlier text.
# A window's passages begin at the shingles from `first` up to `stop`, and lie in `start` to `end`.
_SIGNATURES_SCHEMA = (
    "doc_id long, text_hash long, stretch long, holder long, min_hashes array<long>,"
    " windows array<struct<min_hash long, first long, stop long, start long, end long>>,"
    " suspects array<struct<start long, end long>>"
)
_HOT_HASH_DOC_THRESHOLD = 64
_MAX_EARLIEST_DOCS = 16
_SHINGLES_PER_BATCH = 1 << 18
_BYTES_PER_BATCH = 1 << 18
_MATCHES_PER_BATCH = 1 << 21
_INT64_MAX = np.iinfo(np.int64).max


def find_duplicate_passages(
    docs: DataFrame, rules: PassageRules = DEFAULT_RULES
) -> DataFrame:
    """One row per input row: `doc_id`, its repeated `passages`, and the `text` without them.

    A passage has a `start` and an exclusive `end` in code points and the `source_id` of an earlier
    document that has it, or a part of it where several overlap and are merged. `n_passages` and
    `removed_chars` sum them up. Earlier means a smaller id, so the first occurrence always stays.

    Words are compared with A-Z lower-cased. A null text is empty, and short texts have no passages.
    Rows with one id are one document, which never repeats itself; a null id comes after all others.
    Other columns are ignored, and an empty table gives no rows.
    """
    return _deduplicate_text(docs, rules).select(
        "doc_id", "n_passages", "removed_chars", "passages", "text"
    )


def remove_duplicate_passages(
    docs: DataFrame, rules: PassageRules = DEFAULT_RULES
) -> DataFrame:
    """The input without the passages of `find_repeats`, and without rows that had nothing else."""
    rows = with_non_inlined_columns(
        _deduplicate_text(docs, rules), has_words=f"text RLIKE '[^{WHITESPACE_CHARS}]'"
    )
    return restore_original(rows.filter("n_passages = 0 OR has_words"))


def _deduplicate_text(docs: DataFrame, rules: PassageRules) -> DataFrame:
    text_hash = "xxhash64(text) AS text_hash"
    passages = _find_passages(select_text(docs).selectExpr("*", text_hash), rules)
    cut = F.arrow_udf(_remove_passages, "string")(
        F.expr("IF(passages IS NULL, NULL, text)"), "passages"
    )
    return join_on_row_key(
        select_text_with_original(docs).selectExpr("*", text_hash), passages
    ).select(
        *("doc_id", "original", F.coalesce(cut, "text").alias("text")),
        *exprs(
            "coalesce(size(passages), 0L) AS n_passages",
            "coalesce(removed_chars, 0) AS removed_chars",
            "coalesce(passages, array()) AS passages",
        ),
    )


def _remove_passages(strings: pa.Array, passages: pa.Array) -> pa.Array:
    rows = zip(strings.to_pylist(), passages.to_pylist(), strict=True)
    return pa.array(
        [spans and replace_spans(text, spans) for text, spans in rows], pa.string()
    )


def _find_passages(rows: DataFrame, rules: PassageRules) -> DataFrame:
    """For each row that repeats something, its merged `passages` in order."""
    with workspace(rows.sparkSession) as store:
        blocks = HashBlocks(rows, rules.block_bytes)
        candidates = store(
            blocks.with_totals(
                partial(_find_minhash_collisions, rules), np.minimum, _CANDIDATES_SCHEMA
            )
        )
        shared = candidates.filter("source_id IS NULL").drop("source_id")
        lots = _batch_candidates_by_source(
            candidates.filter("source_id IS NOT NULL"), rows, rules, store
        )
        near = store(
            lots.mapInArrow(partial(_align_with_sources, rules), _DUPLICATES_SCHEMA)
        )
        verbatim = HashBlocks(shared, rules.block_bytes).with_totals(
            partial(_find_exact_matches, rules),
            np.minimum,
            _DUPLICATES_SCHEMA,
            exact=True,
        )
        passages = store(_merge_overlapping_passages(near.union(verbatim)))

        stretches = store(_deduplicate_segments(shared))
        blocks = HashBlocks(stretches, rules.block_bytes)
        outlines = store(
            blocks.with_totals(
                partial(_build_signatures, rules), np.minimum, _SIGNATURES_SCHEMA
            )
        )
        unsettled = store(_find_unresolved_spans(outlines, passages))
        holders = _holders(outlines, _explode_windows(unsettled), store)
        sources = store(_get_source_texts(rows, holders, store))

        def with_sources(
            chosen: DataFrame, windows: DataFrame, found: DataFrame
        ) -> DataFrame:
            shelf_bytes = min(shelves.SHARD_BYTES, rules.block_bytes)
            shelved = shelves.assign_shards(sources, chosen, shelf_bytes, store)
            visits = store(
                shelves.find_candidate_shards(windows, shelved, rules.min_collisions)
            )
            if visits.isEmpty():
                return found
            visitors = store(
                _build_candidate_segments(
                    stretches, windows.join(visits, "stretch", "semi"), found
                )
            )
            tiles = shelves.build_tiles(visitors, sources, visits, shelved, store)
            more = store(
                tiles.mapInArrow(partial(_align_with_shards, rules), _DUPLICATES_SCHEMA)
            )
            return _merge_overlapping_passages(
                found.selectExpr("doc_id", "text_hash", "inline(passages)").union(more)
            )

        # A few early members settle most of a large family, which then need not meet all the rest.
        if not (early := store(_get_earliest_docs(holders))).isEmpty():
            passages = store(with_sources(early, _explode_windows(unsettled), passages))
            unsettled = store(_find_unresolved_spans(unsettled, passages))
        return materialize_large(
            with_sources(holders, _explode_windows(unsettled), passages)
        )


def _merge_overlapping_passages(repeats: DataFrame) -> DataFrame:
    order = "PARTITION BY doc_id, text_hash ORDER BY start, end"
    reached = (
        f"max(end) OVER ({order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        repeats.groupBy("doc_id", "text_hash", "start", "end")
        .agg(*exprs("min(source_id) AS source_id"))
        .selectExpr("*", f"{reached} AS reached")
        .selectExpr("*", f"count_if(start > reached) OVER ({order}) AS passage")
        .groupBy("doc_id", "text_hash", "passage")
        .agg(
            *exprs(
                "min(start) AS start", "max(end) AS end", "min(source_id) AS source_id"
            )
        )
        .groupBy("doc_id", "text_hash")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(start, end, source_id))) AS passages",
                "sum(end - start) AS removed_chars",
            )
        )
    )


def _find_minhash_collisions(rules: PassageRules, rows: pa.Table) -> PartialAggregate:
    """Name a block's first and last holder of each min-hash; with the corpus's, join intervals."""
    words = Words(rows["text"].combine_chunks())
    shingles, first_words = words.shingles(rules.shingle_words)
    row = words.text_of(first_words)
    trees = CartesianTrees(shingles, row, rules.width, rules.hashes)
    holder = rows["doc_id"].fill_null(_INT64_MAX).to_numpy()[row[trees.centre]]
    # The complement of the last id is the least, so one minimum serves both ends. Min-hashes are
    # small numbers, which would crowd into the first buckets if they were not mixed again.
    hashes, hash_no, extremes = _min_by_hash(mix64(trees.min_hash), holder, ~holder)

    def candidates(totals: np.ndarray) -> pa.Table:
        first = totals[hash_no, 0]
        last = ~totals[hash_no, 1]
        starts, stops = trees.windows().starts(rules.width)

        def stretches(chosen: np.ndarray, lane: np.ndarray | int, depth: int):
            """First and last shingles of the passages that `depth` chosen windows agree on."""
            deep_starts, deep_stops = find_covered_intervals(
                starts[chosen] + lane, stops[chosen] + lane, depth
            )
            # Stretches that merely touch are not merged, as they may be in different texts.
            return find_covered_intervals(deep_starts, deep_stops + rules.width - 2)

        def table(begin: np.ndarray, end: np.ndarray, source_ids: pa.Array) -> pa.Table:
            run = first_words[begin], first_words[end] + rules.shingle_words - 1
            found = rows.select(["doc_id", "text_hash"]).take(row[begin])
            found = found.append_column("start", pa.array(words.spans(*run)[0]))
            return found.append_column("text", words.excerpts(*run)).append_column(
                "source_id", source_ids
            )

        begin, end = _pad_segments(
            *stretches(first < last, 0, rules.min_collisions), row, rules
        )
        shared = table(begin, end, pa.nulls(len(begin), pa.int64()))
        # Each source has a lane of its own on the number line, so that one sweep serves them all.
        sources, source_no = np.unique(first[first < holder], return_inverse=True)
        begin, end = stretches(first < holder, source_no << 32, rules.min_collisions)
        nominated = table(
            begin % (1 << 32), end % (1 << 32), pa.array(sources[begin >> 32])
        )
        return pa.concat_tables([shared, nominated])

    return hashes, extremes, candidates


def _pad_segments(
    begin: np.ndarray, end: np.ndarray, row: np.ndarray, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Widen stretches within their texts, as a passage may go on where few hashes collide."""
    begin = np.maximum(begin - rules.width, np.searchsorted(row, row[begin]))
    end = np.minimum(end + rules.width, np.searchsorted(row, row[end], "right") - 1)
    return find_covered_intervals(begin, end)


def _deduplicate_segments(shared: DataFrame) -> DataFrame:
    """Of equal stretches, those of the first document. The others are cut whole, as verbatim."""
    keyed = shared.selectExpr(
        "*",
        "xxhash64(doc_id, text_hash, start) AS stretch",
        "xxhash64(text) AS wording",
        f"coalesce(doc_id, {_INT64_MAX}) AS holder",
    )
    firsts = keyed.groupBy("wording").agg(*exprs("min(holder) AS holder"))
    return keyed.distinct().join(
        firsts.hint("shuffle_hash"), ["wording", "holder"], "semi"
    )


def _build_signatures(rules: PassageRules, stretches: pa.Table) -> PartialAggregate:
    """Name a block's first holder of each shingle; with the corpus's, list windows and suspects."""
    words = Words(stretches["text"].combine_chunks())
    shingles, first_words = words.shingles(rules.shingle_words)
    row = words.text_of(first_words)
    holder = stretches["holder"].to_numpy()[row]
    hashes, hash_no, first_holders = _min_by_hash(shingles, holder)

    def by_stretch(items: pa.Array, owner: np.ndarray) -> pa.Array:
        sizes = np.bincount(owner, minlength=len(stretches))
        return to_list_array(
            items.take(owner.argsort(kind="stable")), sizes_to_offsets(sizes)
        )

    def listed(begin: np.ndarray, last: np.ndarray, **fields: np.ndarray) -> pa.Array:
        """Runs of shingles as one list of spans for each stretch."""
        spans = words.spans(
            first_words[begin], first_words[last] + rules.shingle_words - 1
        )
        start, end = (at + stretches["start"].to_numpy()[row[begin]] for at in spans)
        fields |= {"start": start, "end": end}
        items = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return by_stretch(items, row[begin])

    def outlines(totals: np.ndarray) -> pa.Table:
        windows = build_compact_windows(shingles, row, rules.width, rules.hashes)
        first, stop = windows.starts(rules.width)
        known = totals[hash_no, 0] < holder
        held = known[windows.centre]
        deep_first, deep_stop = find_covered_intervals(
            first[held], stop[held], rules.min_collisions
        )
        held &= np.searchsorted(deep_stop, first, "right") < np.searchsorted(
            deep_first, stop
        )
        min_hash = windows.min_hash.view(np.int64)
        owner = row[windows.centre]
        first, stop = first[held], stop[held]
        fields = {"min_hash": min_hash[held], "first": first, "stop": stop}
        return (
            stretches.select(["doc_id", "text_hash", "stretch", "holder"])
            .append_column("min_hashes", by_stretch(pa.array(min_hash), owner))
            .append_column("windows", listed(first, stop + rules.width - 2, **fields))
            .append_column(
                "suspects", listed(*_find_candidate_spans(shingles, known, row, rules))
            )
        )

    return hashes, first_holders, outlines


def _find_candidate_spans(
    shingles: np.ndarray, known: np.ndarray, row: np.ndarray, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """First and last shingles of the runs outside of which no source can cut anything.

    No source is more similar than one that had just the `known` shingles. Any other counts against
    a passage only if its text has it a single time, as a set holds a repeated one once.
    """
    missing = np.flatnonzero(~known)
    _, number = _factorize_hashes(shingles[missing] + row[missing].astype(np.uint64))
    against = missing[_is_singleton(number)]
    runs = run_offsets(2 * row + known)
    first, last = (at[known[runs[:-1]]] for at in (runs[:-1], runs[1:] - 1))
    return _find_match_dense_spans(
        first, last, row[first], against.searchsorted(first), rules
    )


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in ascending order, and the number of each given one among them."""
    ordered, order = sort_hashes(hashes)
    new = np.ones(len(hashes), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    number = np.empty(len(hashes), np.int64)
    number[order] = new.cumsum() - 1
    return ordered[new], number


def _is_singleton(number: np.ndarray) -> np.ndarray:
    return np.bincount(number)[number] == 1


def _find_match_dense_spans(
    first: np.ndarray,
    last: np.ndarray,
    row: np.ndarray,
    misses: np.ndarray,
    rules: PassageRules,
) -> tuple[np.ndarray, np.ndarray]:
    """First and last matches of the pieces of all passages whose matches outweigh their misses.

    Matches come in unbroken streaks, each with its text and the number of misses up to it. Taking a
    streak whole never harms a passage, so the work grows with the edits and not with the words.
    """
    # The toll for passing from one text to the next is more than any passage could make up for.
    matches = (last - first + 1).cumsum()
    against = misses * rules.similarity + row * (matches[-1:] + 1.0)
    closing = (1 - rules.similarity) * (matches - 1) - against
    opening = (1 - rules.similarity) * (matches - 1 - (last - first)) - against
    begins, stops = _find_balanced_ranges(
        (first, last), (opening, closing), rules, slack=0.01
    )
    reach = np.zeros(len(first), np.int64)
    reach[begins] = stops
    inside = np.maximum.accumulate(reach) > np.arange(len(first))
    first = first[inside]
    last = last[inside]
    row = row[inside]
    apart = (first[1:] - last[:-1] > rules.longest_step) | (row[1:] != row[:-1])
    pieces = breaks_to_offsets(apart, len(first))
    return first[pieces[:-1]], last[pieces[1:] - 1]


def _find_unresolved_spans(outlines: DataFrame, passages: DataFrame) -> DataFrame:
    """Of the outlines, the suspects that no passage covers and the windows on their open parts."""

    def uncut(start: str, end: str) -> str:
        covers = f"p -> p.start <= {start} AND {end} <= p.end"
        return f"{start} < {end} AND NOT coalesce(exists(passages, {covers}), false)"

    remaining = f"filter(suspects, s -> {uncut('s.start', 's.end')})"
    rows = with_non_inlined_columns(
        join_on_row_key(outlines.filter("size(suspects) > 0"), passages), rest=remaining
    )
    in_window = uncut("greatest(s.start, w.start)", "least(s.end, w.end)")
    windows = f"filter(windows, w -> exists(rest, s -> {in_window})) AS windows"
    return rows.filter("size(rest) > 0").selectExpr(
        "doc_id", "text_hash", "stretch", "holder", windows, "rest AS suspects"
    )


def _explode_windows(outlines: DataFrame) -> DataFrame:
    return outlines.selectExpr("stretch", "holder", "inline(windows)").drop(
        "start", "end"
    )


def _holders(outlines: DataFrame, windows: DataFrame, store: Materializer) -> DataFrame:
    """All who hold a min-hash before one of the `windows`, with the hash's `n_holders`."""
    asked = store(windows.groupBy("min_hash").agg(*exprs("max(holder) AS latest")))
    holders = store(
        outlines.selectExpr("holder AS source_id", "explode(min_hashes) AS min_hash")
        .join(asked.hint("shuffle_hash"), "min_hash")
        .filter("source_id < latest")
        .select("min_hash", "source_id")
        .distinct()
    )
    counts = store(holders.groupBy("min_hash").agg(*exprs("count(*) AS n_holders")))
    return holders.join(counts, "min_hash")


def _get_earliest_docs(holders: DataFrame) -> DataFrame:
    """A few of the first holders of each min-hash that has very many."""
    return (
        holders.filter(f"n_holders > {_HOT_HASH_DOC_THRESHOLD}")
        .groupBy(
            "min_hash",
            "n_holders",
            F.expr(f"pmod(xxhash64(source_id), {_MAX_EARLIEST_DOCS})"),
        )
        .agg(*exprs("min(source_id) AS source_id"))
        .select("min_hash", "source_id", "n_holders")
    )


def _get_source_texts(
    rows: DataFrame, holders: DataFrame, store: Materializer
) -> DataFrame:
    """The different texts of the `holders`, with their `size`."""
    # Stored ids have a known size. While they are few enough to broadcast, other texts stay put.
    ids = store(holders.select("source_id").distinct())
    sources = rows.withColumnRenamed("doc_id", "source_id").join(
        ids, "source_id", "semi"
    )
    return sources.distinct().selectExpr("*", "octet_length(text) AS size")


def _build_candidate_segments(
    stretches: DataFrame, windows: DataFrame, passages: DataFrame
) -> DataFrame:
    """The stretches that have `windows`, with these and the `passages` that are cut from them."""
    listed = "collect_list(struct(min_hash, first, stop)) AS windows"
    own = windows.groupBy("stretch").agg(*exprs(listed)).hint("shuffle_hash")
    rows = with_non_inlined_columns(
        join_on_row_key(stretches.join(own, "stretch"), passages),
        n_chars="length(text)",
    )
    touching = "filter(passages, p -> p.end >= start AND p.start <= start + n_chars)"
    return rows.selectExpr(
        *("stretch", "doc_id", "text_hash", "holder", "start", "text", "windows"),
        f"coalesce({touching}, array()) AS passages",
    )


def _find_exact_matches(rules: PassageRules, candidates: pa.Table) -> PartialAggregate:
    """Name a block's first holder of each shortest passage; with the corpus's, mark the repeats."""
    words = Words(candidates["text"].combine_chunks())
    passages, first_words = words.shingles(rules.min_words)
    holder = (
        candidates["doc_id"]
        .fill_null(_INT64_MAX)
        .to_numpy()[words.text_of(first_words)]
    )
    hashes, hash_no, first_holders = _min_by_hash(passages, holder)

    def repeats(totals: np.ndarray) -> pa.Table:
        source = totals[hash_no, 0]
        repeated = first_words[source < holder]
        begin, stop = find_covered_intervals(repeated, repeated + 1)
        source_ids = source[np.searchsorted(first_words, begin)]
        return _repeats(
            candidates, words, begin, stop + rules.min_words - 2, source_ids
        )

    return hashes, first_holders, repeats


def _min_by_hash(hashes: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct hashes, the number of each given one among them, and their least values."""
    distinct, hash_no = _factorize_hashes(hashes)
    least = np.full((len(columns), len(distinct)), _INT64_MAX)
    for found, values in zip(least, columns, strict=True):
        np.minimum.at(found, hash_no, values)
    return distinct, hash_no, least.T


def _repeats(
    candidates: pa.Table,
    words: Words,
    first: np.ndarray,
    last: np.ndarray,
    source_ids: np.ndarray,
) -> pa.Table:
    """Runs of the candidates' words as spans of the documents that they came from."""
    owners = candidates.select(["doc_id", "text_hash", "start"]).take(
        words.text_of(first)
    )
    start, end = (at + owners["start"].to_numpy() for at in words.spans(first, last))
    identity = {name: owners[name] for name in ("doc_id", "text_hash")}
    return pa.table({**identity, "start": start, "end": end, "source_id": source_ids})


def _batch_candidates_by_source(
    nominated: DataFrame, rows: DataFrame, rules: PassageRules, store: Materializer
) -> DataFrame:
    """Rows of a source's text with one lot of its candidates each.

    Lots are small, so that a popular source is spread over many tasks, but grow with a long source
    up to the size of a block, so that repeating it costs no more than the candidates do. A source
    whose row is repeated meets each lot once.
    """
    sources = rows.selectExpr("doc_id AS source_id", "text")
    sizes = union_all(
        nominated.selectExpr("source_id", "octet_length(text) AS wanted"),
        sources.selectExpr("source_id", "octet_length(text) AS own"),
    )
    lot_bytes = (
        f"least(greatest(max(own), {shelves.MIN_BATCH_BYTES}), {rules.block_bytes})"
    )
    counts = exprs(f"ceil(sum(wanted) / {lot_bytes}) AS lots", "count(own) AS n_rows")
    lots = store(sizes.groupBy("source_id").agg(*counts).filter("lots > 0"))
    sources = sources.join(lots, "source_id", "semi")
    if not lots.filter("n_rows > 1").isEmpty():
        sources = store(sources.distinct())
    bundles = (
        nominated.join(lots, "source_id")
        .groupBy("source_id", F.expr("pmod(xxhash64(doc_id, text_hash, start), lots)"))
        .agg(
            *exprs("collect_set(struct(doc_id, text_hash, start, text)) AS candidates")
        )
    )
    return bundles.join(sources, "source_id").select("source_id", "text", "candidates")


def _align_with_sources(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Most lots are tiny, so neighbouring ones are hashed and matched together.
        lots = batch["candidates"]
        wanted = sizes_to_offsets(
            pc.binary_length(lots.flatten().field("text")).to_numpy()
        )
        sizes = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        sizes += wanted[sizes_to_offsets(lots.value_lengths().to_numpy())]
        for begin, stop in pairwise(run_offsets(sizes[:-1] // _BYTES_PER_BATCH)):
            yield from _align_candidate_batches(batch.slice(begin, stop - begin), rules)


def _align_candidate_batches(
    lots: pa.RecordBatch, rules: PassageRules
) -> list[pa.RecordBatch]:
    """The repeats that each row's candidates have of that row's source."""
    source_words = Words(lots["text"])
    source, source_first_words = source_words.shingles(rules.shingle_words)
    # With the number of its lot added, a shingle matches only within that lot.
    keys = source + source_words.text_of(source_first_words).astype(np.uint64)
    known, _, first_places = _min_by_hash(keys, np.arange(len(keys)))

    candidates = pa.Table.from_struct_array(lots["candidates"].flatten())
    words = Words(candidates["text"].combine_chunks())
    shingles, first_words = words.shingles(rules.shingle_words)
    row = words.text_of(first_words)
    lot = parent_indices(lots["candidates"])[row]
    wanted, number = _factorize_hashes(shingles + lot.astype(np.uint64))
    found = known.searchsorted(wanted)
    matching = (np.append(known, np.uint64(0))[found] == wanted)[number]

    suspects, _ = _find_candidate_spans(shingles, matching, row, rules)
    promising = np.bincount(row[suspects], minlength=len(candidates)) > 0
    here = np.flatnonzero(matching & promising[row])
    there = first_places[found[number[here]], 0]
    runs = [
        run
        for begin, stop in pairwise(run_offsets(row[here]).tolist())
        for run in _find_similar_runs(
            shingles, source, here[begin:stop], there[begin:stop], rules
        )
    ]
    if not runs:
        return []
    first, last = np.array(runs).T
    source_ids = lots["source_id"].to_numpy()[lot[first]]
    last_words = first_words[last] + rules.shingle_words - 1
    return _repeats(
        candidates, words, first_words[first], last_words, source_ids
    ).to_batches()


class _RemovedSpans:
    """The merged passages of some stretches, whose shingles have these `starts` and `ends`."""

    def __init__(self, passages: list[list], starts: np.ndarray, ends: np.ndarray):
        self._starts, self._ends = starts, ends
        spans = np.array([(-2, -1, _INT64_MAX), *passages], np.int64)
        self._start, self._end, self._source_id = spans.T.copy()

    def around(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The number, from 1 on, of the passage that has each run of shingles whole, or else 0."""
        number = self._start.searchsorted(self._starts[first], "right") - 1
        return number * (self._ends[last] <= self._end[number])

    def source_ids(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The source of the passage around each run; a run that is not cut gets the last id."""
        return self._source_id[self.around(first, last)]

    def open_shingles(self, step: int) -> np.ndarray:
        """A source must have one of these to cut more: they are uncut, or just across a gap."""
        is_open = np.ones(len(self._starts), bool)
        firsts = self._starts.searchsorted(self._start).tolist()
        stops = self._ends.searchsorted(self._end, "right").tolist()
        reach = {}
        for first, stop, lane in zip(
            firsts, stops, (self._start >> 32).tolist(), strict=True
        ):
            if first < stop:
                is_open[max(first, reach.get(lane, 0)) : stop] = False
                reach[lane] = stop + step
        return is_open

    def add(self, first: np.ndarray, last: np.ndarray, source_id: int) -> None:
        """Merge in runs of shingles that one source has."""
        starts = np.append(self._start, self._starts[first])
        source_ids = np.append(self._source_id, np.full(len(first), source_id))
        self._start, self._end = find_covered_intervals(
            starts, np.append(self._end, self._ends[last])
        )
        self._source_id = np.full(len(self._start), _INT64_MAX)
        number = np.searchsorted(self._start, starts, "right") - 1
        np.minimum.at(self._source_id, number, source_ids)


def _align_with_shards(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in (batch.slice(row, 1) for batch in batches for row in range(len(batch))):
        sources, candidates = (
            pa.Table.from_struct_array(tile[side].flatten())
            for side in ("sources", "candidates")
        )
        shelf = shelves.SourceShard(sources, rules.shingle_words)
        words = Words(candidates["text"].combine_chunks())
        shingles, first_words = words.shingles(rules.shingle_words)
        last_words = first_words + rules.shingle_words - 1
        spans, bounds = words.spans(first_words, last_words), first_words.searchsorted(
            words.bounds
        )
        at_once = max(1, min(_MATCHES_PER_BATCH // len(sources), CACHE_CHUNK_SIZE))
        runs = []
        for low, high in pairwise(run_offsets(bounds[:-1] // at_once)):
            begin, stop, some = (
                bounds[low],
                bounds[high],
                candidates.slice(low, high - low),
            )
            origins = (np.arange(len(some)) << 32) + some["start"].to_numpy()
            origin = origins.repeat(np.diff(bounds[low : high + 1]))
            own_spans = [at[begin:stop] + origin for at in spans]
            found = _find_additional_runs(
                _assign_lanes(some), shingles[begin:stop], own_spans, shelf, rules
            )
            runs += [
                (begin + first, begin + last, source_id)
                for first, last, source_id in found
            ]
        if runs:
            first, last, source_ids = np.array(runs, np.int64).T
            found = _repeats(
                candidates, words, first_words[first], last_words[last], source_ids
            )
            yield from found.to_batches()


def _assign_lanes(stretches: pa.Table) -> dict:
    """Each one's `holder`, and all their `windows` and `passages`, each stretch's on its lane."""

    def fields(column: str, start: str, end: str, label: str) -> dict[str, np.ndarray]:
        items = stretches[column].combine_chunks()
        lane = parent_indices(items) << 32
        flat = items.flatten()
        moved = {name: flat.field(name).to_numpy() + lane for name in (start, end)}
        return moved | {label: flat.field(label).to_numpy()}

    windows = fields("windows", "first", "stop", "min_hash")
    passages = fields("passages", "start", "end", "source_id")
    return {
        "holder": stretches["holder"].to_numpy(),
        "windows": pa.StructArray.from_arrays(list(windows.values()), list(windows)),
        "passages": np.column_stack(list(passages.values())).tolist(),
    }


def _find_additional_runs(
    stretches: dict,
    own: np.ndarray,
    spans: list,
    shelf: shelves.SourceShard,
    rules: PassageRules,
) -> Iterator[tuple[int, int, int]]:
    """First shingle, last shingle and source of the runs that a shelf adds to the stretches' cuts.

    Each stretch has a lane of its own on the number line, for its `spans`, passages and windows.
    """
    before = _RemovedSpans(stretches["passages"], *spans)
    lane = spans[0] >> 32
    cuts = copy(before)
    matches = _ShingleMatches(own, lane, shelf)
    earlier = (shelf.ids < np.reshape(stretches["holder"], (-1, 1))).ravel()
    useful = np.zeros_like(earlier)
    useful[matches.pairs_with(before.open_shingles(rules.longest_step))] = True
    colliding = shelf.colliding(
        stretches["windows"], useful & earlier, rules.min_collisions
    )
    for pairs in matches.laid_out(colliding):
        pieces = _find_pair_candidate_spans(pairs, matches.singles_before, shelf, rules)
        pieces = pieces[:, pairs.source_id[pieces[0]] < cuts.source_ids(*pieces[1:])]
        while pieces.size:
            pair, count = pieces[0, 0], pieces[0].searchsorted(pieces[0, 0], "right")
            is_cut = before.around(*pieces[1:, :count]).all()
            pieces = pieces[:, count:]
            places = pairs.places[pairs.bounds[pair] : pairs.bounds[pair + 1]]
            begin = pairs.first_shingle[pair]
            matching = places >= 0
            if is_cut:
                stretch = slice(begin, begin + len(places))
                first, last = _find_candidate_spans(
                    own[stretch], matching, lane[stretch], rules
                )
                if before.around(begin + first, begin + last).all():
                    continue
            here = matching.nonzero()[0]
            if runs := list(
                _find_similar_runs(
                    own, shelf.shingles, begin + here, places[here], rules
                )
            ):
                cuts.add(*np.array(runs).T, pairs.source_id[pair])
                yield from ((*run, pairs.source_id[pair]) for run in runs)
                pieces = pieces[
                    :, pairs.source_id[pieces[0]] < cuts.source_ids(*pieces[1:])
                ]


class _SourceSegmentPairs(NamedTuple):
    """Pairs of a source and a stretch, which begins at `first_shingle`.

    Within a pair's `bounds`, `places` has where on the shelf the source first has each of the
    stretch's shingles, or else -1.
    """

    source_id: np.ndarray
    first_shingle: np.ndarray
    bounds: np.ndarray
    places: np.ndarray


class _ShingleMatches:
    """The shingles that stretches share with a shelf. Pairs are numbered by `lane`, then source."""

    def __init__(self, own: np.ndarray, lane: np.ndarray, shelf: shelves.SourceShard):
        self._ids = shelf.ids
        self._bounds = sizes_to_offsets(np.bincount(lane))
        distinct, self._number = _factorize_hashes(own + lane.view(np.uint64))
        self.singles_before = sizes_to_offsets(_is_singleton(self._number))
        # Where a stretch repeats a shingle, one occurrence is looked up for all of them.
        places = np.arange(len(own))
        self._asked = np.empty(len(distinct), np.int64)
        self._asked[self._number] = places
        self._twins = (self._asked[self._number] != places).nonzero()[0]
        sizes, self._pair, self._there = shelf.matches(own[self._asked])
        self._pair += (lane[self._asked] * len(self._ids)).repeat(sizes)
        self._here = self._asked.repeat(sizes)

    def pairs_with(self, marked: np.ndarray) -> np.ndarray:
        """The pairs, with repeats, whose source has one of the stretch's `marked` shingles."""
        wanted = np.zeros_like(marked)
        wanted[self._asked[self._number[marked]]] = True
        return self._pair.compress(wanted[self._here])

    def laid_out(self, pairs: np.ndarray) -> Iterator[_SourceSegmentPairs]:
        """The ascending `pairs`, a bounded number of shingles at a time."""
        lanes, sources = np.divmod(pairs, len(self._ids))
        begins = self._bounds[lanes]
        stops = self._bounds[lanes + 1]
        for low, high in pairwise(
            run_offsets(sizes_to_offsets(stops - begins)[:-1] // _SHINGLES_PER_BATCH)
        ):
            begin, stop = begins[low:high], stops[low:high]
            bounds = sizes_to_offsets(stop - begin)
            offsets = np.full((len(self._bounds) - 1) * len(self._ids), _INT64_MAX)
            offsets[pairs[low:high]] = offset = bounds[:-1] - begin
            chosen = (offsets < _INT64_MAX)[self._pair].nonzero()[0]
            places = np.full(bounds[-1], -1, np.int32)
            places[offsets[self._pair[chosen]] + self._here[chosen]] = self._there[
                chosen
            ]

            first_twin = self._twins.searchsorted(begin)
            counts = self._twins.searchsorted(stop) - first_twin
            twin = self._twins[concat_ranges(first_twin, counts)]
            offset = offset.repeat(counts)
            places[offset + twin] = places[offset + self._asked[self._number[twin]]]
            yield _SourceSegmentPairs(
                self._ids[sources[low:high]], begin, bounds, places
            )


def _find_pair_candidate_spans(
    pairs: _SourceSegmentPairs,
    singles_before: np.ndarray,
    shelf: shelves.SourceShard,
    rules: PassageRules,
) -> np.ndarray:
    """Like `_suspects`, for each of the `pairs`: their numbers, firsts and lasts.

    `singles_before` counts, up to each shingle, those that their stretch has a single time.
    Where all of a source's matches are in order and in step, a run is compared with all that lies
    between its ends there. The source's own single shingles then count against a passage too.
    """
    first, last = _find_consecutive_runs(pairs.places, pairs.bounds)
    offsets = pairs.bounds[:-1] - pairs.first_shingle
    streaks = first.searchsorted(pairs.bounds)
    pair = np.arange(len(offsets)).repeat(np.diff(streaks))
    begins = streaks[:-1]
    there = pairs.places[first]
    previous = np.roll(pairs.places[last], 1)
    previous[begins] = there[begins] - 1
    shift, offset = there - first, offsets[pair]
    drift = np.maximum.reduceat(shift, begins) - np.minimum.reduceat(shift, begins)
    in_step = np.logical_and.reduceat(previous < there, begins)
    in_step &= drift <= rules.width * (1 - rules.similarity)
    misses = shelf.singles_before.take(there) - shelf.singles_before.take(previous + 1)
    misses *= in_step[pair]
    misses[1:] += (
        singles_before[(first - offset)[1:]] - singles_before[(last - offset)[:-1] + 1]
    )
    misses[begins] = 0
    first, last = _find_match_dense_spans(first, last, pair, misses.cumsum(), rules)
    pair = pairs.bounds.searchsorted(first, "right") - 1
    return np.array([pair, first - offsets[pair], last - offsets[pair]])


def _find_consecutive_runs(
    places: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of the runs of consecutive `places` that cross no `bounds`."""
    matching = places >= 0
    # Places rise by one within a streak, and stay at -1 between two streaks.
    apart = (places[1:] - places[:-1]) != matching[:-1]
    apart[bounds[1:-1] - 1] = True
    runs = breaks_to_offsets(apart, len(places))
    chosen = matching[runs[:-1]].nonzero()[0]
    return runs[chosen], runs[chosen + 1] - 1


def _find_similar_runs(
    own: np.ndarray,
    source: np.ndarray,
    here: np.ndarray,
    there: np.ndarray,
    rules: PassageRules,
) -> Iterator[tuple[int, int]]:
    """First and last shingles of the runs that are similar to a run of the source.

    own[here] equals source[there]. A run starts and ends on such a match, and is judged as a whole.
    It is then given in pieces, without its long gaps, so that a document's own words stay. One that
    fails is split at a long gap, or else where its matches are least in step, away from its ends
    so that the work stays n log n.
    """
    if len(here) < 2 or here[-1] - here[0] + 1 < rules.width:
        return
    shift, steps = there - here, here[1:] - here[:-1]
    jumps = steps + abs(shift[1:] - shift[:-1])
    if jumps.max() == 1 and rules.similarity <= 1:
        yield here.item(0), here.item(-1)
        return
    long_gaps = ((steps > rules.longest_step).nonzero()[0] + 1).tolist()
    ours = _AlignmentSide(own, here[0], here[-1])
    theirs = _AlignmentSide(source, there.min(), there.max())

    def similar_counterpart(begin: int, stop: int) -> tuple[int, int] | None:
        """Counts rule out most runs, so that sets are built only for the few that may pass."""
        run = (here.item(begin), here.item(stop - 1))
        matches = stop - begin
        unmatched = ours.least_distinct(*run) - matches
        if matches / max(unmatched + matches, 1) < rules.similarity:
            return None
        leeway = (run[1] - run[0] + 1) * (1 - rules.similarity)
        for low, high in _find_source_runs(
            there[begin:stop], shift[begin:stop], leeway
        ):
            at_most = matches / max(unmatched + theirs.least_distinct(low, high), 1)
            may_pass = min(at_most, (high - low + 1) / rules.width) >= rules.similarity
            if (
                may_pass
                and _jaccard(ours.run(*run), theirs.run(low, high)) >= rules.similarity
            ):
                return low, high
        return None

    pending = [(0, len(here)), *_find_dense_ranges(here, there, rules)]
    judged = set()
    while pending:
        begin, stop = pending.pop()
        if (
            here.item(stop - 1) - here.item(begin) + 1 < rules.width
            or (begin, stop) in judged
        ):
            continue
        judged.add((begin, stop))
        gaps = long_gaps[bisect_right(long_gaps, begin) : bisect_left(long_gaps, stop)]
        if counterpart := similar_counterpart(begin, stop):
            low, high = counterpart
            for start, end in pairwise([begin, *gaps, stop]):
                if any(low <= place <= high for place in there[start:end]):
                    yield here.item(start), here.item(end - 1)
                else:
                    pending.append((start, end))
        else:
            splits = gaps or range(begin + 1, stop)
            splits = splits[len(splits) // 8 : len(splits) - len(splits) // 8]
            if gaps:
                split = max(splits, key=lambda match: jumps.item(match - 1))
            else:
                split = splits[jumps[splits.start - 1 : splits.stop - 1].argmax()]
            pending += [(begin, split), (split, stop)]


def _find_source_runs(
    there: np.ndarray, shift: np.ndarray, leeway: float
) -> list[tuple[int, int]]:
    """The runs of the source that matches may stand for: that of those in step, and end to end."""
    shifts = shift.copy()
    shifts.sort()
    usual = shifts.item(len(shift) // 2)
    strays = max(usual - shifts.item(0), shifts.item(-1) - usual) > leeway
    in_step = there[abs(shift - usual) <= leeway] if strays else there
    extremes = in_step.item(in_step.argmin()), in_step.item(in_step.argmax())
    return sorted({extremes, (there.item(0), there.item(-1))})


class _AlignmentSide:
    """The shingles of one of two aligned texts, whose runs lie between `first` and `last`."""

    def __init__(self, shingles: np.ndarray, first: int, last: int):
        self._shingles, self._repeats = shingles, []
        within = shingles[first : last + 1]
        ordered = np.sort(within)
        if np.count_nonzero(ordered[1:] == ordered[:-1]):
            repeated = np.ones(len(within), bool)
            repeated[
                np.minimum.reduceat(within.argsort(), run_offsets(ordered)[:-1])
            ] = False
            self._repeats = (repeated.nonzero()[0] + first).tolist()

    def least_distinct(self, first: int, last: int) -> int:
        """A lower bound on the size of a run's set: its shingles that occur for the first time."""
        repeats = bisect_right(self._repeats, last) - bisect_left(self._repeats, first)
        return last - first + 1 - repeats

    def run(self, first: int, last: int) -> set[int]:
        """The distinct shingles of a run."""
        return set(self._shingles[first : last + 1].tolist())


def _jaccard(one: set[int], other: set[int]) -> float:
    common = len(one & other)
    return common / (len(one) + len(other) - common)


def _find_dense_ranges(
    here: np.ndarray, there: np.ndarray, rules: PassageRules
) -> Iterator[tuple[int, int]]:
    """A few half-open ranges of matches that cover all those that are dense enough on both sides.

    m matches over a and b shingles have a Jaccard of m / (a + b - m). That this reaches the
    threshold is linear in the three counts, so one running balance decides it for any range.
    """
    spanned = here - here[0]
    spanned[1:] += abs(there[1:] - there[:-1]).cumsum()
    balance = (1 + rules.similarity) * np.arange(len(here)) - rules.similarity * spanned
    begins, stops = _find_balanced_ranges(
        (here, here), (balance, balance), rules, slack=1e-9
    )
    further = run_offsets(np.maximum.accumulate(stops))[:-1]
    begins = begins[further].tolist()
    stops = stops[further].tolist()
    chosen = 0
    while chosen < len(begins):
        yield begins[chosen], stops[chosen]
        chosen = max(chosen + 1, bisect_left(begins, stops[chosen]) - 1)


def _find_balanced_ranges(
    places: tuple, balances: tuple, rules: PassageRules, slack: float
) -> tuple[np.ndarray, np.ndarray]:
    """From each streak, the longest half-open range that keeps its balance, if that is a passage.

    `places` and `balances` are those of the first and of the last match of each streak. The `slack`
    keeps rounding from losing a range that is just at the threshold.
    """
    (first, last), (opening, closing) = places, balances
    best_ahead = np.maximum.accumulate(closing[::-1])[::-1]
    stops = (-best_ahead).searchsorted(1 - rules.similarity - opening + slack, "right")
    begins = (last[stops - 1] - first >= rules.width - 1).nonzero()[0]
    return begins, stops[begins]
