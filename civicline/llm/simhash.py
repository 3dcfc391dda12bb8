"""SimHash fingerprints, and all pairs of them within a Hamming radius.

Every term's hash votes on each of 64 bits with the term's weight (Charikar, 2002). Fingerprints
that differ in few bits agree on most of their blocks of bits, so one table per choice of blocks
finds them by equality (Manku, Jain and Das Sarma, 2007). Only built-in functions are used.
"""

from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicline.functions.sql import exprs
from civicline.llm.corpus import with_non_inlined_columns, select_text, split_words
from civicline.llm.ranges import long_array_literal
from civicline.llm.stars import find_connected_components
from civicline.scratch import Materializer, materialize_large, workspace

BITS = 64
RADIUS = 3
BLOCKS = 6

# A word weighs its length, as long words are the rare ones, but no single word should decide.
_MAX_WEIGHT = 12
# A crowded bucket is searched in tiles of about this many fingerprints.
TILE_SIZE = 512


def compute_fingerprints(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per input row: `doc_id`, the small columns `keep`, `fingerprint` and `n_terms`.

    Terms are the distinct lower-cased words of the whole text. A tied vote gives a 0 bit, so a
    null or blank text has the fingerprint 0. Null and repeated ids are passed on, other columns
    are ignored, and an empty table gives no rows.
    """
    label = ", ".join(["bigint(doc_id) AS doc_id", *(f"`{name}`" for name in keep)])
    terms = (
        select_text(docs, f"struct({label}) AS label")
        .selectExpr(
            "label",
            "xxhash64(text) AS text_hash",
            f"{split_words('lower(text)')} AS words",
        )
        .selectExpr("*", "posexplode_outer(array_distinct(words)) AS (place, term)")
        .selectExpr(
            "*",
            "xxhash64(term) AS hash",
            f"least(length(term), {_MAX_WEIGHT}) AS weight",
        )
    )
    # A text's terms never leave its task: the partial aggregate turns them into one row of votes.
    ayes = [f"sum((shiftright(hash, {bit}) & 1) * weight)" for bit in range(BITS)]
    votes = terms.groupBy("label", "text_hash").agg(
        *exprs(
            f"array({', '.join(ayes)}) AS ayes",
            "sum(weight) AS turnout",
            "coalesce(max(place) + 1, 0L) AS n_terms",
            "count_if(coalesce(place, 0) = 0) AS copies",
        )
    )
    set_bits = (
        "transform(ayes, (aye, bit) -> IF(2 * aye > turnout, shiftleft(1L, bit), 0L))"
    )
    fingerprint = (
        f"IF(n_terms = 0, 0L, aggregate({set_bits}, 0L, (bits, bit) -> bits | bit))"
    )
    each_row = votes.selectExpr("*", "explode(sequence(1, copies)) AS copy")
    return each_row.selectExpr("label.*", f"{fingerprint} AS fingerprint", "n_terms")


def hamming_similarity(one: str, other: str) -> str:
    """SQL for the share of bits on which two fingerprints agree; about a half by chance."""
    return f"(1 - bit_count({one} ^ {other}) / {BITS}D)"


def cluster_fingerprints(
    prints: DataFrame,
    radius: int = RADIUS,
    blocks: int = BLOCKS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """The rows of `fingerprints` with their `class_id` and `n_links`; store them first.

    Two rows link when their fingerprints differ in at most `radius` bits. `n_links` counts all of
    a row's links, and `class_id` is the smallest id that it reaches through them, or its own. Rows
    without terms link to nothing, and repeated rows link to each other. The class of rows that all
    lack an id is null. More `blocks` give more tables with emptier buckets, and the same result.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(f"need 0 <= radius < blocks <= {BITS}")
    with workspace(prints.sparkSession) as store:
        points = store(
            prints.filter("n_terms > 0")
            .groupBy("fingerprint")
            .agg(*exprs("count(*) AS copies", "min(doc_id) AS first_id"))
        )
        found = store(
            _find_neighbours(
                points, radius, _build_table_masks(radius, blocks), tile_size, store
            )
        )
        roots = find_connected_components(
            found.selectExpr("fingerprint", "explode(anchors)"), store
        )
        points = store(
            points.join(found, "fingerprint", "left")
            .join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
            .selectExpr(
                *("fingerprint", "first_id", "coalesce(root, fingerprint) AS root"),
                "copies - 1 + coalesce(near_rows, 0) AS n_links",
            )
        )
        names = store(points.groupBy("root").agg(*exprs("min(first_id) AS class_id")))
        classes = materialize_large(points.join(names, "root").drop("root", "first_id"))
    linkable = F.expr("print.fingerprint = fingerprint AND print.n_terms > 0")
    return (
        prints.drop("class_id", "n_links")
        .selectExpr("struct(*) AS print")
        .join(classes, linkable, "left")
        .selectExpr(
            "print.*",
            "coalesce(class_id, print.doc_id) AS class_id",
            "coalesce(n_links, 0) AS n_links",
        )
    )


def find_near_duplicates(
    docs: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS
) -> DataFrame:
    """`near_classes` of the `fingerprints` of documents."""
    return cluster_fingerprints(
        materialize_large(compute_fingerprints(docs)), radius, blocks
    )


def _build_table_masks(radius: int, blocks: int) -> list[int]:
    """Each table's leading blocks. Masking them groups as moving them to the front would sort."""
    edges = [BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(edges)]
    masks = map(sum, combinations(block_masks, blocks - radius))
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def _find_neighbours(
    points: DataFrame,
    radius: int,
    masks: list[int],
    tile_size: int,
    store: Materializer,
) -> DataFrame:
    """Per fingerprint with neighbours: their `near_rows`, and a few smaller ones as `anchors`.

    Pairs are counted in the first table that has them and never become rows. A smaller neighbour
    is left out of the anchors only if it is itself near one, so classes stay connected.
    """
    entries = points.selectExpr(
        "fingerprint",
        "copies",
        f"posexplode({long_array_literal(masks)}) AS (table_no, mask)",
    ).selectExpr("fingerprint", "copies", "table_no", "fingerprint & mask AS bucket")
    key = ["table_no", "bucket"]
    shared = store(entries.groupBy(*key).count().filter("count > 1"))
    entries = store(
        entries.join(shared, key).selectExpr(
            "*", f"int(ceil(count / {tile_size})) AS tiles"
        )
    )
    tiles = (
        entries.selectExpr("*", "pmod(hash(fingerprint), tiles) AS tile")
        .groupBy(*key, "tile")
        .agg(*exprs("collect_list(struct(fingerprint AS bits, copies)) AS members"))
    )
    probes = entries.selectExpr(
        *key, "fingerprint", "explode(sequence(0, tiles - 1)) AS tile"
    )
    difference = "(other.bits ^ fingerprint)"
    seen = f"exists(slice({long_array_literal(masks)}, 1, table_no), mask -> {difference} & mask = 0)"
    is_near = f"bit_count({difference}) BETWEEN 1 AND {radius} AND NOT {seen}"
    met = probes.join(tiles, [*key, "tile"])
    smaller = "filter(near.bits, bits -> bits < fingerprint)"
    return (
        with_non_inlined_columns(met, near=f"filter(members, other -> {is_near})")
        .filter("size(near) > 0")
        .selectExpr(
            "fingerprint",
            "aggregate(near.copies, 0L, (total, count) -> total + count) AS near_rows",
            f"{_select_anchors(smaller, radius)} AS anchors",
        )
        .groupBy("fingerprint")
        .agg(
            *exprs(
                "sum(near_rows) AS near_rows",
                "flatten(collect_list(anchors)) AS anchors",
            )
        )
        .withColumn("anchors", F.expr(_select_anchors("anchors", radius)))
    )


def _select_anchors(candidates: str, radius: int) -> str:
    """SQL that thins out fingerprints, least first, so that each is near one that stays."""
    reached = f"exists(kept, anchor -> bit_count(anchor ^ bits) <= {radius})"
    step = f"(kept, bits) -> IF({reached}, kept, array_append(kept, bits))"
    return f"aggregate(sort_array({candidates}), {long_array_literal([])}, {step})"
