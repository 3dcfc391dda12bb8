"""Parse landed responses from the paginated JSON API into typed records inside the JVM.

A page is valid if its status is 200 and its body is a complete JSON array of objects. A malformed
value never drops a record, and an invalid page never fails a load: both are reported as rejects.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from civicline.functions.sql import exprs, literal, is_in
from civicline.operators.merge import get_latest_per_key
from civicline.schema import DOUBLE, KEY, SOURCE_FIELDS, TIME
from civicline.scratch import materialize

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_TIMESTAMP = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_TYPE_PATTERNS = {TIME: _TIMESTAMP, DOUBLE: _NUMBER}
_TYPED_FIELDS = [
    name for name, data_type in SOURCE_FIELDS.items() if data_type in _TYPE_PATTERNS
]

# Parsing records as string maps is lossy in two cases: Spark normalizes some numbers (1.50 becomes
# 1.5), and a string that starts with a brace looks like a nested object. In the rare pages that
# contain such values, they are rewritten as marker-prefixed strings before parsing. The marker
# starts with a Unicode noncharacter; any already in the body are escaped first and restored later.
_ESCAPE = "\ufdd0"
_VERBATIM_MARK = f"{_ESCAPE}v"
_OWN_ESCAPE = f"{_ESCAPE}e"
_JSON_ENCODED_ESCAPE = r"\\u[fF][dD][dD]0"
_ANY_ESCAPE = rf"{_ESCAPE}|(?<!\\)(?:\\\\)*+{_JSON_ENCODED_ESCAPE}"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_ROUND_TRIP_NUMBER = r"(?:0|-?[1-9]\d*|-?[1-9]\d{0,6}\.\d{0,7}[1-9])[\s,}\]]"
_LOSSY_VALUE = rf'\s*+(?:(?=[-\d])(?!{_ROUND_TRIP_NUMBER})|"(?:\{{|\\u007[bB]))'
_MAY_CONTAIN_LOSSY_VALUE = rf'"\s*+:(?:\s*+\[|{_LOSSY_VALUE})'
_UP_TO_LOSSY_VALUE = (
    rf'\G((?:"{_STRING_CONTENT}"|[^":,\[]++|[:,\[](?!{_LOSSY_VALUE}))*+[:,\[]\s*+)'
    rf'(?:({_NUMBER})(?=\s*+[,}}\]])|"({_STRING_CONTENT})")'
)

# Spark ignores trailing text after a JSON value. To detect it, wrap the body in a two-element
# envelope: the end marker is parsed as the second element only if the body is exactly one value.
_ENVELOPE_SCHEMA = "parts array<array<map<string, string>>>, unparsed string"
_BEFORE_BODY = '{"parts":['
_AFTER_BODY = f',[{{"end":"{_VERBATIM_MARK}"}}]]}}'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'unparsed')"
)

_PAGE_COLUMNS = (
    "page_id",
    "fetch_id",
    "load_id",
    "fetched_at",
    "page_offset",
    "page_limit",
)


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page into `records` (string maps) if valid, or `fault` and `bad_body` if not.

    If `marked` is true, the records may contain markers, which `_unescape_value_sql` removes.
    """
    needs_markers = f"""body RLIKE {literal(_MAY_CONTAIN_LOSSY_VALUE)}
                      OR contains(body, {literal(_ESCAPE)})
                      OR body RLIKE {literal(_JSON_ENCODED_ESCAPE)}"""
    escaped_sql = f"regexp_replace(body, {literal(_ANY_ESCAPE)}, '$0{_OWN_ESCAPE[1:]}')"
    replacement = literal(f'$1"{_VERBATIM_MARK}$2$3"')
    marked_sql = (
        f"regexp_replace({escaped_sql}, {literal(_UP_TO_LOSSY_VALUE)}, {replacement})"
    )
    body_sql = f"IF(marked, {marked_sql}, body)"
    envelope_sql = (
        f"concat({literal(_BEFORE_BODY)}, {body_sql}, {literal(_AFTER_BODY)})"
    )
    parsed_sql = f"from_json(IF(http_status = 200, {envelope_sql}, NULL), '{_ENVELOPE_SCHEMA}', {_STRICT_JSON_OPTIONS})"
    is_valid = f"""unparsed IS NULL AND size(parts) = 2
                  AND get(parts[1], 0)['end'] = {literal(_VERBATIM_MARK)}
                  AND forall(parts[0], item -> item IS NOT NULL)"""
    # Parse inside a generator so it runs once; with an alias, every filter would re-evaluate it.
    flagged_df = _repartition_if_small(pages_df).selectExpr(
        "*", f"{needs_markers} AS marked"
    )
    parsed_df = flagged_df.selectExpr("*", f"inline(array({parsed_sql}))")
    return parsed_df.selectExpr(
        *_PAGE_COLUMNS,
        "marked",
        f"IF({is_valid}, parts[0], NULL) AS records",
        f"IF({is_valid}, NULL, body) AS bad_body",
        f"""CASE WHEN {is_valid} THEN NULL
                 WHEN http_status = 200 THEN 'bad_body'
                 ELSE 'http_error' END AS fault""",
    )


def explode_page_entries(pages_df: DataFrame) -> DataFrame:
    """Return one row per record, plus one with a null `record_no` per invalid or empty page.

    Each entry has the page metadata, the typed source fields, the page's `fault`, any `malformed`
    values, any `undeclared` fields as flattened `name` and `text` pairs and, if validation
    failed, the `raw_content`. A load derives all its outputs from this DataFrame so that each
    body is parsed only once.
    """
    entries_df = (
        parse_pages(pages_df)
        .selectExpr(
            *_PAGE_COLUMNS,
            "fault",
            "bad_body",
            "marked",
            "posexplode_outer(records) AS (record_no, record)",
        )
        .selectExpr("*", f"{_unescape_record_sql('record')} AS plain")
    )
    text_df = entries_df.selectExpr(
        "*", *(f"plain['{name}'] AS {name}_text" for name in SOURCE_FIELDS)
    )
    typed_df = text_df.selectExpr(
        "*", *(f"{_cast_field_sql(name)} AS {name}" for name in SOURCE_FIELDS)
    )

    is_malformed = {
        name: f"{name} IS NULL AND {name}_text IS NOT NULL" for name in _TYPED_FIELDS
    }
    malformed_sql = ", ".join(
        f"IF({condition}, struct('{name}' AS field_name, {name}_text AS raw_value), NULL)"
        for name, condition in is_malformed.items()
    )
    is_rejected = " OR ".join([f"{KEY} IS NULL", *is_malformed.values()])
    undeclared_sql = (
        f"map_filter(record, (name, text) -> NOT {is_in('name', SOURCE_FIELDS)})"
    )
    return typed_df.selectExpr(
        *_PAGE_COLUMNS,
        "fault",
        "record_no",
        *SOURCE_FIELDS,
        f"array_compact(array({malformed_sql})) AS malformed",
        f"{_flatten_members_sql(undeclared_sql)} AS undeclared",
        f"""CASE WHEN record IS NULL THEN bad_body
                 WHEN {is_rejected} THEN {_unescape_value_sql("to_json(record)")} END AS raw_content""",
    )


def select_typed_records(entries_df: DataFrame) -> DataFrame:
    """Return all records from valid pages in their declared types; malformed values are null."""
    return entries_df.filter("record_no IS NOT NULL").selectExpr(
        "page_id", "record_no", "load_id", *SOURCE_FIELDS
    )


def rejects(entries_df: DataFrame) -> DataFrame:
    """Return one row per failed HTTP request, invalid body, null key and malformed value."""
    page_error_sql = _field_error_sql("string(NULL)", "fault")
    null_key_sql = _field_error_sql(literal(KEY), "'null_key'")
    malformed_sql = _field_error_sql("bad.field_name", "'malformed'", "bad.raw_value")
    errors_sql = f"""CASE WHEN fault IS NOT NULL THEN array({page_error_sql})
                        ELSE concat(IF({KEY} IS NULL, array({null_key_sql}), array()),
                                    transform(malformed, bad -> {malformed_sql})) END"""
    return entries_df.filter("fault IS NOT NULL OR record_no IS NOT NULL").selectExpr(
        "page_id", "record_no", f"inline({errors_sql})", "load_id", "raw_content"
    )


def gaps(entries_df: DataFrame) -> DataFrame:
    """Return the offsets in each fetch that were requested but never returned a valid page."""
    attempts = entries_df.filter("coalesce(record_no, 0) = 0").groupBy(
        "fetch_id", "page_offset"
    )
    return (
        attempts.agg(*exprs("every(fault IS NOT NULL) AS is_gap"))
        .filter("is_gap")
        .drop("is_gap")
    )


def parse_text_fields(pages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse pages, keeping only `fields` as strings in `records`, and materialize for reuse."""
    projection_sql = ", ".join(f"plain[{literal(name)}] AS {name}" for name in fields)
    unescaped_sql = f"transform(records, record -> {_unescape_record_sql('record')})"
    return materialize(
        parse_pages(pages_df).selectExpr(
            *_PAGE_COLUMNS,
            "fault",
            f"transform({unescaped_sql}, plain -> struct({projection_sql})) AS records",
        )
    )


def select_effective_pages(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate `parse_text_fields` output to the latest valid page per fetch and offset.

    Pages after a fetch's first empty page are dropped. Pages are never collected into one group
    per fetch, since a single fetch may account for most of a load.
    """
    valid_df = parsed_df.filter("fault IS NULL")
    latest_df = get_latest_per_key(valid_df, ["fetch_id", "page_offset"], ["page_id"])
    end_offsets_df = (
        latest_df.filter("size(records) = 0")
        .groupBy("fetch_id")
        .agg(*exprs("min(page_offset) AS end_offset"))
    )
    return latest_df.join(materialize(end_offsets_df), "fetch_id", "left").filter(
        "end_offset IS NULL OR page_offset <= end_offset"
    )


def scan_fetches(
    pages_df: DataFrame, fields: Sequence[str] = tuple(SOURCE_FIELDS)
) -> DataFrame:
    """Return each fetch's records as raw strings, skipping failed and duplicate HTTP requests."""
    return (
        select_effective_pages(parse_text_fields(pages_df, fields))
        .selectExpr("*", "posexplode(records) AS (record_no, record)")
        .selectExpr("fetch_id", "page_offset", "record_no", "page_id", "record.*")
    )


def _repartition_if_small(pages_df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores; leave large or streaming inputs unchanged.

    JSON compresses so well that a single row group can take minutes to parse.
    """
    num_cores = pages_df.sparkSession.sparkContext.defaultParallelism
    if pages_df.isStreaming or pages_df.rdd.getNumPartitions() > 2 * num_cores:
        return pages_df
    return pages_df.repartition(num_cores, "page_id")


def _unescape_value_sql(value_sql: str) -> str:
    """Build SQL that removes markers and escaping from a parsed name, value or JSON string."""
    marker_pattern = literal(f'"{_VERBATIM_MARK}({_NUMBER})"|{_VERBATIM_MARK}')
    unmarked_sql = f"regexp_replace({value_sql}, {marker_pattern}, '$1')"
    unescaped_sql = (
        f"replace({unmarked_sql}, {literal(_OWN_ESCAPE)}, {literal(_ESCAPE)})"
    )
    return (
        f"IF(contains({value_sql}, {literal(_ESCAPE)}), {unescaped_sql}, {value_sql})"
    )


def _unescape_record_sql(record_sql: str) -> str:
    unescaped_sql = (
        f"transform_values({record_sql}, (name, text) -> {_unescape_value_sql('text')})"
    )
    return f"IF(marked, {unescaped_sql}, {record_sql})"


def _flatten_members_sql(members_sql: str) -> str:
    """Build SQL that flattens a map of arbitrarily nested members into `name` and `text` pairs."""
    children_sql = """transform(map_entries(from_json(member.value, 'map<string, string>')),
        child -> struct(concat(member.key, '__', child.key) AS key, child.value AS value))"""
    flatten_level_sql = f"""flatten(transform(found,
        member -> IF(startswith(member.value, '{{'), {children_sql}, array(member))))"""
    # The number of opening braces is an upper bound on the nesting depth.
    max_depth_sql = "IF(startswith(top.value, '{'), regexp_count(top.value, '[{]'), 0)"
    leaves_sql = f"aggregate(array_repeat(0, {max_depth_sql}), array(top), (found, level) -> {flatten_level_sql})"
    pair_sql = f"struct({_unescape_value_sql('leaf.key')} AS name, {_unescape_value_sql('leaf.value')} AS text)"
    return f"transform(flatten(transform(map_entries({members_sql}), top -> {leaves_sql})), leaf -> {pair_sql})"


def _cast_field_sql(name: str) -> str:
    data_type = SOURCE_FIELDS[name]
    if data_type not in _TYPE_PATTERNS:
        return f"{name}_text"
    # A cast alone is too permissive: it accepts values such as a bare year, padded text or NaN.
    pattern = literal(rf"\A{_TYPE_PATTERNS[data_type]}\z")
    return f"IF({name}_text RLIKE {pattern}, try_cast({name}_text AS {data_type.simpleString()}), NULL)"


def _field_error_sql(
    field_name: str, reason: str, raw_value: str = "string(NULL)"
) -> str:
    return f"struct({field_name} AS field_name, {reason} AS reason, {raw_value} AS raw_value)"
