"""Tests for parsing landed API pages. Malformed response bodies are intentional."""

import json
import random
from collections import Counter

from civicline.analytics.load_audits import load_summary, audit_pagination
from civicline.plans.loads import append_pages, load_pages
from civicline.sources import drift
from civicline.sources.pages import (
    explode_page_entries,
    parse_pages,
    rejects,
    scan_fetches,
    select_typed_records,
)
from civicline.sources.tables import Table
from tests.builders import (
    AS_OF,
    parse_utc,
    collect_multiset,
    collect_as_map,
    make_pages_df,
    make_raw_df,
    collect_records,
    collect_tuples,
)


def make_entries_df(spark, *bodies):
    return explode_page_entries(
        make_pages_df(spark, [{"body": body} for body in bodies])
    )


def is_valid_page(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return False
    return isinstance(parsed, list) and all(isinstance(item, dict) for item in parsed)


def test_page_is_valid_iff_body_is_strict_json_array_of_objects(spark):
    bodies = [
        *(
            "[]",
            " [ ]\n",
            "[{}]",
            '[{"a":1,"a":2}]',
            "",
            "null",
            "{}",
            '{"a":[{}]}',
            "[null]",
        ),
        *(
            "[1]",
            '[""]',
            "[[]]",
            '[{},"x"]',
            "[{}] x",
            "[{}][]",
            "[{}],[]",
            "[{}]}",
            "[{},]",
        ),
        *(
            "[{'a':1}]",
            '[{"a":NaN}]',
            '[{"a":01}]',
            '[{"a":1.}]',
            '[{"a":"\n"}]',
            '[{"a":tru}]',
        ),
        *('[],"more":[]', '[],"end_of_page":true}'),
    ]
    rng = random.Random(1)
    valid_body = (
        '[{"a":"x\\"y","b":-1.50e3,"c":{"d":[1,{"e":null}]}},{"f":true,"g":"{: 2.0,"}]'
    )
    for _ in range(600):
        position = rng.randrange(len(valid_body))
        replacement = rng.choice(["", *'[]{}",:\\0e-. '])
        bodies.append(
            valid_body[:position]
            + replacement
            + valid_body[position + rng.choice((0, 1, 2, 200)) :]
        )

    pages = make_pages_df(spark, [{"body": body} for body in bodies])
    faults = collect_as_map(parse_pages(pages), "page_id", "fault")
    assert [
        body
        for n, body in enumerate(bodies)
        if (faults[n] is None) != is_valid_page(body)
    ] == []


def test_timestamps_must_match_strict_format(spark):
    expected = {
        "2025-07-04T11:56:07": parse_utc("2025-07-04 11:56:07"),
        "2025-07-04T11:56:07.5": parse_utc("2025-07-04 11:56:07.500"),
        "2024-02-29T00:00:00.000001": parse_utc("2024-02-29 00:00:00.000001"),
        **dict.fromkeys(
            ("", "2025", "2025-07-04", "2025-07-04 11:56:07", "2025-02-30T00:00:00")
        ),
        **dict.fromkeys(
            ("2025-07-04T24:00:00", "2025-07-04T11:56:60", "2025-07-04T11:56:07Z")
        ),
        **dict.fromkeys(
            ("2025-07-04T11:56:07.1234567", "2025-07-04T11:56:07\n", 1751630167)
        ),
    }
    entries = make_entries_df(
        spark, [{"due_date": text, "city": "kept"} for text in expected]
    )
    records = select_typed_records(entries).orderBy("record_no")
    assert collect_tuples(records, "due_date", "city") == [
        (timestamp, "kept") for timestamp in expected.values()
    ]


def test_coordinates_must_be_quoted_or_unquoted_json_numbers(spark):
    valid = ["40.5", "40.50", '"40.5"', '"4.05e1"']
    malformed = ['"NaN"', '" 40.5"', '"+1"', '"1d"', "true", '""']
    body = (
        "[" + ",".join(f'{{"latitude": {value}}}' for value in valid + malformed) + "]"
    )
    records = select_typed_records(make_entries_df(spark, body)).orderBy("record_no")
    assert collect_tuples(records, "latitude") == [(40.5,)] * len(valid) + [
        (None,)
    ] * len(malformed)


def test_string_fields_are_preserved_verbatim(spark):
    body = r"""[{"unique_key": 70012, "incident_zip": "00083", "bbl": 1.50, "agency": "",
                 "city": " café\t", "descriptor": "{\"a\": 1.50}", "status": ": 2.0,",
                 "BOROUGH": "QUEENS", "agency_name": null}]"""
    (record,) = collect_records(
        select_typed_records(make_entries_df(spark, body)).drop("page_id", "record_no")
    )
    assert {name: value for name, value in record.items() if value is not None} == {
        "load_id": "paged",
        "unique_key": "70012",
        "incident_zip": "00083",
        "bbl": "1.50",
        "agency": "",
        "city": " café\t",
        "descriptor": '{"a": 1.50}',
        "status": ": 2.0,",
    }


def test_long_string_is_not_truncated(spark):
    description = 'line "one"\n\\' * 40_000
    body = f'[{{"resolution_description": {json.dumps(description)}, "bbl": 1e3}}]'
    records = select_typed_records(make_entries_df(spark, body))
    assert collect_tuples(records, "resolution_description", "bbl") == [
        (description, "1e3")
    ]


def test_rejects_include_reason_and_raw_content(spark):
    record = {"latitude": "x", "due_date": ""}
    pages = [
        {"body": "[]", "http_status": 500},
        {"body": None, "http_status": None},
        {"body": "[{"},
        {"body": []},
        {"body": [{"unique_key": "1"}, record]},
    ]
    content = json.dumps(record, separators=(",", ":"))
    assert collect_multiset(
        rejects(explode_page_entries(make_pages_df(spark, pages))).drop("load_id")
    ) == Counter(
        [
            (0, None, None, "http_error", None, "[]"),
            (1, None, None, "http_error", None, None),
            (2, None, None, "bad_body", None, "[{"),
            (4, 1, "unique_key", "null_key", None, content),
            (4, 1, "due_date", "malformed", "", content),
            (4, 1, "latitude", "malformed", "x", content),
        ]
    )


def make_key_records(*keys):
    return [{"unique_key": key} for key in keys]


FETCHES = [
    {"fetch_id": 1, "page_offset": 0, "body": make_key_records(90, 91)},
    {"fetch_id": 1, "page_offset": 0, "body": make_key_records(1, 2)},
    {"fetch_id": 1, "page_offset": 0, "body": "[]", "http_status": 503},
    {"fetch_id": 1, "page_offset": 2, "body": []},
    {"fetch_id": 1, "page_offset": 2, "body": make_key_records("2", None)},
    {"fetch_id": 1, "page_offset": 4, "body": []},
    {"fetch_id": 1, "page_offset": 6, "body": make_key_records(92)},
    {"fetch_id": 2, "page_offset": 0, "body": make_key_records(3, 4)},
    {"fetch_id": 2, "page_offset": 4, "body": []},
    {"fetch_id": 3, "page_offset": 0, "body": make_key_records(5)},
    {"fetch_id": 4, "page_offset": 0, "body": "[{", "load_id": "broken"},
]


def test_fetch_uses_last_successful_response_per_offset_and_stops_at_empty_page(spark):
    records = scan_fetches(make_pages_df(spark, FETCHES)).orderBy(
        "page_id", "record_no"
    )
    assert [key for (key,) in collect_tuples(records, "unique_key")] == [
        "1",
        "2",
        "2",
        None,
        "3",
        "4",
        "5",
    ]


def test_pagination_audit_detects_gaps_duplicates_and_incomplete_fetches(spark):
    assert collect_tuples(
        audit_pagination(make_pages_df(spark, FETCHES)).orderBy("fetch_id")
    ) == [
        (1, 7, 1, 4, 1, True),
        (2, 2, 0, 2, 0, False),
        (3, 1, 0, 1, 0, False),
        (4, 1, 1, 0, 0, False),
    ]


def test_load_fails_only_if_an_offset_never_succeeded(spark):
    statuses = collect_as_map(
        load_summary(make_pages_df(spark, FETCHES)), "load_id", "status"
    )
    assert statuses == {"paged": "completed", "broken": "failed"}


def test_undeclared_fields_trigger_schema_evolution(spark, tmp_path):
    body = r"""[
        {"unique_key": "1", "crew": "007", "fee": 1.50, "huge": 1E400, "zero": -0, "on": true,
         "tags": [1, {"size": 2.50}, "x"], "quoted": "{\"a\": 1}", "nothing": null,
         "a": {"b": {"c": {"d": {"e": {"f": 0.0}}}}, "empty": {}}},
        {"crew": {"lead": "Sam"}, "a__b": "flat", "Crew": "cased", "load_id": "taken",
         "odd `name`. ${x}": "kept"},
        {"a": {"b": "nested"}, "crew": " {\"lead\": \"text\"}"}]"""
    table = Table(spark, str(tmp_path))
    table.replace(make_raw_df(spark, [{}]))
    declared_dtypes = table.read().dtypes

    fields = append_pages(table, make_pages_df(spark, [{"body": body}]))

    evolved = table.read()
    assert evolved.dtypes[: len(declared_dtypes)] == declared_dtypes
    assert collect_tuples(evolved.filter("load_id = 'old'"), "crew", "nothing") == [
        (None, None)
    ]
    assert set(
        collect_multiset(
            drift.unpivot_undeclared_fields(evolved, fields, ["record_no"])
        )
    ) == {
        (0, "crew", "007"),
        (0, "fee", "1.50"),
        (0, "huge", "1E400"),
        (0, "zero", "-0"),
        (0, "on", "true"),
        (0, "tags", '[1,{"size":2.50},"x"]'),
        (0, "quoted", '{"a": 1}'),
        (0, "a__b__c__d__e__f", "0.0"),
        (1, "crew__lead", "Sam"),
        (1, "a__b", "flat"),
        (1, "Crew", "cased"),
        (1, "load_id", "taken"),
        (1, "odd `name`. ${x}", "kept"),
        (2, "a__b", "nested"),
        (2, "crew", ' {"lead": "text"}'),
    }


def random_json_value(rng, depth):
    """Generate JSON text with irregular whitespace, varied number formats and JSON-like strings."""
    numbers = (
        "0",
        "-0",
        "12",
        "1.5",
        "1.50",
        "0.1",
        "1e3",
        "-2E-7",
        "12345678.5",
        "9" * 30,
    )
    numbers += ("1e400", "0.12345678901234567890123")
    fragments = ('"', "\\", "{", "}", "[", ":", ",", " ", "1.50", "é", "🚧", "\n", "$1")
    fragments += ("\ufdd0", "\ufdd0v", "\ufdd0e", "ufdd0")
    text = "".join(rng.choices(fragments, k=rng.randrange(6)))
    candidates = [
        rng.choice(numbers),
        f"{rng.uniform(-99, 99):.{rng.randint(1, 25)}f}",
        "null",
    ]
    candidates.append(json.dumps(text, ensure_ascii=rng.random() < 0.5))
    if depth:
        items = (random_json_value(rng, depth - 1) for _ in range(rng.randrange(4)))
        candidates += [random_json_object(rng, depth - 1)] * 2
        candidates.append(f"[{rng.choice((',', ' , ')).join(items)}]")
    return rng.choice(candidates)


def random_json_object(rng, depth):
    members = []
    for name in rng.sample("abc", rng.randrange(4)):
        whitespace = rng.choice(("", " ", "\n\t"))
        members.append(
            f'"{name}"{whitespace}:{whitespace}{random_json_value(rng, depth)}{whitespace}'
        )
    return "{" + ",".join(members) + "}"


class RawJsonNumber(str):
    """A JSON number stored as its original source text."""


def compact(value):
    if isinstance(value, list):
        return f"[{','.join(map(compact, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f'"{name}":{compact(item)}' for name, item in value.items())
            + "}"
        )
    if isinstance(value, RawJsonNumber):
        return value
    # JSON allows characters above U+FFFF to be literal or escaped; Spark escapes them.
    return json.dumps(value, ensure_ascii=False).replace("🚧", "\\uD83D\\uDEA7")


def flatten_record(record, prefix=""):
    for name, value in record.items():
        if isinstance(value, dict):
            yield from flatten_record(value, f"{prefix}{name}__")
        elif value is not None:
            yield prefix + name, compact(value) if isinstance(value, list) else value


def test_flattening_random_records_preserves_source_values(spark, tmp_path):
    rng = random.Random(9)
    json_records = [random_json_object(rng, depth=2) for _ in range(2000)]
    table = Table(spark, str(tmp_path))

    fields = append_pages(
        table, make_pages_df(spark, [{"body": f"[{text}]"} for text in json_records])
    )

    assert set(
        collect_multiset(
            drift.unpivot_undeclared_fields(table.read(), fields, ["landing_id"])
        )
    ) == {
        (page_id, *leaf)
        for page_id, text in enumerate(json_records)
        for leaf in flatten_record(
            json.loads(text, parse_int=RawJsonNumber, parse_float=RawJsonNumber)
        )
    }


def test_deeply_nested_fields_are_flattened(spark, tmp_path):
    record = "bottom"
    for _ in range(25):
        record = {"n": record}
    table = Table(spark, str(tmp_path))
    append_pages(table, make_pages_df(spark, [{"body": [record]}]))
    assert collect_tuples(table.read(), "__".join("n" * 25)) == [("bottom",)]


def test_parser_sentinel_character_is_preserved_in_data(spark):
    body = '[{"unique_key": "a\ufdd0", "latitude": "40\\uFDD0.5",'
    body += ' "city": "\\\\ufdd0", "x\ufdd0": 1}]'
    entries = explode_page_entries(make_pages_df(spark, [{"body": body}]))
    assert collect_tuples(
        entries, "unique_key", "latitude", "city", "undeclared.name"
    ) == [("a\ufdd0", None, "\\ufdd0", ["x\ufdd0"])]
    assert collect_tuples(rejects(entries), "reason", "raw_value") == [
        ("malformed", "40\ufdd0.5")
    ]


def test_page_with_thousands_of_undeclared_fields_loads_alongside_normal_pages(
    spark, warehouse
):
    extra_fields = {"visits": {f"v{n}": n for n in range(5001)}}
    common_fields = {"updated_date": "2025-07-01T00:00:00"}
    bodies = [
        [{"unique_key": "flood", **common_fields, **extra_fields}],
        [{"unique_key": "good", **common_fields}],
    ]

    load_pages(
        warehouse, make_pages_df(spark, [{"body": body} for body in bodies]), AS_OF
    )

    raw = warehouse.raw.read()
    assert sum(name.startswith("visits__") for name in raw.columns) == 5001
    assert collect_as_map(raw, "unique_key", "visits__v5000") == {
        "flood": "5000",
        "good": None,
    }
