"""Handle schema drift by storing each undeclared source field in its own string column."""

import re
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame

from civicline.functions.sql import literal
from civicline.schema import FEED_PAGES, LINEAGE, SOURCE_FIELDS

_RESERVED_COLUMNS = {
    *SOURCE_FIELDS,
    *LINEAGE,
    *FEED_PAGES.names,
    "load_date",
    "fault",
    "malformed",
    "undeclared",
    "raw_content",
}

# Flattened field names; nested fields use the form `parent__child`.
Fields = list[str]


def find_undeclared_fields(entries_df: DataFrame) -> Fields:
    """Return the sorted names of all undeclared fields, with no sampling or limit."""
    names_df = entries_df.selectExpr("explode(undeclared.name)").distinct()
    return sorted(name for (name,) in names_df.collect())


def to_column_name(field: str) -> str:
    """Return the column name for an undeclared field.

    Safe names are used as is. A name that is reserved, could collide case-insensitively, or is
    invalid in a catalog is sanitized and given a checksum suffix to avoid collisions.
    """
    if re.fullmatch(r"[a-z][a-z0-9_]*", field) and field not in _RESERVED_COLUMNS:
        return field
    sanitized = re.sub(r"[^a-z0-9_]", "_", field.lower())
    return f"field_{sanitized}_{zlib.crc32(field.encode()):08x}"


def expand_undeclared_fields(entries_df: DataFrame, fields: Fields) -> DataFrame:
    """Expand `undeclared` into one column per field. Duplicates keep the last non-null value.

    One expression per column would take minutes to plan for thousands of fields. Instead, each
    record's values are serialized to JSON, keyed by field position, and parsed as a single struct.
    """
    other_cols = [f"`{name}`" for name in entries_df.columns if name != "undeclared"]
    if not fields:
        return entries_df.selectExpr(*other_cols)
    position_sql = (
        f"array_position(array({', '.join(map(literal, fields))}), field.name)"
    )
    member_sql = f"""concat('"', {position_sql}, '":', btrim(to_json(array(field.text)), '[]'))"""
    members_sql = f"transform(filter(undeclared, field -> field.text IS NOT NULL), field -> {member_sql})"
    schema_ddl = ", ".join(
        f"`{position}` string" for position in range(1, len(fields) + 1)
    )
    values_sql = (
        f"from_json(concat('{{', array_join({members_sql}, ','), '}}'), '{schema_ddl}')"
    )
    aliases = ", ".join(f"`{to_column_name(field)}`" for field in fields)
    return entries_df.selectExpr(
        *other_cols, f"inline(array({values_sql})) AS ({aliases})"
    )


def unpivot_undeclared_fields(
    df: DataFrame, fields: Fields, id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the expanded `fields` into `column_name` and `value_text`, dropping null values."""
    columns = [to_column_name(field) for field in fields]
    names_sql, values_sql = (
        f"CAST(array({', '.join(items)}) AS array<string>)"
        for items in (map(literal, fields), map("`{}`".format, columns))
    )
    return (
        df.selectExpr(
            f"struct({', '.join(id_cols)}) AS kept",
            f"posexplode({values_sql}) AS (n, text)",
        )
        .filter("text IS NOT NULL")
        .selectExpr("kept.*", f"{names_sql}[n] AS column_name", "text AS value_text")
    )
