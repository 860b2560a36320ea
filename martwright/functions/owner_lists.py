"""Parse and serialize property owner lists: JSON arrays with shares, and comma-separated ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.sql_text import quoted


def owners_from_json(json_col: str) -> Column:
    """Parse ``json_col`` as ``array<struct<owner_id, share>>``, returning null if it is malformed.

    Valid input is a JSON array of objects with an integer ``owner_id`` and a numeric ``share``.
    Either field may be null or missing.
    """
    return F.expr(_parse_object_array_sql(json_col, "owner_id: bigint, share: double"))


def owner_ids_from_json(json_col: str) -> Column:
    """Extract distinct integer ``owner_id`` values from a JSON array, ignoring other fields."""
    ids = f"{_parse_object_array_sql(json_col, 'owner_id: variant')}.owner_id"
    integer_ids = f"filter({ids}, id -> schema_of_variant(id) = 'BIGINT')"
    return F.expr(f"array_distinct(CAST({integer_ids} AS array<bigint>))")


def owners_to_json(owners: str) -> Column:
    """Serialize a column of owners with two-decimal shares as compact JSON (``"share":0.5``)."""
    share = "regexp_replace(CAST(owner.share AS string), '0$', '')"
    entry = f"""concat('{{"owner_id":', owner.owner_id, ',"share":', {share}, '}}')"""
    return F.expr(
        f"'[' || array_join(transform({quoted(owners)}, owner -> {entry}), ',') || ']'"
    )


def join_id_list(ids: Column) -> Column:
    """Join the non-null ids with commas, returning null if there are none."""
    return F.nullif(F.array_join(ids.cast("array<string>"), ","), F.lit(""))


def split_id_list(text: Column | str) -> Column:
    """Split comma-separated ids into an array, replacing invalid ids with null."""
    return F.split(text, ",").try_cast("array<bigint>")


def _parse_object_array_sql(json_col: str, fields: str) -> str:
    # At the top level, from_json accepts a single object as an array and ignores trailing content.
    # Inside an envelope object both are errors, which the corrupt-record field then reports.
    # The input could still inject keys into the envelope, so also parse it inside an array, where
    # keys are a syntax error.
    is_single_value = f"json_array_length(concat('[', {quoted(json_col)}, ']')) = 1"
    envelope = f"""from_json(
        concat('{{"entries":', {quoted(json_col)}, ',"closed":true}}'),
        'entries array<struct<{fields}>>, closed boolean, corrupt string',
        map('columnNameOfCorruptRecord', 'corrupt',
            'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
    is_valid = "parsed.corrupt IS NULL AND parsed.closed AND forall(parsed.entries, e -> isnotnull(e))"
    entries = f"if({is_valid} AND {is_single_value}, parsed.entries, NULL)"
    return f"transform(array({envelope}), parsed -> {entries})[0]"
