"""Extract the district (settlement name) from a Russian postal address."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.sql_text import literal, quoted

# Fallback district for addresses that do not start with a known prefix.
OTHER_DISTRICT = "Другой"

# Settlement-type abbreviations that each rule accepts as an address prefix.
CHART_PREFIXES = ("г.", "к.", "п.")
MART_PREFIXES = ("г.", "к.", "п.", "д.", "с.", "клх ")
LENIENT_PREFIXES = ("г.", "к.", "п.", "д.", "с.", "ст.", "клх ")

# Settlement name for the lenient rule: Cyrillic words up to a comma or a house number.
LENIENT_NAME_PATTERN = r"[А-Яа-яЁё\s-]+?(?=,|\s+[д.,])"
FIRST_WORD_PATTERN = r"[^\s,]+"


def extract_district_strict(
    address_col: str, prefixes: Sequence[str] = MART_PREFIXES
) -> Column:
    """Extract the text that follows a prefix and a space, up to the next comma.

    Returns null if the address starts with a prefix but has no such text, and ``OTHER_DISTRICT``
    if it does not start with a known prefix.
    """
    column = quoted(address_col)
    branches = (
        f"WHEN startswith({column}, {literal(prefix)}) "
        f"THEN trim({_extract_group_sql(column, _quote_regex(prefix.strip()) + ' ([^,]+)')})"
        for prefix in prefixes
    )
    return F.expr(f"CASE {' '.join(branches)} ELSE {literal(OTHER_DISTRICT)} END")


def extract_district_lenient(
    address_col: str, prefixes: Sequence[str] = LENIENT_PREFIXES
) -> Column:
    """Extract the settlement name, tolerating a missing space or comma.

    A name with unexpected characters is truncated to its first word. Returns null if no word
    follows the prefix, and ``OTHER_DISTRICT`` if there is no prefix. Any Unicode whitespace is
    treated as a space.
    """
    column = quoted(address_col)
    prefix_regex = rf"(?U)^(?:{'|'.join(map(_quote_regex, prefixes))})\s*+"
    name = _extract_group_sql(
        column, f"{prefix_regex}({LENIENT_NAME_PATTERN}|{FIRST_WORD_PATTERN})"
    )
    fallback = (
        f"if({column} RLIKE {literal(prefix_regex)}, NULL, {literal(OTHER_DISTRICT)})"
    )
    return F.expr(f"coalesce({name}, {fallback})")


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


def _extract_group_sql(column: str, pattern: str) -> str:
    """Build SQL that returns the first match's capture group, or null if nothing matches.

    Avoids ``nullif(regexp_extract())``, which would evaluate the regex twice.
    """
    return f"get(regexp_extract_all({column}, {literal(pattern)}), 0)"
