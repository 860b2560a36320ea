"""String helpers for labels and identifiers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(code: Column | str, labels: Mapping[str, str], default: Column) -> Column:
    """Map ``code`` to its label, falling back to ``default`` for null or unmapped codes."""
    label_map = F.create_map(
        *(F.lit(text) for entry in labels.items() for text in entry)
    )
    return F.coalesce(F.try_element_at(label_map, code), default)


def entity_id(prefix: str, value: Column | str) -> Column:
    """Build the graph entity id ``<prefix>_<value>``, or null if ``value`` is null."""
    return F.concat(F.lit(f"{prefix}_"), value)


def spaces_to_underscores(text: Column | str) -> Column:
    """Replace each space in ``text`` with an underscore."""
    return F.replace(text, F.lit(" "), F.lit("_"))


def to_single_line(text: Column | str) -> Column:
    """Replace each line feed in ``text`` with a comma and a space."""
    return F.replace(text, F.lit("\n"), F.lit(", "))


def passport(series: Column | str, number: Column | str) -> Column:
    """Join the passport series and number with a space, returning null if either is null."""
    return F.concat(series, F.lit(" "), number)
