"""Row fingerprints based on a 128-bit content hash."""

from __future__ import annotations

from collections.abc import Sequence

from martwright.functions.sql_text import quoted

FINGERPRINT_COLUMNS = ("_content_1", "_content_2")


def build_fingerprint_exprs(columns: Sequence[str]) -> list[str]:
    """Build SQL for the two ``FINGERPRINT_COLUMNS``, which are shuffled instead of a wide row."""
    # xxhash64 skips nulls, so null flags are needed to distinguish (1, null) from (null, 1).
    quoted_cols = [quoted(name) for name in columns]
    hash_inputs = quoted_cols + [f"{column} IS NULL" for column in quoted_cols]
    return [
        f"xxhash64({', '.join(args)}) AS {name}"
        for name, args in zip(FINGERPRINT_COLUMNS, (hash_inputs, reversed(hash_inputs)))
    ]
