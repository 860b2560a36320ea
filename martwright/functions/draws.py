"""SQL expressions for pseudo-random values that are reproducible on any cluster.

``rand(seed)`` depends on how rows are partitioned. Each value here is instead a hash of the seed,
the draw's name and the row key, so it is also stable across task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import accumulate

from martwright.functions.sql_text import literal


@dataclass(frozen=True)
class RandomSampler:
    """Builds SQL that samples independently for each row, identified by the SQL in ``key``.

    Draws with the same name yield the same value. Bounds are inclusive and may be SQL expressions.
    """

    seed: int
    topic: str
    key: str

    def about(self, subtopic: str) -> RandomSampler:
        """Return a sampler for ``subtopic``, independent of this one even for the same names."""
        return replace(self, topic=f"{self.topic}.{subtopic}")

    def each(self, index_expr: str) -> RandomSampler:
        """Return a sampler with the SQL expression ``index_expr`` appended to its key."""
        return replace(self, key=f"{self.key}, {index_expr}")

    def fraction(self, name: str) -> str:
        """Sample uniformly from ``[0, 1)``."""
        return f"(shiftrightunsigned({self._bits(name)}, 11) / {2**53})"

    def integer(self, name: str, low: int | str, high: int | str) -> str:
        """Sample a bigint from ``[low, high]``."""
        return f"({low} + pmod({self._bits(name)}, {high} - ({low}) + 1))"

    def other_than(self, name: str, excluded: str, size: int) -> str:
        """Sample an integer from ``[1, size]``, skipping ``excluded`` unless ``size`` is 1."""
        return f"(({excluded} - 1 + {self.integer(name, 1, max(size - 1, 1))}) % {size} + 1)"

    def day(self, name: str, start: date | str, end: date) -> str:
        """Sample a date from ``[start, end]``."""
        start_expr = start if isinstance(start, str) else literal(start)
        offset_days = self.integer(
            name, 0, f"greatest(datediff({literal(end)}, {start_expr}), 0)"
        )
        return f"date_add({start_expr}, int({offset_days}))"

    def choice(self, name: str, options: Sequence[str]) -> str:
        """Sample one of ``options``."""
        return self.element(name, f"array({', '.join(map(literal, options))})")

    def element(self, name: str, array_expr: str) -> str:
        """Sample one element of a non-empty SQL array."""
        return f"{array_expr}[pmod({self._bits(name)}, size({array_expr}))]"

    def weighted(self, name: str, weights: Mapping[int | str, float]) -> str:
        """Sample a key of ``weights``, whose values are probabilities that sum to 1."""
        values = [
            literal(value) if isinstance(value, str) else str(value)
            for value in weights
        ]
        sample = self.fraction(name)
        cutoffs = zip(values[:-1], accumulate(weights.values()))
        branches = (
            f"WHEN {sample} < {cutoff}D THEN {value}" for value, cutoff in cutoffs
        )
        return f"CASE {' '.join(branches)} ELSE {values[-1]} END"

    def _bits(self, name: str) -> str:
        return f"xxhash64(xxhash64({self.seed}L, {literal(f'{self.topic}.{name}')}), {self.key})"
