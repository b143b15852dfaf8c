"""Bitmask encoding of a set of names in a single bigint column.

A stay's flags are stored as a bitmask, so a shuffle moves eight bytes instead of 41 columns and
set union is a ``bit_or``. Masks are unpacked only for the final output.

The expressions use shifts and small lookup tables rather than a branch per name, which would make
the generated code too long for the JIT compiler. They are written as SQL strings because building a
wide projection from ``Column`` operations takes longer than running it on a small table.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import expr

from wardlens.functions.literals import literal_sql

MAX_NAMES = 63
_LOOKUP_BITS = 5


@dataclass(frozen=True)
class Bitmask:
    """A bitmask over ``column`` where ``names[i]`` maps to bit ``i``. A null mask is treated as the empty set."""

    column: str
    names: tuple[str, ...]

    def __post_init__(self) -> None:
        if not 0 < len(self.names) <= MAX_NAMES:
            raise ValueError(
                f"a mask holds 1 to {MAX_NAMES} names, not {len(self.names)}"
            )
        if len(set(self.names)) < len(self.names):
            raise ValueError(f"names must be distinct: {self.names}")
        for name in self.names:
            if not re.fullmatch("[a-z][a-z0-9_]*", name):
                raise ValueError(f"{name!r} is not a lower-case column name")

    def at(self, expression: str) -> Bitmask:
        """Return a copy bound to another column or SQL expression."""
        return replace(self, column=expression)

    def bits(self, *names: str) -> int:
        """Return the integer mask with only the bits for ``names`` set."""
        return sum(1 << self._position(name) for name in set(names))

    def bit_sql(self, name: str) -> str:
        """Build SQL that returns 1 if ``name`` is set and 0 otherwise."""
        return f"(shiftright({self._value}, {self._position(name)}) & 1L)"

    def any_sql(self, *names: str) -> str:
        """Build a SQL predicate that checks whether any of ``names`` is set."""
        return f"(({self._value} & {self.bits(*names)}L) <> 0L)"

    def total_sql(self, weights: Mapping[str, float], data_type: str = "double") -> str:
        """Build SQL that sums the weights of the set bits. Missing weights default to 0."""
        return f"({' + '.join(self._lookups(lambda names: sum(weights.get(n, 0) for n in names), data_type))})"

    def translate_sql(
        self, target: Bitmask, sources: Mapping[str, tuple[str, ...]]
    ) -> str:
        """Build SQL that maps this mask to ``target``, setting each target bit if any of its ``sources`` is set."""
        bits_by_shift: dict[int, int] = {0: 0}
        for target_name, source_names in sources.items():
            for source_name in source_names:
                shift = target._position(target_name) - self._position(source_name)
                bits_by_shift[shift] = bits_by_shift.get(shift, 0) | self.bits(
                    source_name
                )
        shift_exprs = [
            f"{'shiftleft' if shift > 0 else 'shiftright'}({self._value} & {bits}L, {abs(shift)})"
            for shift, bits in bits_by_shift.items()
        ]
        return f"({' | '.join(shift_exprs)})"

    def has_any(self, *names: str) -> Column:
        return expr(self.any_sql(*names))

    def has_all(self, *names: str) -> Column:
        return ~self.at(f"~{self._value}").has_any(*names)

    def dense(self, *names: str) -> list[Column]:
        """Unpack the mask into one 0/1 column per name (all names by default)."""
        return [
            expr(f"cast({self.bit_sql(name)} AS int) AS `{name}`")
            for name in names or self.names
        ]

    def sparse(self) -> list[Column]:
        """Unpack the mask into one column per name, with 1 if set and null otherwise."""
        return [
            expr(f"if({self.any_sql(name)}, 1, NULL) AS `{name}`")
            for name in self.names
        ]

    def packed(self) -> Column:
        """Pack one column per name into a mask. This is the inverse of ``dense``."""
        return expr(
            " | ".join(
                f"cast(`{name}` <=> 1 AS bigint) * {self.bits(name)}L"
                for name in self.names
            )
        )

    def members(self) -> Column:
        """Return the names of the set bits as a sorted array."""
        return expr(
            f"sort_array(concat({', '.join(self._lookups(list, 'array<string>'))}))"
        )

    @property
    def _value(self) -> str:
        return f"coalesce({self.column}, 0L)"

    def _position(self, name: str) -> int:
        if name not in self.names:
            raise ValueError(f"{name!r} is none of {', '.join(self.names)}")
        return self.names.index(name)

    def _lookups(
        self, agg_func: Callable[[list[str]], object], data_type: str
    ) -> list[str]:
        """Build one SQL lookup per chunk of bits, returning the precomputed ``agg_func`` of the names that are set."""
        lookups = []
        for start in range(0, len(self.names), _LOOKUP_BITS):
            chunk = self.names[start : start + _LOOKUP_BITS]
            subsets = [
                [name for bit, name in enumerate(chunk) if mask >> bit & 1]
                for mask in range(2 ** len(chunk))
            ]
            lookup_table = literal_sql(
                [agg_func(subset) for subset in subsets], f"array<{data_type}>"
            )
            lookups.append(
                f"{lookup_table}[cast(shiftright({self._value}, {start}) & {len(subsets) - 1}L AS int)]"
            )
        return lookups
