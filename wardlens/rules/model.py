"""Data model for rules, indicators and rule sets."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import expr

from wardlens.columns import FLAG_MASK_COL, INDICATOR_MASK_COL
from wardlens.functions.masks import Bitmask

RULE_KINDS = ("exact", "range", "list")


@dataclass(frozen=True)
class Rule:
    """A rule that sets ``flag`` for a single code, an inclusive range of codes or a list of codes.

    Codes are compared as case-sensitive strings in byte order, never as numbers.
    """

    flag: str
    kind: str
    codes: tuple[str, ...]

    def __post_init__(self) -> None:
        count = len(self.codes)
        if not {"exact": count == 1, "range": count == 2, "list": count > 0}.get(
            self.kind
        ):
            raise ValueError(
                f"{self.flag}: {self.codes} is no rule of kind {self.kind!r}"
            )
        if any(not low or low > high for low, high in self.spans):
            raise ValueError(
                f"{self.flag}: {self.codes} holds an empty code or an inverted range"
            )

    @classmethod
    def of(cls, flag: str, text: str) -> Rule:
        """Parse a rule from a string such as ``'428.0'``, ``'428.0..428.9'`` or ``'333.71 333.72'``."""
        if ".." in text:
            return cls(
                flag, "range", tuple(bound.strip() for bound in text.split(".."))
            )
        codes = tuple(text.split())
        return cls(flag, "exact" if len(codes) == 1 else "list", codes)

    @property
    def spans(self) -> list[tuple[str, str]]:
        """The rule's inclusive code ranges, with a single code represented as ``(code, code)``."""
        if self.kind == "range":
            return [(self.codes[0], self.codes[1])]
        return [(code, code) for code in self.codes]


@dataclass(frozen=True)
class Indicator:
    """An indicator that is true when any flag in ``any_of`` is set and no flag in ``unless`` is set."""

    name: str
    any_of: tuple[str, ...]
    unless: tuple[str, ...] = ()


@dataclass(frozen=True)
class RuleSet:
    """Rules and the indicators derived from their flags, limited to 63 flags and 63 indicators.

    Use ``wardlens.audit.custom_rules`` for larger rule sets or those stored in tables.
    """

    rules: tuple[Rule, ...]
    indicators: tuple[Indicator, ...]

    def __post_init__(self) -> None:
        for name, indicator in zip(self.indicator_mask.names, self.indicators):
            if unknown_flags := {*indicator.any_of, *indicator.unless} - set(
                self.flag_mask.names
            ):
                raise ValueError(
                    f"{name} uses flags without rules: {sorted(unknown_flags)}"
                )

    @cached_property
    def flag_mask(self) -> Bitmask:
        return Bitmask(
            FLAG_MASK_COL, tuple(dict.fromkeys(rule.flag for rule in self.rules))
        )

    @cached_property
    def indicator_mask(self) -> Bitmask:
        return Bitmask(
            INDICATOR_MASK_COL, tuple(indicator.name for indicator in self.indicators)
        )

    def of_kind(self, kind: str) -> RuleSet:
        """Return a rule set filtered to the given rule kind, with one indicator per flag."""
        rules = tuple(rule for rule in self.rules if rule.kind == kind)
        flags = dict.fromkeys(rule.flag for rule in rules)
        return RuleSet(rules, tuple(Indicator(flag, (flag,)) for flag in flags))

    def resolve(self, suppress: bool = True) -> Column:
        """Derive a row's indicator mask from its flag mask, or 0 if the flag mask is null.

        Apply this after merging flags: a severe form suppresses its mild form even
        when the two were charted on different rows.
        """
        matched_sql = self.flag_mask.translate_sql(
            self.indicator_mask, {i.name: i.any_of for i in self.indicators}
        )
        suppressed_sql = self.flag_mask.translate_sql(
            self.indicator_mask, {i.name: i.unless for i in self.indicators}
        )
        return expr(f"{matched_sql} & ~{suppressed_sql}" if suppress else matched_sql)
