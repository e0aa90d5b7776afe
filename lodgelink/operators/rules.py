"""Weighted match rules for pairs of listing rows.

A rule compares one attribute of the two rows of a pair and adds its weight
to the pair's score when it holds. A rule with a null or unreadable side never
holds, so two missing values do not match and a mismatch costs nothing.

- ``Equal``: the two strings are equal, case-sensitively (``2`` and ``2.0`` differ).
- ``Within``: the values read as numbers satisfy ``x > y - t and x < y + t``
  with x from the first row. This test depends on the order of the pair in
  floating point, so (a, b) and (b, a) may score differently.
- ``CalendarWithin``: the same test with integers, one point per calendar column.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgelink.functions.numbers import strict_double, strict_int


@dataclass(frozen=True)
class Equal:
    column: str
    weight: int = 10
    name: str | None = None

    @property
    def rule(self) -> str:
        return self.name or self.column

    def read(self, c: Column) -> Column:
        return c


@dataclass(frozen=True)
class Within:
    column: str
    tolerance: float
    weight: int = 10
    name: str | None = None
    integer: bool = False

    @property
    def rule(self) -> str:
        return self.name or self.column

    def read(self, c: Column) -> Column:
        # Integers are widened to long so that adding the tolerance cannot overflow.
        return strict_int(c).cast("long") if self.integer else strict_double(c)


@dataclass(frozen=True)
class CalendarWithin:
    tolerance: int = 5
    weight: int = 1


def holds_equal(x: Column, y: Column) -> Column:
    return F.coalesce(x == y, F.lit(False))


def holds_within(x: Column, y: Column, tolerance: float | int) -> Column:
    t = F.lit(tolerance)
    return F.coalesce((x > y - t) & (x < y + t), F.lit(False))


@dataclass(frozen=True)
class MatchRules:
    """The scoring preset: rules, calendar test, threshold, blocking and geohash settings.

    ``block_on`` is the blocking column (pairs only form inside a block) and
    ``differ_on`` the column that must differ within a pair; both are compared
    after cleaning and a null never pairs.
    """

    attributes: tuple = field(
        default_factory=lambda: (
            Equal("bedrooms", 10, "bedrooms"),
            Equal("bathrooms", 10, "bathrooms"),
            Equal("capacity", 10, "capacity"),
            Equal("geoHash", 10, "geohash"),
            Equal("pm_domain_name", 10, "domain"),
            Within("adr", 50.0, 10, "adr"),
            Within("avg_occ", 0.5, 10, "occupancy"),
        )
    )
    calendar: CalendarWithin | None = field(default_factory=CalendarWithin)
    threshold: int = 70
    block_on: str = "zipcode"
    differ_on: str = "platform"
    geohash_precision: int = 9

    def with_weights(self, **weights: int) -> MatchRules:
        """Copy with new weights, keyed by rule or column name (``calendar`` for the calendar points)."""
        named = self._by_rule(weights, self.attributes)
        attrs = tuple(replace(r, weight=named.get(r.rule, r.weight)) for r in self.attributes)
        cal = replace(self.calendar, weight=named["calendar"]) if "calendar" in named else self.calendar
        return replace(self, attributes=attrs, calendar=cal)

    def with_tolerances(self, **tolerances: float) -> MatchRules:
        """Copy with new tolerances, keyed by rule or column name (``calendar`` for the calendar test)."""
        within = [r for r in self.attributes if isinstance(r, Within)]
        named = self._by_rule(tolerances, within)
        attrs = tuple(replace(r, tolerance=named[r.rule]) if r.rule in named else r for r in self.attributes)
        cal = replace(self.calendar, tolerance=named["calendar"]) if "calendar" in named else self.calendar
        return replace(self, attributes=attrs, calendar=cal)

    def _by_rule(self, values: dict, rules) -> dict:
        """``values`` keyed by rule name; a name that fits none of ``rules`` is an error."""
        names = {r.column: r.rule for r in rules} | {r.rule: r.rule for r in rules}
        if self.calendar is not None:
            names["calendar"] = "calendar"
        unknown = sorted(set(values) - set(names))
        if unknown:
            raise ValueError(f"no such rule: {', '.join(unknown)}; known are {', '.join(sorted(names))}")
        return {names[name]: value for name, value in values.items()}


DEFAULT_RULES = MatchRules()
