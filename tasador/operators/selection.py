"""Drill-down selections and the filters they compile to.

The dashboard narrows a make's cube level by level: model, mileage bucket,
year, horsepower bucket, transmission, fuel.  Below the make, levels compare
**labels**, so two model ids with one name feed one series.  A level applies
only when every earlier level is set (``cascade_filter``); ``None``, empty text
and 0 all mean "not set".  ``filter_by_attributes`` is the ungated form.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Drill-down levels below the make, in order.
LEVELS = ("model", "km_range", "year", "hp_range", "transmission_type", "fuel_type")


def is_set(value) -> bool:
    """Whether a selection value is chosen: None, '' and 0 mean unset."""
    return value is not None and value != "" and value != 0


@dataclass(frozen=True)
class Selection:
    """A make id plus optional labels for each drill-down level."""

    make_id: int | None = None
    model: str | None = None
    km_range: str | None = None
    year: int | None = None
    hp_range: str | None = None
    transmission_type: str | None = None
    fuel_type: str | None = None

    def levels(self) -> list:
        return [getattr(self, name) for name in LEVELS]

    def applied_levels(self) -> list[tuple[str, object]]:
        """The leading run of set levels: the ones a drill-down applies."""
        out = []
        for name in LEVELS:
            value = getattr(self, name)
            if not is_set(value):
                break
            out.append((name, value))
        return out

    def set_levels(self) -> list[tuple[str, object]]:
        """Every set level, with no drill-down order between them."""
        return [(n, getattr(self, n)) for n in LEVELS if is_set(getattr(self, n))]

    def with_levels(self, **values) -> "Selection":
        return replace(self, **values)

    def depth(self) -> int:
        return len(self.applied_levels())


SELECTION_FIELDS = tuple(f.name for f in fields(Selection))


def _all(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out


def level_predicate(levels: list[tuple[str, object]]) -> Column:
    """Exact equality on each (column, value); a NULL cell value never matches."""
    return _all([F.col(name) == F.lit(value) for name, value in levels])


def filter_by_ids(cube: DataFrame, make_id: int, model_id: int | None = None) -> DataFrame:
    """Cube rows of one make id and, when given, one model id."""
    cond = F.col("make_id") == F.lit(make_id)
    if is_set(model_id):
        cond = cond & (F.col("model_id") == F.lit(model_id))
    return cube.where(cond)


def filter_by_attributes(cube: DataFrame, selection: Selection) -> DataFrame:
    """Cube rows equal to every set level, with no order between levels."""
    levels = selection.set_levels()
    cond = level_predicate(levels)
    if is_set(selection.make_id):
        cond = cond & (F.col("make_id") == F.lit(selection.make_id))
    return cube.where(cond) if levels or is_set(selection.make_id) else cube


def cascade_filter(cube: DataFrame, selection: Selection) -> DataFrame:
    """Cube rows of the selection's make that match its applied levels.

    A level applies only if all earlier levels are set, so a year chosen
    without a mileage bucket filters nothing.
    """
    cond = (F.col("make_id") == F.lit(selection.make_id)) & level_predicate(
        selection.applied_levels())
    return cube.where(cond)
