"""Price histories as arrays: one price per day, the days on which it fell, and the first price.

An ad can be stored several times, as an exact repeat or as an earlier snapshot.  These
functions bring all its histories together without opening them into rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` looks at it."""
    return F.transform(F.array(value), use)[0]


def month_of(day: Column) -> Column:
    """The first day of a day's month."""
    return F.trunc(day, "month")


def pooled(history: str = "price_history") -> Column:
    """An aggregate of the elements of a group's histories.

    Equal histories are taken once, before the shuffle too, so that an ad stored
    very often is as small as its different snapshots.
    """
    return F.flatten(F.collect_set(history))


def once_a_day(ordered: Column, day: str) -> Column:
    """Whether an array sorted by ``day`` has one element per day and none without a day.

    Most histories are like that, and then no element needs a look of its own.
    """
    return F.coalesce(F.get(ordered, F.lit(0))[day].isNotNull()
                      & (F.size(F.array_distinct(ordered[day])) == F.size(ordered)), F.lit(False))


def daily_prices(points: Column) -> Column:
    """One element per known day, in order: the highest price of the day, or null if it has none."""
    # Missing days come first; within a day null comes first and the highest price last.
    return bound(F.sort_array(points), lambda a: F.when(once_a_day(a, "d"), a).otherwise(F.filter(
        a, lambda x, i: x["d"].isNotNull() & ~F.coalesce(F.get(a, i + 1)["d"] == x["d"], F.lit(False)))))


def priced(days: Column) -> Column:
    """The days that have a price."""
    return F.filter(days, lambda x: x["p"].isNotNull())


def price_drops(days: Column) -> Column:
    """(d, before, p) for each day whose price is below that of the priced day before."""
    pairs = bound(priced(days), lambda a: F.transform(
        a, lambda x, i: F.struct(x["d"].alias("d"), F.get(a, i - 1)["p"].alias("before"), x["p"].alias("p"))))
    return F.filter(pairs, lambda x: x["p"] < x["before"])
