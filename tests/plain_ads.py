"""Whole ads in plain Python: merged histories and what follows from them."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from datetime import timedelta
from functools import lru_cache

from plain_cells import rows_of

IDS = ["make_id", "model_id", "year_manufactured", "km_class_id", "hp_class_id", "transmission_type_id", "fuel_type_id"]


def low(value):
    """A sort key in which None comes first."""
    return (value is not None, value if value is not None else 0)


@lru_cache
def ads_of(location: str) -> dict[int, list[dict]]:
    ads = defaultdict(list)
    for row in rows_of(location, "ad_tracker_history"):
        ads[row["ad_id"]].append(row)
    return ads


def names(location: str, table: str) -> dict[int, str]:
    return {row[f"{table}_id"]: row["name"] for row in rows_of(location, table)}


def history(rows: list[dict]) -> list[tuple]:
    days = defaultdict(list)
    for row in rows:
        for point in row["price_history"] or []:
            if point["d"] is not None:
                days[point["d"]].append(point["p"])
    return [(d, max((p for p in prices if p is not None), default=None)) for d, prices in sorted(days.items())]


def merged(location: str) -> dict[int, dict]:
    found = {}
    for ad_id, rows in ads_of(location).items():
        last = max(rows, key=lambda r: (r["tracked_at"] is not None, r["tracked_at"] and r["tracked_at"].timestamp(),
                                        [low(r[c]) for c in IDS]))
        found[ad_id] = {**last, "price_history": history(rows)}
    return found


def drops(days: list[tuple]) -> list[tuple]:
    known = [x for x in days if x[1] is not None]
    return [(d, before, p) for (_, before), (d, p) in zip(known, known[1:]) if p < before]


def plain_letters(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text.casefold()) if not unicodedata.combining(c))


def found_by(location: str, text: str) -> set[int]:
    makes, models = names(location, "make"), names(location, "model")
    words = [plain_letters(w) for w in text.split()]
    found = set()
    for ad_id, ad in merged(location).items():
        labels = [plain_letters(x) for x in (makes.get(ad["make_id"]), models.get(ad["model_id"])) if x is not None]
        if words and all(any(w in label for label in labels) for w in words):
            found.add(ad_id)
    return found


def stays(location: str) -> dict[tuple, list[tuple]]:
    """First day, last day and months of the ads of each make id and model name."""
    makes, models = names(location, "make"), names(location, "model")
    pairs = defaultdict(list)
    for rows in ads_of(location).values():
        days = [d for d, _ in history(rows)]
        if days:
            for pair in {(r["make_id"], models.get(r["model_id"])) for r in rows}:
                if pair[0] in makes and pair[1] is not None:
                    pairs[pair].append((days[0], days[-1], {d.replace(day=1) for d in days}))
    return pairs


def days_on_market(location: str) -> set[tuple]:
    latest = max(d for rows in ads_of(location).values() for d, _ in history(rows))
    found = set()
    for pair, ads in stays(location).items():
        lengths = sorted((last - first).days + 1 for first, last, _ in ads)
        n = len(lengths)
        p25, p50, p75, p90 = (lengths[-(-q * n // 100) - 1] for q in (25, 50, 75, 90))
        found.add((*pair, n, sum(last == latest for _, last, _ in ads), lengths[0], p25, p50, p75, p90, lengths[-1],
                   round(sum(lengths) / n, 6)))
    return found


def turnover(location: str) -> set[tuple]:
    found = set()
    for pair, ads in stays(location).items():
        for month in set().union(*(months for _, _, months in ads)):
            found.add((*pair, month, sum(month in m for _, _, m in ads), sum(f.replace(day=1) == month for f, _, _ in ads),
                       sum(x.replace(day=1) == month for _, x, _ in ads)))
    return found


def price_index(location: str) -> set[tuple]:
    makes, models, groups = names(location, "make"), names(location, "model"), defaultdict(list)
    for ad in merged(location).values():
        first = next((x for x in ad["price_history"] if x[1] is not None), None)
        model = models.get(ad["model_id"])
        if first and first[1] > 0 and ad["make_id"] in makes and model is not None and ad["year_manufactured"] is not None:
            group = ad["make_id"], model, ad["km_class_id"], first[0].year - ad["year_manufactured"]
            groups[group].append((first[0].replace(day=1), math.log(first[1])))
    ratios = defaultdict(list)
    for group, ads in groups.items():
        if len({month for month, _ in ads}) > 1:
            usual = sum(x for _, x in ads) / len(ads)
            for month, x in ads:
                ratios[group[0], month].append(x - usual)
    return {(*key, len(x), round(100 * math.exp(sum(x) / len(x)), 6)) for key, x in ratios.items()}


def first_months(location: str) -> dict[int, tuple]:
    """First priced day, price, and whether it fell within 30 days (None while open)."""
    latest = max(d for rows in ads_of(location).values() for d, _ in history(rows))
    found = {}
    for ad_id, rows in ads_of(location).items():
        days = history(rows)
        first = next((x for x in days if x[1] is not None), None)
        if first:
            end = first[0] + timedelta(days=30)
            found[ad_id] = (*first, None if end > latest else any(d <= end for d, _, _ in drops(days)))
    return found
