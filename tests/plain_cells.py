"""The labelled price points and their means in plain Python, as tables to compare with."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import lru_cache

import duckdb
import pandas as pd

LOOKUPS = {"make": "make_id", "model": "model_id", "km_class": "km_class_id", "hp_class": "hp_class_id",
           "transmission_type": "transmission_type_id", "fuel_type": "fuel_type_id"}
LABELS = ["km_class_id", "km_range", "hp_class_id", "hp_range", "transmission_type", "fuel_type"]
CUBE = ["make_id", "make", "model_id", "model", "day", "year", *LABELS]


def rows_of(location: str, table: str) -> list[dict]:
    found = duckdb.connect().execute(f"SELECT * FROM read_parquet('{location}/{table}.parquet')")
    names = [column[0] for column in found.description]
    return [dict(zip(names, row)) for row in found.fetchall()]


def means(points: list[dict], keys: list[str]) -> pd.DataFrame:
    """One row per combination of ``keys``; halves round up, as prices are positive."""
    groups = defaultdict(list)
    for point in points:
        groups[tuple(point[k] for k in keys)].append(point["price"])
    rows = []
    for key, prices in groups.items():
        known = [p for p in prices if p is not None]
        rows.append((*key, math.floor(sum(known) / len(known) + 0.5) if known else None))
    return pd.DataFrame(rows, columns=[*keys, "price"], dtype=object)


@lru_cache
def plain_tables(location: str) -> dict[str, pd.DataFrame]:
    """price_points and price_cube of ads in all lookups; model_cells need no make and model."""
    labels = {table: defaultdict(list) for table in LOOKUPS}
    for table, key in LOOKUPS.items():
        for row in rows_of(location, table):
            labels[table][row[key]].append(row["name"])
    named, unnamed = [], []
    for ad in rows_of(location, "ad_tracker_history"):
        names = {table: labels[table].get(ad[key], []) if ad[key] is not None else [] for table, key in LOOKUPS.items()}
        if not all(names[table] for table in list(LOOKUPS)[2:]):
            continue
        for point in ad["price_history"] or []:
            row = {"ad_id": ad["ad_id"], "make_id": ad["make_id"], "model_id": ad["model_id"],
                   "day": point and point["d"], "year": ad["year_manufactured"], "km_class_id": ad["km_class_id"],
                   "km_range": names["km_class"][0], "hp_class_id": ad["hp_class_id"], "hp_range": names["hp_class"][0],
                   "transmission_type": names["transmission_type"][0], "fuel_type": names["fuel_type"][0],
                   "price": point and point["p"]}
            if ad["make_id"] is not None and ad["model_id"] is not None:
                unnamed.append(row)
            # A lookup row stored twice joins twice.
            named += [{**row, "make": make, "model": model} for make in names["make"] for model in names["model"]]
    return {"price_points": pd.DataFrame(named, columns=["ad_id", *CUBE, "price"], dtype=object),
            "price_cube": means(named, CUBE),
            "model_cells": means(unnamed, ["make_id", "model_id", "day", "year", *LABELS])}


def add_plain_tables(con: duckdb.DuckDBPyConnection, location: str) -> None:
    for name, frame in plain_tables(location).items():
        con.register(f"{name}_frame", frame.astype({c: "string" for c in frame.columns}))
        columns = ", ".join(f"CAST({c} AS {kind(c)}) AS {c}" for c in frame.columns)
        con.execute(f"CREATE TABLE {name} AS SELECT {columns} FROM {name}_frame")


def kind(column: str) -> str:
    if column == "day":
        return "DATE"
    return "BIGINT" if column.endswith("_id") or column in ("year", "price") else "VARCHAR"
