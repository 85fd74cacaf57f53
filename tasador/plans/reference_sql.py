"""DuckDB statements stating what each query returns, used to check the plans.

Each ``<name>.sql`` file beside this module computes one query's result over
the seven tables as views under their stored names, with the same default
parameters.  Shared pieces are spliced in by name (``@opening_selection@``).
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
SHARED = ("opening_selection", "busiest_make_by_ads")
# Statements about the cube read it from a table of this name, which the caller provides.
CUBE = "SELECT * FROM price_cube"
# Queries whose result equals another query's (a stored, merged or streamed
# form of the same table).
SAME_AS = {
    "materialized_cube": "price_cube",
    "cube_refresh_after_stop": "price_cube",
    "cube_upsert_late_rows": "price_cube",
    "cube_compaction": "price_cube",
    "streaming_price_cube": "price_cube",
    "daily_price_series_from_store": "daily_price_series",
    "streaming_daily_series_by_model": "daily_price_series_by_model",
    "streaming_model_options_by_make": "model_options_by_make",
    "streaming_dropped_ads_report": "dropped_ads_report",
}


def _body(name: str) -> str:
    lines = (HERE / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The DuckDB statement for query ``name``, shared pieces spliced in."""
    name = SAME_AS.get(name, name)
    text = CUBE if name == "price_cube" else _body(name).replace("@price_cube@", CUBE)
    for piece in SHARED:
        text = text.replace(f"@{piece}@", _body(piece))
    return text


def reference_names() -> list[str]:
    """Every query that has a statement."""
    names = [p.stem for p in HERE.glob("*.sql") if p.stem not in SHARED]
    return sorted({*names, *SAME_AS, "price_cube"})


def reads_cube(name: str) -> bool:
    """Whether the statement needs the table of the cube beside the stored tables."""
    return "price_cube" in reference_sql(name)
