"""Caller-supplied SQL over the seven tables with safely bound parameters.

Parameters are bound by Spark as typed literals (``:name`` markers), never
pasted into the text, so a value cannot change the statement.  The tables are
visible to the statement as temporary views under their stored names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tasador.sources.tables import AD_TABLE, LOOKUPS, Tables


def run_sql(t: Tables, text: str, **params: int) -> DataFrame:
    """Run ``text`` with named integer parameters over the seven tables.

    Only integers are accepted as parameters, matching the warehouse queries
    this replaces; anything else is refused before the statement runs.
    """
    for name, value in params.items():
        if isinstance(value, bool) or not isinstance(value, int):
            raise TypeError(f"parameter {name} must be an integer, got {type(value).__name__}")
    frames = {AD_TABLE: t.ads, **{n: t.dimension(n) for n in LOOKUPS}}
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return t.spark.sql(text, args=params)
