"""Schemas, validated loaders, parameterized SQL and the versioned cube store."""

from tasador.sources.tables import (Tables, load_ads, load_dimension, load_tables,
                                    scan_dimensions)

__all__ = ["Tables", "load_ads", "load_dimension", "load_tables", "scan_dimensions"]
