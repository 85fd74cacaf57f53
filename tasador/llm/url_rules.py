"""Allow and block rules for hosts and paths; the longest fitting rule wins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The host in lower case and the path as written; both empty without ``://``."""
    parts = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, n), F.lit("")) for n in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def fitting_rule(rules: list[str], host: str = "host", path: str = "path") -> Column:
    """The longest of ``rules`` that fits, else null.

    A rule such as ``example.org/es/`` fits example.org and its subdomains where the
    path begins with ``/es/``.
    """
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((F.col(host) == name) | F.col(host).endswith("." + name)) & F.col(path).startswith(slash + start)

    return F.coalesce(F.lit(None).cast("string"), *[F.when(fits(r), r) for r in sorted(rules, key=len, reverse=True)])
