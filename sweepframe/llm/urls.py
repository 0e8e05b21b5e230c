"""URL parsing and allow/block rule matching."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


def extract_host(url: str | Column) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return F.translate(
        F.coalesce(F.regexp_extract(url, _HOST_PATH_PATTERN, 1), F.lit("")),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: str | Column) -> Column:
    """Extract the path without the query string or fragment, or an empty string if there is none."""
    return F.coalesce(F.regexp_extract(url, _HOST_PATH_PATTERN, 2), F.lit(""))


def extract_section(url: str | Column) -> Column:
    """Extract the first directory of the path, or an empty string for a top-level page."""
    return F.regexp_extract(extract_path(url), "^/([^/]*)/", 1)


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return a struct of the longest matching ``rule`` (host plus path) and its ``verdict``, or null if none matches.

    Ties are broken by the longer host, then by ``block`` over ``allow``.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is allow or block")

    def build_match_expr(rule: Rule) -> Column:
        is_match = F.concat(F.lit("."), host).endswith(
            f".{rule.host.lower()}"
        ) & path.startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    return F.coalesce(
        *map(build_match_expr, ranked_rules),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
