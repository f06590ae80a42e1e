"""ICD code matching. Codes compare case-insensitively (upper-cased) but with
spaces kept, so a trailing or leading space defeats a rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _code(col: str | Column) -> Column:
    return F.upper(F.col(col) if isinstance(col, str) else col)


def code_rule_match(rules, code_col="icd_code", version_col="icd_version") -> Column:
    """True where (version, code) matches any rule (exact or prefix)."""
    code = _code(code_col)
    version = F.col(version_col)
    parts = [
        (version == r.version) & (code.startswith(r.code.upper()) if r.prefix else code == r.code.upper())
        for r in rules
    ]
    return reduce(lambda a, b: a | b, parts)


def any_prefix(prefixes, code_col="icd_code") -> Column:
    """True where the code starts with any of the prefixes (any version)."""
    code = _code(code_col)
    return reduce(lambda a, b: a | b, [code.startswith(p.upper()) for p in prefixes])
