"""Company to (entity, region) by name suffix.

A company is split by its trailing region code: 'nordaUSA' is entity 'norda'
in region 'USA'. Anything without a known suffix is its own entity in region
'OTHER'. The test has no word boundary, so 'LUMICA' is entity 'LUMI' in 'CA'.
Because the split is a pure function of the company text, it is evaluated
inline wherever it is needed instead of joining a hierarchy table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart import config


def is_known_company(c: Column | str = "company") -> Column:
    """True for the company texts that the hierarchy holds: non-NULL, non-empty."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (F.length(col) > 0)


def _ends_with(col: Column, suffix: str, case_sensitive: bool) -> Column:
    if case_sensitive:
        return col.endswith(suffix)
    return F.lower(F.substring(col, -len(suffix), len(suffix))) == suffix.lower()


def _split(c: Column | str, suffixes: Sequence[str], case_sensitive: bool) -> tuple[Column, Column]:
    col = F.col(c) if isinstance(c, str) else c
    entity = None
    region = None
    for s in suffixes:
        cond = _ends_with(col, s, case_sensitive) & (F.length(col) >= len(s))
        cut = F.substring(col, F.lit(1), F.length(col) - F.lit(len(s)))
        entity = F.when(cond, cut) if entity is None else entity.when(cond, cut)
        region = F.when(cond, F.lit(s.upper())) if region is None else region.when(cond, F.lit(s.upper()))
    return entity.otherwise(col), region.otherwise(F.lit(config.OTHER_REGION))


def entity(c: Column | str = "company", suffixes: Sequence[str] = config.REGION_SUFFIXES,
           case_sensitive: bool = True) -> Column:
    return _split(c, suffixes, case_sensitive)[0]


def region(c: Column | str = "company", suffixes: Sequence[str] = config.REGION_SUFFIXES,
           case_sensitive: bool = True) -> Column:
    return _split(c, suffixes, case_sensitive)[1]
