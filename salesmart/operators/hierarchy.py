"""Company universe and the company -> entity / region hierarchy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import config
from salesmart.functions import hierarchy as H
from salesmart.operators.joins import bounded_broadcast
from salesmart.sources.staging import Staging


def company_universe(staging: Staging) -> DataFrame:
    """Distinct company texts of the five staging tables, minus NULL and ''.

    Comparison is exact: no trimming and no case folding. Each table is
    reduced to its few distinct companies before the single small shuffle.
    """
    parts = [t.select("company") for t in staging.tables().values()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.where(H.is_known_company("company")).distinct()


def company_hierarchy(staging: Staging, case_sensitive: bool = True,
                      suffixes: Sequence[str] = config.REGION_SUFFIXES) -> DataFrame:
    """One row per company with the entity and region read from its suffix.

    With case_sensitive=False a lower-case 'usa' or 'ca' ending also counts.
    """
    return company_universe(staging).select(
        "company",
        H.entity("company", suffixes, case_sensitive).alias("entity"),
        H.region("company", suffixes, case_sensitive).alias("region"),
    )


def attach_hierarchy(df: DataFrame, hierarchy: DataFrame | None = None, how: str = "inner",
                     case_sensitive: bool = True) -> DataFrame:
    """Add entity and region for df.company.

    Without an explicit hierarchy the company must come from one of the
    staging tables, so it is in the hierarchy exactly when it is non-NULL and
    non-empty, and its entity and region follow from the text alone; no join
    is needed. An explicit hierarchy table is joined, broadcast when small.
    """
    if hierarchy is None:
        ent = H.entity("company", case_sensitive=case_sensitive)
        reg = H.region("company", case_sensitive=case_sensitive)
        known = H.is_known_company("company")
        if how == "inner":
            return df.where(known).withColumn("entity", ent).withColumn("region", reg)
        return (df.withColumn("entity", F.when(known, ent))
                  .withColumn("region", F.when(known, reg)))
    h = bounded_broadcast(hierarchy.select("company", "entity", "region"))
    return df.join(h, "company", how)
