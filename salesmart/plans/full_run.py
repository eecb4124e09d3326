"""The whole run: delivered files to staging tables, star schema and monthly margins, checked against finance figures."""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart import config
from salesmart.plans import deliveries
from salesmart.plans import warehouse as W
from salesmart.plans.storage import Warehouse
from salesmart.sources.staging import SCHEMAS, Staging

#: The staging table that each kind of delivered file fills; files are named `<kind>_<anything>.csv`.
KINDS = {"line": config.LINE, "header": config.HEADER, "customer": config.CUSTOMER, "salesrep": config.SALESREP, "item": config.ITEM}


def delivered_staging(wh: Warehouse) -> Staging:
    """The staging tables as the delivered files filled them. Columns and tables that no file has are empty."""
    def table(kind: str) -> DataFrame:
        schema = StructType.fromDDL(SCHEMAS[KINDS[kind]])
        if not wh.exists(f"staging/{kind}"):
            return wh.spark.createDataFrame([], schema)
        loaded = wh.read(f"staging/{kind}")
        return loaded.select(*((F.col(c.name) if c.name in loaded.columns else F.lit(None)).cast(c.dataType).alias(c.name) for c in schema))

    return Staging(**{f.name: table(f.name) for f in fields(Staging)})


def files_to_margin(spark: SparkSession, wh: Warehouse, folder: str, reported: DataFrame) -> DataFrame:
    """Load a folder of files and rebuild everything that depends on them; returns each company's monthly revenue and margin.

    Afterwards the warehouse holds the staging tables, the load's logs, the hierarchy, three dimensions, the fact, the monthly margins and their
    comparison with `reported`. Each table is replaced once its new version is whole, so a run that stops can simply be repeated.
    """
    deliveries.load_delivered_files(spark, wh, folder)
    W.build_star_schema(spark, wh, delivered_staging(wh))
    return W.store_validation(wh, reported)
