"""Delivered files as raw lines: listing, header schemas, parsing and checks.

A landing table holds one row per raw line of a delivered file:
(file_name, line_no, raw_text), line 1 being the header. Everything here is
a Spark expression over those rows: lines are cleaned (byte-order mark,
trailing carriage return), split on the delimiter outside double quotes and
unquoted inside the JVM, and checked per file with aggregations. No line or
file is read on the driver; only per-file metadata (names and headers) ever
is, when a load job writes one table per file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import config
from salesmart.functions import text as TX
from salesmart.operators.joins import bounded_broadcast

# Column lists registered for each kind of delivered file.
REGISTERED_COLUMNS: Mapping[str, Sequence[str]] = {
    "header": ("company", "ordernum", "custnum", "orderdate", "cogs"),
    "line": ("company", "ordernum", "orderline", "partnum", "price", "orderqty"),
    "customer": ("company", "custnum", "custid", "name", "salesrepcode"),
    "salesrep": ("company", "salesrepcode", "name"),
    "item": ("company", "partnum", "product_category"),
}


def is_taken(name: F.Column, extension: str = ".csv") -> F.Column:
    """A top-level file (no '/') with the exact lower-case extension."""
    return ~name.contains("/") & name.endswith(extension)


def table_name_for(name: F.Column, prefix: str = "", extension: str = ".csv") -> F.Column:
    """prefix + file name without its extension, lower-cased, other characters made '_'."""
    stem = F.substring(name, F.lit(1), F.length(name) - F.lit(len(extension)))
    return F.concat(F.lit(prefix), F.regexp_replace(F.lower(stem), "[^a-z0-9_]", "_"))


def taken_lines(landing: DataFrame) -> DataFrame:
    """The raw lines of the files a load takes, selected by name without a join."""
    return landing.where(is_taken(F.col("file_name")))


def ingest_manifest(landing: DataFrame, prefix: str = "") -> DataFrame:
    """The files a load takes and the staging table each one gets."""
    files = landing.select("file_name").distinct()
    return files.where(is_taken(F.col("file_name"))).select(
        "file_name", table_name_for(F.col("file_name"), prefix).alias("table_name"))


def parsed_lines(landing: DataFrame, delimiter: str = config.DEFAULT_DELIMITER) -> DataFrame:
    """The first line and all non-empty ones, cleaned, with raw fields (_raw, quotes kept) and unquoted values (fields)."""
    cleaned = landing.select("file_name", "line_no", TX.clean_line("raw_text").alias("_text"))
    cleaned = cleaned.where((F.col("_text") != "") | (F.col("line_no") == 1))
    raw = TX.split_fields(F.col("_text"), delimiter)
    return cleaned.select("file_name", "line_no", raw.alias("_raw")).select(
        "file_name", "line_no", "_raw", TX.unquote_all(F.col("_raw")).alias("fields"))


def headers(parsed: DataFrame) -> DataFrame:
    """One row per file with its header names and whether they are usable."""
    h = parsed.where(F.col("line_no") == 1).select("file_name", TX.header_names(F.col("_raw")).alias("header"))
    valid = ~F.array_contains("header", "") & (F.size(F.array_distinct("header")) == F.size("header"))
    return h.withColumn("header_valid", valid)


def ingest_header_schema(landing: DataFrame, prefix: str = "") -> DataFrame:
    """Staging schema per taken file: its header fields as text, then the load stamp."""
    h = headers(parsed_lines(taken_lines(landing)))
    fields = h.select("file_name", "header_valid", F.posexplode("header").alias("_pos", "column_name")).select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("ordinal"), "column_name",
        F.lit("string").alias("data_type"), F.col("header_valid").alias("valid"))
    stamp = h.select("file_name", (F.size("header") + 1).cast("int").alias("ordinal"),
                     F.lit("etl_insert_date").alias("column_name"), F.lit("timestamp").alias("data_type"),
                     F.col("header_valid").alias("valid"))
    return fields.unionByName(stamp)


def _overlong(values: F.Column, max_length: int) -> F.Column:
    return F.size(F.filter(values, lambda v: F.length(v) > max_length))


def file_checks(landing: DataFrame, prefix: str = "", max_length: int = config.MAX_FIELD_LENGTH,
                delimiter: str = config.DEFAULT_DELIMITER, parsed: DataFrame | None = None,
                earlier: DataFrame | None = None) -> DataFrame:
    """Per taken file: its header, counts and the first reason it cannot load (NULL if it can).

    Reasons are checked in this order: a table name shared with another
    taken file, an empty or repeated header name, a data row with another
    field count than the header, a field longer than max_length.

    `parsed` may pass the taken files' lines already parsed (as by
    parsed_lines; `_raw` is needed on header lines only), so a load job
    parses the text once for its checks and its writes. `earlier` may name
    files of earlier loads and their tables (`file_name`, `table_name`),
    whose names are taken too.
    """
    manifest = ingest_manifest(landing, prefix)
    if parsed is None:
        parsed = parsed_lines(taken_lines(landing), delimiter)
    h = headers(parsed)
    data = parsed.where(F.col("line_no") > 1).join(
        bounded_broadcast(h.select("file_name", F.size("header").alias("_width"))), "file_name", "left")
    per_file = data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.size("fields") != F.col("_width"), F.lit(1))).alias("ragged_lines"),
        F.sum(_overlong(F.col("fields"), max_length)).alias("_overlong_data"),
    )
    named = manifest if earlier is None else manifest.unionByName(earlier.select("file_name", "table_name")).distinct()
    shared = named.groupBy("table_name").agg(F.count(F.lit(1)).alias("_same_name"))
    j = (manifest.join(shared, "table_name").join(h, "file_name", "left").join(per_file, "file_name", "left"))
    overlong = F.coalesce(F.col("_overlong_data"), F.lit(0)) + F.coalesce(
        _overlong(F.col("header"), max_length), F.lit(0))
    reason = (F.when(F.col("_same_name") > 1, F.lit("table name shared with another delivered file"))
               .when(F.col("header").isNull(), F.lit("file has no header line"))
               .when(~F.col("header_valid"), F.lit("header has an empty or repeated column name"))
               .when(F.coalesce(F.col("ragged_lines"), F.lit(0)) > 0,
                     F.concat(F.lit("rows with a field count other than the header's: "),
                              F.col("ragged_lines").cast("string")))
               .when(overlong > 0, F.concat(F.lit(f"fields longer than {max_length} characters: "),
                                            overlong.cast("string"))))
    return j.select("file_name", "table_name", "header",
                    F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
                    reason.alias("error_message"))


def ingest_delimited(landing: DataFrame, prefix: str = "", max_length: int = config.MAX_FIELD_LENGTH,
                     delimiter: str = config.DEFAULT_DELIMITER) -> DataFrame:
    """Data fields of every loadable file, one row per line and header field, text kept exactly."""
    good = file_checks(landing, prefix, max_length, delimiter).where(F.col("error_message").isNull())
    parsed = parsed_lines(taken_lines(landing), delimiter)
    data = parsed.where(F.col("line_no") > 1).join(
        bounded_broadcast(good.select("file_name", "header")), "file_name")
    exploded = data.select("file_name", "line_no", "header", F.posexplode("fields").alias("_pos", "value"))
    return exploded.select(
        "file_name", "line_no", (F.col("_pos") + 1).cast("int").alias("ordinal"),
        F.element_at("header", F.col("_pos") + 1).alias("column_name"), "value")


def landing_file_profile(landing: DataFrame, max_length: int = config.MAX_FIELD_LENGTH,
                         delimiter: str = config.DEFAULT_DELIMITER) -> DataFrame:
    """Per delivered file, taken or not: data lines, header width, ragged lines, overlong fields."""
    parsed = parsed_lines(landing, delimiter)
    h = parsed.where(F.col("line_no") == 1).select("file_name", F.size("fields").alias("header_fields"))
    stats = parsed.join(bounded_broadcast(h), "file_name", "left").groupBy("file_name").agg(
        F.count(F.when(F.col("line_no") > 1, F.lit(1))).alias("data_lines"),
        F.max(F.when(F.col("line_no") == 1, F.col("header_fields"))).alias("_hf"),
        F.count(F.when((F.col("line_no") > 1) & (F.size("fields") != F.col("header_fields")), F.lit(1)))
         .alias("ragged_lines"),
        F.sum(_overlong(F.col("fields"), max_length)).alias("overlong_fields"),
    )
    files = landing.select("file_name").distinct()
    return files.join(stats, "file_name", "left").select(
        "file_name",
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.col("_hf").cast("int").alias("header_fields"),
        F.coalesce(F.col("ragged_lines"), F.lit(0)).cast("bigint").alias("ragged_lines"),
        F.coalesce(F.col("overlong_fields"), F.lit(0)).cast("bigint").alias("overlong_fields"),
        is_taken(F.col("file_name")).alias("taken"))


def header_schema_check(landing: DataFrame,
                        registered: Mapping[str, Sequence[str]] = REGISTERED_COLUMNS) -> DataFrame:
    """Compare each taken file's header with the column list registered for its kind."""
    h = headers(parsed_lines(taken_lines(landing)))
    kind = F.substring_index(F.col("file_name"), "_", 1)
    reg_rows = [(k, list(v)) for k, v in registered.items()]
    reg = h.sparkSession.createDataFrame(reg_rows, "kind string, expected array<string>")
    j = h.withColumn("kind", kind).join(F.broadcast(reg), "kind", "left")
    missing = F.size(F.array_except("expected", "header")) > 0
    extra = F.size(F.array_except("header", "expected")) > 0
    result = (F.when(F.col("expected").isNull(), "unknown_kind").when(missing, "missing_columns")
               .when(extra, "extra_columns").otherwise("match"))
    return j.select("file_name", "kind", result.alias("result"))
