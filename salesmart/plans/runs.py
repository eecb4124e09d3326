"""Entry points: each takes (spark, source_folder) and returns a DataFrame.

The source folder holds the staging tables as `<name>.parquet`. Jobs that
store tables write them under the warehouse root of the session (see
salesmart.plans.storage), in a sub-folder named after the source folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart import config
from salesmart.operators import cohorts as CO
from salesmart.operators import demand, drivers, history, part_margin, pricing, restatement
from salesmart.operators import hierarchy as HI
from salesmart.operators import logs as LG
from salesmart.operators import merge as MG
from salesmart.operators import quality as Q
from salesmart.operators import revenue as R
from salesmart.plans import ingest as IN
from salesmart.plans import warehouse as W
from salesmart.plans.storage import Warehouse
from salesmart.sources import landing as L
from salesmart.sources.staging import read_table
from salesmart.operators import margin as M
from salesmart.operators import repair as RP
from salesmart.operators import star as S
from salesmart.operators import validation as V
from salesmart.sources.staging import read_staging


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return S.fct_sales_transaction(read_staging(spark, folder))


def company_universe(spark: SparkSession, folder: str) -> DataFrame:
    return HI.company_universe(read_staging(spark, folder))


def company_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return HI.company_hierarchy(read_staging(spark, folder))


def company_hierarchy_casefold(spark: SparkSession, folder: str) -> DataFrame:
    return HI.company_hierarchy(read_staging(spark, folder), case_sensitive=False)


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return S.sales_rollup(read_staging(spark, folder))


def fact_view(spark: SparkSession, folder: str) -> DataFrame:
    return _fact(spark, folder)


def gm_raw_cogs(spark: SparkSession, folder: str) -> DataFrame:
    return M.gm_raw_cogs(_fact(spark, folder))


def gm_zero_revenue_no_cogs(spark: SparkSession, folder: str) -> DataFrame:
    return M.gm_zero_revenue_no_cogs(_fact(spark, folder))


def gm_actual_vs_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    return M.gm_actual_vs_adjusted(_fact(spark, folder))


def avg_unit_cost(spark: SparkSession, folder: str) -> DataFrame:
    return M.avg_unit_cost(_fact(spark, folder))


def gm_imputed_cogs(spark: SparkSession, folder: str) -> DataFrame:
    return M.gm_imputed_cogs(_fact(spark, folder))


def gm_raw_cogs_check(spark: SparkSession, folder: str) -> DataFrame:
    return M.gm_raw_cogs_check(_fact(spark, folder))


def gm_proxy_cost(spark: SparkSession, folder: str) -> DataFrame:
    return M.gm_proxy_cost(_fact(spark, folder))


def gm_residual(spark: SparkSession, folder: str) -> DataFrame:
    return M.gm_residual(_fact(spark, folder))


def zero_revenue_count(spark: SparkSession, folder: str) -> DataFrame:
    return RP.zero_revenue_count(_fact(spark, folder))


def order_caps(spark: SparkSession, folder: str) -> DataFrame:
    return V.order_caps(_fact(spark, folder))


def gm_order_capped(spark: SparkSession, folder: str) -> DataFrame:
    return V.gm_order_capped(V.order_caps(_fact(spark, folder)))


def gm_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return V.gm_month_over_month(V.gm_order_capped(V.order_caps(_fact(spark, folder))))


def validation_view(spark: SparkSession, folder: str) -> DataFrame:
    return V.validation_view(_fact(spark, folder))


def gm_by_region_order_capped(spark: SparkSession, folder: str) -> DataFrame:
    return V.gm_by_region_order_capped(_fact(spark, folder))


def gm_by_salesrep_order_capped(spark: SparkSession, folder: str) -> DataFrame:
    return V.gm_by_salesrep_order_capped(_fact(spark, folder))



def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.for_source(spark, folder)


def entity_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    df, _ = W.store_entity_hierarchy(_wh(spark, folder), read_staging(spark, folder))
    return df


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    wh.publish(S.dim_customer(read_staging(spark, folder).customer), W.DIM_CUSTOMER)
    return wh.read(W.DIM_CUSTOMER)


def dim_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the customers' versions and return them."""
    wh = _wh(spark, folder)
    wh.publish(history.dim_customer_history(read_table(spark, folder, config.CUSTOMER)), W.DIM_CUSTOMER_HISTORY)
    return wh.read(W.DIM_CUSTOMER_HISTORY)


def rep_credit_at_order_date(spark: SparkSession, folder: str) -> DataFrame:
    s = read_staging(spark, folder)
    return history.rep_credit_at_order_date(s.line, s.header, history.dim_customer_history(s.customer))


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.revenue_change_drivers(_fact(spark, folder))


def repeat_delivery_impact(spark: SparkSession, folder: str) -> DataFrame:
    s = read_staging(spark, folder)
    return restatement.repeat_delivery_impact(S.fct_sales_transaction(s), s.line, s.header)


def margin_restatement_history(spark: SparkSession, folder: str) -> DataFrame:
    return restatement.margin_restatement_history(read_table(spark, folder, config.LINE), read_table(spark, folder, config.HEADER))


def discount_leakage(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.discount_leakage(_fact(spark, folder))


def margin_by_part(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact with shared-out order costs and report each part's margin from it."""
    return part_margin.margin_by_part(W.store_costed_fact(_wh(spark, folder), read_staging(spark, folder)))


def part_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return demand.part_demand_forecast(_fact(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    wh.publish(S.dim_product(read_staging(spark, folder).item), W.DIM_PRODUCT)
    return wh.read(W.DIM_PRODUCT)


def dim_salesrep(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    wh.publish(S.dim_salesrep(read_staging(spark, folder).salesrep), W.DIM_SALESREP)
    return wh.read(W.DIM_SALESREP)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    wh.publish(S.dim_date(_fact(spark, folder)), W.DIM_DATE)
    return wh.read(W.DIM_DATE)


def fct_sales_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the fact, re-register the views that read it, return the stored rows."""
    wh = _wh(spark, folder)
    staging = read_staging(spark, folder)
    W.store_fact(wh, staging)
    W.register_views(spark, wh, staging)
    return wh.read(W.FACT)


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    return W.build_star_schema(spark, _wh(spark, folder), read_staging(spark, folder))


def validation_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    return W.validation_refresh(spark, _wh(spark, folder), read_staging(spark, folder),
                                read_table(spark, folder, config.REPORTED_MARGIN))


def publish_fact_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    return W.publish_fact_partitioned(_wh(spark, folder), _fact(spark, folder))


# ---- reports ------------------------------------------------------------------------------

def revenue_by_entity(spark: SparkSession, folder: str) -> DataFrame:
    return R.revenue_by_entity(S.sales_rollup(read_staging(spark, folder)))


def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return R.revenue_by_region(S.sales_rollup(read_staging(spark, folder)))


def revenue_by_company(spark: SparkSession, folder: str) -> DataFrame:
    return R.revenue_by_company(S.sales_rollup(read_staging(spark, folder)))


def revenue_by_salesrep(spark: SparkSession, folder: str) -> DataFrame:
    return R.revenue_by_salesrep(S.sales_rollup(read_staging(spark, folder)))


def hierarchy_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    return R.hierarchy_drilldown(S.sales_rollup(read_staging(spark, folder)))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    staging = read_staging(spark, folder)
    return R.revenue_by_category(S.fct_sales_transaction(staging), staging.item)


def category_month_mix(spark: SparkSession, folder: str) -> DataFrame:
    staging = read_staging(spark, folder)
    return R.category_month_mix(S.fct_sales_transaction(staging), staging.item)


def customer_lifetime_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return R.customer_lifetime_revenue(_fact(spark, folder))


def rep_customer_coverage(spark: SparkSession, folder: str) -> DataFrame:
    staging = read_staging(spark, folder)
    return R.rep_customer_coverage(S.fct_sales_transaction(staging), S.dim_salesrep(staging.salesrep))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_products_by_revenue(_fact(spark, folder))


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_customers_by_revenue(_fact(spark, folder))


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_revenue_trend(_fact(spark, folder))


def revenue_ytd_running(spark: SparkSession, folder: str) -> DataFrame:
    return R.revenue_ytd_running(_fact(spark, folder))


def order_size_bands(spark: SparkSession, folder: str) -> DataFrame:
    return R.order_size_bands(_fact(spark, folder))


def approx_line_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_line_revenue_quantiles(_fact(spark, folder))


def approx_distinct_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_distinct_customers_monthly(read_table(spark, folder, config.HEADER))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return CO.customer_cohort_retention(read_table(spark, folder, config.HEADER))


def validation_diff(spark: SparkSession, folder: str) -> DataFrame:
    return V.validation_diff(V.validation_view(_fact(spark, folder)),
                             read_table(spark, folder, config.REPORTED_MARGIN))


def source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Source, fact and rollup totals; fact and rollup come from one join and one aggregation."""
    staging = read_staging(spark, folder)
    stats = V.stage_totals(S.priced_lines(staging.line), "source").unionByName(
        V.fact_and_rollup_totals(S.lines_with_orders(staging)))
    return V.reconcile_stage_totals(stats)


# ---- data quality -------------------------------------------------------------------------

def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    s = read_staging(spark, folder)
    return Q.orphan_order_lines(s.line, s.header)


def orders_unknown_customer(spark: SparkSession, folder: str) -> DataFrame:
    s = read_staging(spark, folder)
    return Q.orders_unknown_customer(s.header, s.customer)


def unknown_part_lines(spark: SparkSession, folder: str) -> DataFrame:
    s = read_staging(spark, folder)
    return Q.unknown_part_lines(s.line, s.item)


def unmatched_rep_codes(spark: SparkSession, folder: str) -> DataFrame:
    s = read_staging(spark, folder)
    return Q.unmatched_rep_codes(s.customer, s.salesrep)


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_key_report(read_staging(spark, folder).tables())


def staging_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    return Q.staging_type_inference(read_staging(spark, folder).tables())


def late_arriving_orders(spark: SparkSession, folder: str) -> DataFrame:
    return Q.late_arriving_orders(read_table(spark, folder, config.HEADER))


def customer_name_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return Q.customer_name_duplicates(read_table(spark, folder, config.CUSTOMER))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store clean and quarantined lines apart; return the quarantined rows with reasons."""
    wh = _wh(spark, folder)
    clean, bad = Q.split_quarantine(read_table(spark, folder, config.LINE))
    wh.publish(clean, "order_line_clean")
    wh.publish(bad, "order_line_quarantine")
    return wh.read("order_line_quarantine")


def load_history_summary(spark: SparkSession, folder: str) -> DataFrame:
    return LG.load_history_summary(read_table(spark, folder, config.JOB_LOGS))


def error_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    return LG.error_log_summary(read_table(spark, folder, config.ERROR_LOGS))


# ---- merges -------------------------------------------------------------------------------

def latest_customer_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered customers into the stored snapshot and return it."""
    return W.merge_stored(_wh(spark, folder), read_table(spark, folder, config.CUSTOMER),
                          "customer_current", MG.CUSTOMER_KEY, MG.latest_customer_snapshot)


def upsert_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered order lines into the stored current lines and return them."""
    return W.merge_stored(_wh(spark, folder), read_table(spark, folder, config.LINE),
                          "order_line_current", MG.LINE_KEY, MG.upsert_order_lines)


def upsert_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered order headers into the stored current orders and return them."""
    return W.merge_stored(_wh(spark, folder), read_table(spark, folder, config.HEADER),
                          "order_header_current", MG.HEADER_KEY, MG.upsert_order_headers)


# ---- loading delivered files --------------------------------------------------------------

def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, config.LANDING_LINE)


def ingest_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return L.ingest_manifest(_landing(spark, folder))


def ingest_header_schema(spark: SparkSession, folder: str) -> DataFrame:
    return L.ingest_header_schema(_landing(spark, folder))


def ingest_delimited(spark: SparkSession, folder: str) -> DataFrame:
    return L.ingest_delimited(_landing(spark, folder))


def landing_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    return L.landing_file_profile(_landing(spark, folder))


def header_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    return L.header_schema_check(_landing(spark, folder))


def ingest_audit_stamp(spark: SparkSession, folder: str) -> DataFrame:
    return IN.audit_stamp(read_table(spark, folder, config.LINE), IN.utc_now())


def ingest_replace_table(spark: SparkSession, folder: str) -> DataFrame:
    return IN.replace_table(spark, _wh(spark, folder), read_table(spark, folder, config.HEADER),
                            "staging/order_header")


def ingest_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    return IN.LoadRun(spark, _wh(spark, folder)).run(_landing(spark, folder))


def etl_job_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load and return the job-log rows it appended."""
    wh = _wh(spark, folder)
    _, job_rows, err_rows = IN.LoadRun(spark, wh).load(_landing(spark, folder))
    IN.append_logs(spark, wh, job_rows, err_rows)
    return spark.createDataFrame(job_rows, IN.JOB_LOG_SCHEMA)


def etl_error_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load and return the error-log rows it appended."""
    wh = _wh(spark, folder)
    _, job_rows, err_rows = IN.LoadRun(spark, wh).load(_landing(spark, folder))
    IN.append_logs(spark, wh, job_rows, err_rows)
    return spark.createDataFrame(err_rows, IN.ERROR_LOG_SCHEMA)


# ---- streams ------------------------------------------------------------------------------

def streaming_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the delivered order lines and headers through the monthly revenue job and return its totals.

    Its state lies at a fixed place for each source folder, so a later run
    goes on where the last one ended and counts every line once.
    """
    from salesmart.streaming import monthly_revenue as MR

    state = _wh(spark, folder).path("monthly_revenue")
    # Streams take a folder or a pattern; as a pattern, the name also fits a table that is a single file.
    lines, headers = (f"{folder}/{{{name}.parquet}}" for name in (config.LINE, config.HEADER))
    MR.start(spark, lines, headers, state).awaitTermination()
    return MR.current_totals(spark, state)
