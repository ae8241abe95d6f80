"""Jobs that build the full warehouse from a market's latest delivery."""

from pyspark.sql import DataFrame, SparkSession

from staymart.plans.catalog import trace_records
from staymart.plans.reconcile import reconcile
from staymart.plans.refresh import refresh, row_counts, stage
from staymart.sources.market import Market
from staymart.sources.store import Warehouse


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 22 tables from the source CSV files and return their row counts."""
    return row_counts(refresh(Market(spark, data_dir).landing(), Warehouse.of(spark)))


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse and reconcile control totals from the source files to the marts."""
    landing = Market(spark, data_dir).landing().as_of_now()
    warehouse = Warehouse.of(spark)
    return reconcile(landing, warehouse, refresh(landing, warehouse))


def raw_record_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the source files and trace each record key (ID or name) to staging or quarantine."""
    warehouse = Warehouse.of(spark)
    stage(Market(spark, data_dir).landing(), warehouse)
    return trace_records(warehouse)
