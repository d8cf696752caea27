"""Read the source tables of the two workloads from a folder of Parquet datasets.

Each table is one Parquet dataset named ``<root>/<table>.parquet``. Reads are lazy:
Catalyst prunes columns and pushes filters into the scan of whatever a query uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

BASKET_TABLES = (
    "grocery_orders",
    "order_products__prior",
    "order_products__train",
    "products",
    "aisles",
    "departments",
)
SALES_TABLES = (
    "regions_raw_csv",
    "nations_raw_csv",
    "customers_raw_csv",
    "orders_raw_csv",
    "sales_records_csv",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet dataset ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class BasketSource:
    """The grocery-basket source tables."""

    orders: DataFrame
    prior: DataFrame
    train: DataFrame
    products: DataFrame
    aisles: DataFrame
    departments: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "BasketSource":
        return cls(
            orders=read_table(spark, root, "grocery_orders"),
            prior=read_table(spark, root, "order_products__prior"),
            train=read_table(spark, root, "order_products__train"),
            products=read_table(spark, root, "products"),
            aisles=read_table(spark, root, "aisles"),
            departments=read_table(spark, root, "departments"),
        )


@dataclass(frozen=True)
class SalesSource:
    """The sales extracts."""

    regions: DataFrame
    nations: DataFrame
    customers: DataFrame
    orders: DataFrame
    records: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "SalesSource":
        return cls(
            regions=read_table(spark, root, "regions_raw_csv"),
            nations=read_table(spark, root, "nations_raw_csv"),
            customers=read_table(spark, root, "customers_raw_csv"),
            orders=read_table(spark, root, "orders_raw_csv"),
            records=read_table(spark, root, "sales_records_csv"),
        )
