"""End-to-end jobs: build and check the basket and sales marts, move data between the
warehouse, files and the catalog, and refresh stored tables incrementally.

Every job writes through Spark's own sinks (Parquet, catalog tables, JDBC), so a
failed task is retried by Spark and a rerun replaces, never doubles, what a job
owns. Only per-table status rows and counts are assembled on the driver.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwright.functions.pseudonyms import key_token
from cartwright.operators import baskets as bops
from cartwright.operators import daily_totals, history
from cartwright.operators import quality as q
from cartwright.operators import sales as sops
from cartwright.operators import sales_analytics as sa
from cartwright.operators.reconcile import row_differences
from cartwright.operators.staging import stage
from cartwright.plans.quality import BASKET_CHECKS, SALES_CHECKS
from cartwright.sources import catalog
from cartwright.sources.files import open_parquet, overwrite_partitions, read_csv_tree, read_if_present, repartition_output
from cartwright.sources.tables import BasketSource, SalesSource
from cartwright.sources.warehouse import Split, Warehouse, replace_warehouse_rows, scan_warehouse, sink_warehouse

BASKET_SILVER = "basket_silver"
SALES_SILVER = "sales_silver"
SALES_GOLD = "sales_gold"

CUSTOMER_COLUMNS = "customer_key bigint, customer string, country_key int, market_segment string"
BASKET_FEATURE_TABLES = ["order_products", "order_products_prior", "user_features_1", "user_features_2", "up_features", "prd_features"]
# The six basket source tables exported from the warehouse, in export order.
BASKET_EXPORT_TABLES = ["orders", "products", "departments", "aisles", "order_products__prior", "order_products__train"]


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where catalog tables live by default."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def build_basket_features(
    spark: SparkSession, src: BasketSource, location_root: str, database: str = BASKET_SILVER
) -> DataFrame:
    """Store the six basket feature tables under ``location_root`` and check them.

    The prior-order lines are stored first, bucketed by (user_id, product_id), and read
    back, so the per-(user, product) aggregation reads them without a shuffle; those
    counts are staged once, so the order join and the pair aggregation each run once
    for all downstream tables. Returns the 28-check report over the stored tables;
    failing checks are reported, never fixed.
    """
    root = location_root.rstrip("/")

    def store(df: DataFrame, name: str, bucket_by: list[str] | None = None) -> DataFrame:
        return catalog.materialize_table(spark, df, name, f"{root}/{name}", database, bucket_by=bucket_by)

    lines = store(bops.order_products(src.prior, src.train), "order_products")
    opp = store(bops.order_products_prior(src.orders, lines), "order_products_prior", ["user_id", "product_id"])
    uf1 = store(bops.user_features_1(src.orders), "user_features_1")
    staging = f"{root}/_staging/user_product_stats"
    bops.user_product_stats(opp).write.mode("overwrite").parquet(staging)
    stats = spark.read.parquet(staging)
    uf2 = store(bops.user_features_2(opp, stats), "user_features_2")
    up = store(bops.up_features(opp, stats), "up_features")
    prd = store(bops.prd_features(opp, stats), "prd_features")
    models = {
        "order_products": lines,
        "order_products_prior": opp,
        "user_features_1": uf1,
        "user_features_2": uf2,
        "up_features": up,
        "prd_features": prd,
    }
    return q.run_checks(models, BASKET_CHECKS)


def daily_sales_view_sql(silver: str) -> str:
    """Spark SQL of daily sales over the stored silver tables (summed per customer and day first)."""
    return f"""
WITH per_customer_day AS (
  SELECT customer_key, order_date, sum(total_price) AS sales
  FROM `{silver}`.`clean_orders` GROUP BY customer_key, order_date
)
SELECT r.region, c.country, o.order_date, CAST(sum(o.sales) AS DECIMAL(28,2)) AS sales
FROM per_customer_day o
JOIN `{silver}`.`dim_customer` cu ON o.customer_key = cu.customer_key
JOIN `{silver}`.`dim_country` c ON cu.country_key = c.country_key
JOIN `{silver}`.`dim_region` r ON c.region_key = r.region_key
GROUP BY r.region, c.country, o.order_date
"""


def build_sales_mart(
    spark: SparkSession,
    src: SalesSource,
    location_root: str,
    silver: str = SALES_SILVER,
    gold: str = SALES_GOLD,
) -> tuple[DataFrame, DataFrame]:
    """Store the sales dimensions and clean orders, publish daily sales as a view, check the orders.

    Returns ``(view, checks)``; the check report is also stored as
    ``<silver>.clean_orders_checks``. The view is SQL over the stored tables, so a
    rebuild of those tables shows in it without publishing it again.
    """
    root = location_root.rstrip("/")
    tables = {
        "dim_region": sops.dim_region(src.regions),
        "dim_country": sops.dim_country(src.nations),
        "dim_customer": sops.dim_customer(src.customers),
        "clean_orders": sops.clean_orders(src.orders),
    }
    stored = {name: catalog.materialize_table(spark, df, name, f"{root}/{name}", silver) for name, df in tables.items()}
    view = catalog.publish_view(spark, gold, "daily_sales", daily_sales_view_sql(silver))
    checks = q.run_checks({"clean_orders": stored["clean_orders"]}, SALES_CHECKS)
    catalog.materialize_table(spark, checks, "clean_orders_checks", f"{root}/clean_orders_checks", silver)
    return view, spark.table(f"`{silver}`.`clean_orders_checks`")


def erase_users(
    spark: SparkSession, users: DataFrame, sources: str, location_root: str, database: str = BASKET_SILVER
) -> DataFrame:
    """Erase ``users`` (``user_id``) from the stored basket tables and report each table's rows before and after.

    Database ``sources`` holds grocery_orders and both line tables. Lines go if their order_id belonged to a listed user,
    and the six feature tables, stored as by :func:`build_basket_features`, are built again from what is left, because
    product counts include erased purchases. Unknown users change nothing.

    Orders are erased last: they tell which lines belong to whom, so a run that failed halfway can be repeated. The rows
    that a table keeps are first written under ``location_root``, since a table can't be read while it is replaced.
    """
    root = location_root.rstrip("/")
    lines = ["order_products__prior", "order_products__train"]
    names = [f"`{sources}`.`{t}`" for t in ["grocery_orders", *lines]] + [f"`{database}`.`{t}`" for t in BASKET_FEATURE_TABLES]
    before = {name: spark.table(name).count() for name in names}

    def replace(table: str, kept: DataFrame) -> DataFrame:
        path = f"{root}/_staging/{table}"
        kept.write.mode("overwrite").parquet(path)
        return catalog.insert_overwrite(spark, spark.read.parquet(path), f"`{sources}`.`{table}`")

    listed = users.select("user_id").where("user_id IS NOT NULL").distinct()
    orders = spark.table(f"`{sources}`.`grocery_orders`")
    erased = orders.join(listed, "user_id", "left_semi").select("order_id").distinct()
    prior, train = [replace(t, spark.table(f"`{sources}`.`{t}`").join(erased, "order_id", "left_anti")) for t in lines]
    orders = replace("grocery_orders", orders.join(listed, "user_id", "left_anti"))
    build_basket_features(spark, BasketSource(orders, prior, train, None, None, None), root, database)
    counts = [(name.split("`")[3], before[name], spark.table(name).count()) for name in names]
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_after bigint")


def apply_customer_extract(spark: SparkSession, extract: DataFrame, extract_date: date, location: str) -> None:
    """Bring the customer history stored at ``location`` up to the ``extract`` of ``extract_date``.

    ``extract`` has the columns of the customer dimension and a row per customer_key. Extracts come in the order of their
    dates; the latest may be applied again, corrected or not, and replaces what it changed before.
    """
    schema = f"{CUSTOMER_COLUMNS}, {history.VERSION_COLUMNS}, extract_date date"
    log = read_if_present(spark, location, schema)
    if not log.where(F.col("extract_date") > F.lit(extract_date)).isEmpty():
        raise ValueError(f"{location} already holds an extract later than {extract_date}")
    earlier = history.versions(log.where(F.col("extract_date") < F.lit(extract_date)), "customer_key")
    changes = history.version_changes(earlier.where("valid_to IS NULL"), extract, "customer_key", extract_date)
    changes.write.mode("overwrite").parquet(f"{location.rstrip('/')}/extract_date={extract_date.isoformat()}")


def customer_history(spark: SparkSession, location: str) -> DataFrame:
    """Every version of every customer stored at ``location``, with its first day and the day it ended (NULL while current)."""
    log = read_if_present(spark, location, f"{CUSTOMER_COLUMNS}, {history.VERSION_COLUMNS}, extract_date date")
    return history.versions(log, "customer_key")


def orders_as_of_customer(spark: SparkSession, orders: DataFrame, location: str) -> DataFrame:
    """Clean ``orders`` with their customer's name, country and segment as they were on the order date.

    ``location`` holds the customer history. An order without a date, a customer key or a version on that date has NULLs.
    """
    return history.as_of(orders, customer_history(spark, location), "customer_key", "order_date")


def share_sales(spark: SparkSession, customers: DataFrame, orders: DataFrame, secret: str, location_root: str, database: str) -> DataFrame:
    """Store raw ``customers`` and ``orders`` for analysts in ``database``, with tokens in place of customer keys.

    Names, phone numbers and comments are left out. A customer has the same token in both tables and in every run with
    the same ``secret``. Returns the orders.
    """
    root = location_root.rstrip("/")
    token = lambda key: key_token(F.col(key), secret).alias("customer_token")
    shared = customers.select(token("c_custkey"), "c_nationkey", "c_mktsegment")
    catalog.materialize_table(spark, shared, "customers", f"{root}/customers", database)
    shared = orders.select("o_orderkey", token("o_custkey"), "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority")
    return catalog.materialize_table(spark, shared, "orders", f"{root}/orders", database)


def apply_order_changes(removed: DataFrame, added: DataFrame, sales: SalesSource, batch: int, location: str) -> None:
    """Bring the daily totals stored at ``location`` up to date with one numbered batch of order changes.

    ``removed`` holds the raw orders that no longer count, ``added`` those that count from now on; a corrected order
    is in both, as it was and as it is. The customers, nations and regions of ``sales`` say where an order belongs.
    Applying a batch again replaces what it changed before, so a rerun changes nothing.
    """
    dimensions = sops.dim_customer(sales.customers), sops.dim_country(sales.nations), sops.dim_region(sales.regions)
    changes = daily_totals.daily_changes(sops.clean_orders(removed), sops.clean_orders(added), *dimensions)
    changes.write.mode("overwrite").parquet(f"{location.rstrip('/')}/batch={batch}")


def stored_daily_sales(spark: SparkSession, location: str) -> DataFrame:
    """Sales per region, country and order date after all batches stored at ``location``."""
    columns = "region string, country string, order_date date, sales decimal(38,2), orders long, batch long"
    return daily_totals.daily_totals(read_if_present(spark, location, columns))


def basket_features_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the basket feature tables in the session warehouse and report their 28 checks."""
    return build_basket_features(spark, BasketSource.load(spark, root), f"{warehouse_root(spark)}/{BASKET_SILVER}.db")


def sales_mart_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the sales mart in the session warehouse and return the daily sales view."""
    view, _ = build_sales_mart(spark, SalesSource.load(spark, root), f"{warehouse_root(spark)}/{SALES_SILVER}.db")
    return view


def quarterly_sales_job(
    spark: SparkSession, database: str, table: str, wh: Warehouse, target: str = "aggregated_sales"
) -> DataFrame:
    """Roll the catalog table of sales records up by quarter and append it to the warehouse.

    The rollup is staged between the warehouse write and the caller's read. A rerun
    appends again.
    """
    rollup = stage(sops.quarterly_sales(catalog.scan_catalog(spark, database, table)))
    sink_warehouse(rollup, wh, target, mode="append")
    return rollup


def merge_into_warehouse(spark: SparkSession, rows: DataFrame, wh: Warehouse, table: str, keys: list[str]) -> DataFrame:
    """Put ``rows`` in place of those of the remote ``table`` with the same ``keys``, add the others, and return the table.

    NULL keys equal each other, and text is compared exactly, which databases that ignore case or trailing blanks would not
    do. Merging the same rows again changes nothing, and a merge that fails leaves the table as it was. The whole table is
    written anew, so this is meant for rollups. Only one merge may run at a time.
    """
    new = stage(rows)
    stored = scan_warehouse(spark, wh, table)
    same = reduce(lambda a, b: a & b, [stored[k].eqNullSafe(new[k]) for k in keys])
    replace_warehouse_rows(stored.join(new, same, "left_anti").unionByName(new), wh, table)
    return scan_warehouse(spark, wh, table)


def reconcile_export(spark: SparkSession, wh: Warehouse, tables: list[str], root: str, splits: dict[str, Split] | None = None) -> DataFrame:
    """Compare each remote table with its exported snapshot ``<root>/<table>`` and count the missing and surplus rows.

    The status is 'equal', 'different' or, without a snapshot, 'absent'. ``splits`` are those of :func:`export_tables`.
    """

    def compared(name: str) -> DataFrame:
        source = scan_warehouse(spark, wh, name, (splits or {}).get(name))
        snapshot = open_parquet(spark, f"{root.rstrip('/')}/{name}")
        counts = row_differences(source, source.limit(0) if snapshot is None else snapshot)
        status = F.when(F.col("missing_rows") + F.col("surplus_rows") == 0, "equal").otherwise("different")
        return counts.select(
            F.lit(name).alias("table_name"),
            F.col("source_rows").alias("warehouse_rows"),
            F.col("copy_rows").alias("snapshot_rows"),
            "missing_rows",
            "surplus_rows",
            (F.lit("absent") if snapshot is None else status).alias("status"),
        )

    return reduce(DataFrame.unionByName, map(compared, tables))


def export_tables(
    spark: SparkSession,
    wh: Warehouse,
    tables: list[str],
    root: str,
    files_per_table: int = 10,
    splits: dict[str, Split] | None = None,
) -> DataFrame:
    """Snapshot each remote table to ``<root>/<table>`` as Parquet in ``files_per_table`` files.

    Tables run in list order. Each is read twice: its partitions are counted first, so that
    the files come out even. ``splits`` names a numeric column per large table so that it
    is read by several parallel queries instead of one connection. A table that fails
    is reported with its error, its folder is left as it was, and the remaining
    tables still run.
    """
    status = []
    for name in tables:
        try:
            df = scan_warehouse(spark, wh, name, (splits or {}).get(name))
            obs = Observation(f"export_{name}")
            counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
            repartition_output(counted, files_per_table).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}")
            status.append((name, int(obs.get["rows"]), "ok", None))
        except Exception as exc:  # one failing table must not stop the export
            status.append((name, None, "failed", str(exc).strip() or type(exc).__name__))
    return spark.createDataFrame(status, "table_name string, row_count bigint, status string, error string")


def load_csv_to_warehouse(
    spark: SparkSession, paths: str | list[str], wh: Warehouse, table: str, schema: StructType | str | None = None
) -> DataFrame:
    """Append every data line of every headered CSV file under ``paths`` to the remote ``table``.

    Values stay text unless ``schema`` gives their types; files whose headers differ make the job fail before any row is
    misaligned. With types, all values are read and checked before the first row is appended: one that
    its type can't hold exactly fails the load, and the target stays as it was. Returns the rows that were read.
    """
    rows = read_csv_tree(spark, paths, schema)
    if schema is not None:
        rows.write.format("noop").mode("overwrite").save()
    sink_warehouse(rows, wh, table, mode="append")
    return rows


def validate_and_quarantine(
    spark: SparkSession, records: DataFrame, quarantine_table: str, location: str
) -> DataFrame:
    """Store failing sales records with their rule number as ``quarantine_table`` at ``location``.

    Returns the valid records. The quarantine is rebuilt on every run, so a rerun
    replaces it rather than adding to it.
    """
    valid, quarantine = sa.validate_sales_records(records)
    catalog.materialize_table(spark, quarantine, quarantine_table, location)
    return valid


def validate_sales_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed valid sales records; failures go to the catalog table ``sales_records_quarantine``."""
    name = "sales_records_quarantine"
    records = SalesSource.load(spark, root).records
    return validate_and_quarantine(spark, records, name, f"{warehouse_root(spark)}/{name}")


def by_date(clean: DataFrame) -> DataFrame:
    """Clean orders range-partitioned by (order_date, order_key) over the shuffle width.

    Each writing task gets a contiguous run of dates, so a date folder gets few
    files; a date holding a large share of the orders is cut into several tasks by
    its order keys instead of landing in one. The explicit count keeps adaptive
    execution from merging all dates into a single writing task.
    """
    width = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return clean.repartitionByRange(width, "order_date", "order_key")


def store_clean_orders_by_date(clean: DataFrame, path: str) -> None:
    """Store clean orders partitioned by order_date, replacing the whole dataset.

    Rows are first range-partitioned by date (:func:`by_date`), so each date folder
    gets few files instead of one per input task, and the dates are written by the
    session's shuffle width of tasks in parallel.
    """
    by_date(clean).write.mode("overwrite").partitionBy("order_date").parquet(path)


def refresh_clean_orders(raw_batch: DataFrame, path: str) -> None:
    """Replace, in the stored clean orders at ``path``, exactly the order dates the batch holds.

    The batch is cleaned as clean orders are; dynamic partition overwrite then swaps
    only those dates (the NULL date included) and leaves all others untouched, so
    applying the same batch twice gives the same table.
    """
    overwrite_partitions(by_date(sops.clean_orders(raw_batch)), path, ["order_date"])


def read_clean_orders_by_date(spark: SparkSession, path: str) -> DataFrame:
    """The stored clean orders with their columns in the usual order and types."""
    df = spark.read.parquet(path)
    return df.select("order_key", F.col("order_date").cast("date").alias("order_date"), "customer_key", "total_price")
