"""The job's results under fixed names, for anyone to query.

Every run of the job stores its tables in a fresh folder. Publishing points the
names there one by one; nothing is copied or deleted, and a query that is
running goes on with the version it began with. A table whose columns changed
gets the new ones. Relations that follow from a table alone are views.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.plans.refresh import run_refresh
from procurelens.session import run_dir

# Published name: the table's folder inside the job's target.
TABLES = {
    "invoices": "invoices/supplier_invoice_data",
    "po_lines": "po/po_monthly",
    "gazetteer": "gazetteer/zcta_2021",
    "suppliers": "suppliers/supplier_case",
    "reconciliation": "purchase_orders_and_invoices",
    "zip_weather": "supplier_zip_code_weather",
    "final": "final_po_inv_supplier_weather",
    "zip_station_nearest": "zip_station_nearest",
}
_ZIP5 = "lpad(substring(regexp_replace(trim(postalpostalcode), '[^0-9]', ''), 1, 5), 5, '0')"
VIEWS = {
    "supplier_zip5": f"SELECT supplierid AS supplier_id, {_ZIP5} AS zip5 FROM {{namespace}}.suppliers WHERE trim(postalpostalcode) != ''",
    "supplier_distinct_zips": f"SELECT DISTINCT {_ZIP5} AS zip FROM {{namespace}}.suppliers WHERE postalpostalcode RLIKE '[0-9]'",
    "zip_centroids": "SELECT lpad(trim(zcta5), 5, '0') AS zip, centroid_lat AS zip_lat, centroid_lon AS zip_lon "
                     "FROM {namespace}.gazetteer WHERE zcta5 IS NOT NULL",
}


def publish(spark: SparkSession, target: str, namespace: str = "procurement") -> None:
    """Name the tables that the job stored in ``target``, in place of an earlier version."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for name, folder in TABLES.items():
        location = f"{target}/{folder}".replace("'", "\\'")
        if spark.catalog.tableExists(f"{namespace}.{name}") and \
                spark.table(f"{namespace}.{name}").dtypes != spark.read.parquet(f"{target}/{folder}").dtypes:
            # The table only names a folder: dropping it deletes no data.
            spark.sql(f"DROP TABLE {namespace}.{name}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{name} USING parquet LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {namespace}.{name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(f"{namespace}.{name}")
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {query.format(namespace=namespace)}")


def published_results(spark: SparkSession, folder: str, namespace: str = "procurement") -> DataFrame:
    """Run the job, publish its results and list every published relation with its columns and rows."""
    target = run_dir(spark, "published_results")
    run_refresh(spark, folder, target)
    publish(spark, target, namespace)
    found = {name: spark.table(f"{namespace}.{name}") for name in [*TABLES, *VIEWS]}
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("relation"), F.array(*map(F.lit, df.columns)).alias("columns"), "row_count")
        for name, df in found.items()])
