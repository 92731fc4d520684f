"""Publishing the tables of the refresh by name, so that users find and query them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.plans.medallion import Medallion
from eventlake.plans.refresh_jobs import refresh_pipeline
from eventlake.session import new_work_dir
from eventlake.sources.tables import read_table

# Layer, name and comment of each published table; the layer is also its quality tag.
PUBLISHED = [
    ("bronze", "bronze_events", "Raw events ingested from JSON files in the bronze volume"),
    ("silver", "silver_events", "Cleaned and validated events"),
    ("gold", "gold_daily_event_counts", "Daily event count aggregations"),
]


def _columns(spark: SparkSession, schema: T.StructType) -> str:
    """The columns as SQL, with names quoted at any depth."""
    return spark.sparkContext._jvm.org.apache.spark.sql.types.DataType.fromJson(schema.json()).toDDL()


def publish(pipeline: Medallion, database: str) -> None:
    """Let the names in ``database`` show the current raw, clean and daily tables; call it after each refresh.

    Each name is a view of an external table that belongs to one refresh.  All tables
    are made first, and only then the views are turned to them, each in one step.  So
    readers always find the old or the new table, also when publishing fails.  No row is
    copied.  A table or view of another origin is never replaced.
    """
    spark, state = pipeline.spark, pipeline.state()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for layer, name, _ in PUBLISHED:
        if spark.catalog.tableExists(f"{database}.{name}") and spark.sql(
                f"SHOW TBLPROPERTIES {database}.{name}").where(f"key = 'quality' AND value = '{layer}'").isEmpty():
            raise ValueError(f"{database}.{name} exists and was not published here; choose another database")
        version = f"{database}.{name}_{state['batch_id']}"
        if spark.catalog.tableExists(version):
            spark.sql(f"DROP TABLE {version}")  # left by an earlier try; its files stay
        spark.sql(f"CREATE TABLE {version} ({_columns(spark, pipeline.table(layer).schema)}, part INT) USING parquet "
                  f"PARTITIONED BY (part) LOCATION '{pipeline.root}/{layer}'")
        folders = [state["gold"]] if layer == "gold" else state[layer]
        parts = " ".join(f"PARTITION (part = {i}) LOCATION '{path}'" for i, path in enumerate(folders) if path)
        if parts:
            spark.sql(f"ALTER TABLE {version} ADD {parts}")
    for layer, name, comment in PUBLISHED:
        columns = ", ".join(f"`{c.replace('`', '``')}`" for c in pipeline.table(layer).columns)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} COMMENT '{comment}' TBLPROPERTIES ('quality' = '{layer}') "
                  f"AS SELECT {columns} FROM {database}.{name}_{state['batch_id']}")


def published_tables(spark: SparkSession, database: str) -> DataFrame:
    """The published tables as users find them: name, comment, quality tag and number of rows."""
    found = None
    for _, name, _ in PUBLISHED:
        full = f"{database}.{name}"
        quality = spark.sql(f"SHOW TBLPROPERTIES {full} ('quality')").first().value
        row = spark.table(full).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(spark.catalog.getTable(full).description).alias("comment"),
            F.lit(quality).alias("quality"), "row_count")
        found = row if found is None else found.unionByName(row)
    return found


def medallion_published_tables(spark: SparkSession, root: str, database: str = "eventlake") -> DataFrame:
    """Refresh all three tables in two steps, publishing them after each; list what is published."""
    runs = read_table(spark, root, "refresh_runs")
    pipeline = refresh_pipeline(spark, root, new_work_dir(spark, "published"))
    half = runs.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    for due in (runs.where(F.col("run_id") <= half), runs):
        pipeline.refresh(due)
        publish(pipeline, database)
    return published_tables(spark, database)
