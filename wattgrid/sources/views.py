"""SQL over tables registered as session views, for ad-hoc reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattgrid.storage import read_table


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Registers each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_folder(spark: SparkSession, root: str, names: list[str]) -> None:
    """Registers tables of a table folder as views named after their files."""
    register_views(spark, {name: read_table(spark, root, name) for name in names})


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Registers ``tables`` as views and runs ``query`` over them."""
    register_views(spark, tables)
    return spark.sql(query)
