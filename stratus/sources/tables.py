"""Reading the input tables and writing result tables safely.

``read_table`` reads a Parquet table with its declared schema, so Catalyst
can prune columns and push filters into the scan.

Result tables are plain Parquet in new folders.  Catalog tables point at the
newest complete one, so readers never see half a table, and a failed write
leaves the old rows in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratus.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def written(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to a new folder and read them from there, so that later steps don't compute them again."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


def point_table(spark: SparkSession, name: str, folder: str) -> None:
    """Have catalog table ``name`` (``namespace.name``) show the Parquet files of ``folder``.

    Namespace and table are created on first use.  Later calls change the
    table's location in one step, so readers see the old rows or the new
    ones.  A table with other columns is left alone and an error raised.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{folder}'")
        return
    old, new = (table.schema.simpleString() for table in (spark.table(name), spark.read.parquet(folder)))
    if old != new:
        raise ValueError(f"{name} has the columns {old}, not {new}")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)


def replace_table(spark: SparkSession, name: str, rows: DataFrame, folder: str) -> int:
    """Write ``rows`` to a new folder and have catalog table ``name`` show them; returns their number.

    A table that doesn't exist is created first, without rows.  If the write
    fails, the table stays as it was.
    """
    if not spark.catalog.tableExists(name):
        spark.createDataFrame([], rows.schema).write.parquet(f"{folder}/created")
        point_table(spark, name, f"{folder}/created")
    written = Observation()
    rows.observe(written, F.count("*").alias("rows")).write.parquet(f"{folder}/rows")
    point_table(spark, name, f"{folder}/rows")
    return written.get["rows"]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job made itself."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)
