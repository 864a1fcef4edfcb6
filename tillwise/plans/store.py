"""Materialised intermediate tables.

Tables that several reports read (the customer table above all) are built
once for each state of the order export, written as parquet below the shared
checkpoint folder and read back.  Later reports, also those of later sessions,
start from the stored table, and a replaced export gives new tables.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.session import work_path
from tillwise.sources import export_format, table_path

#: Raised when stored tables get another content from the same export, so that
#: tables of an earlier release are not read.
TABLES_VERSION = 3


def dataset_key(data_dir: str) -> str:
    """A short stable folder name for a data folder."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def _source_key(spark: SparkSession, data_dir: str) -> str:
    """The data folder, and the export format when it is not the default, so
    tables built from CSV and from parquet exports never share a location."""
    fmt = export_format(spark)
    return data_dir if fmt == "parquet" else f"{data_dir}|{fmt}"


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    return work_path(spark, dataset_key(_source_key(spark, data_dir)), name)


# CSV layout of written tables: a header line, values kept with their edge
# spaces, quotes doubled inside quoted values, ISO dates and timestamps.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write (replacing an earlier copy) as parquet, or as CSV for tools that
    take CSV files.  CSV keeps the values but not the types; read it back with
    ``read_table`` and the schema of the written DataFrame.  In CSV an empty
    text and a null are both an empty field and read back as null."""
    if fmt == "csv":
        df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        df.write.mode("overwrite").format(fmt).save(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a table written by ``write_table``; CSV needs the table's schema."""
    if fmt == "csv":
        if schema is None:
            raise ValueError("reading a CSV table needs its schema")
        return spark.read.options(**CSV_WRITE_OPTIONS).option("multiLine", True).schema(schema).csv(path)
    return spark.read.format(fmt).load(path)


def export_state(spark: SparkSession, data_dir: str) -> str:
    """Changes when a file of the order export is added, removed or replaced.
    Only names, sizes and times of the files are read."""
    files = spark.read.format("binaryFile").load(table_path(data_dir, "order_report", export_format(spark)))
    digest = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
    count, total = files.agg(F.count("path"), F.sum(digest)).first()
    return hashlib.sha1(f"{TABLES_VERSION} {count} {total}".encode()).hexdigest()[:16]


def _complete(spark: SparkSession, folder: str) -> list[str]:
    """The complete tables below ``folder``."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return [mark.getPath().getParent().toString() for mark in found or ()]


def _finished(spark: SparkSession, folder: str) -> str | None:
    return min(_complete(spark, folder), default=None)


def finished_parts(spark: SparkSession, folder: str) -> dict[int, str]:
    """The complete tables in folders named ``<column>=<number>`` below ``folder``."""
    return {int(path.rpartition("=")[2]): path for path in sorted(_complete(spark, folder))}


def _table_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{table_location(spark, data_dir, name)}/{export_state(spark, data_dir)}"


def stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The stored table ``name`` for the export as it is now, if there is one."""
    path = _finished(spark, _table_folder(spark, data_dir, name))
    return spark.read.parquet(path) if path else None


def stored(spark: SparkSession, data_dir: str, name: str, write: Callable[[str], None]) -> str:
    """Where ``name`` is stored for the export as it is now.  ``write`` is called
    with a folder when there is none yet.  Every build has a folder of its own
    and none is overwritten, so sessions that work on one export do not disturb
    each other; a build counts once its success mark is there."""
    folder = _table_folder(spark, data_dir, name)
    path = _finished(spark, folder)
    if path is None:
        path = f"{folder}/{uuid.uuid4()}"
        write(path)
        mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark, True).close()
    return path


def materialise(
    spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame],
    built: Callable[[], None] = lambda: None,
) -> DataFrame:
    """The stored table ``name`` for the export as it is now, built when there
    is none yet.  ``built`` is called after a build."""
    def write(path: str) -> None:
        build().write.parquet(path)
        built()

    return spark.read.parquet(stored(spark, data_dir, name, write))


def exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
