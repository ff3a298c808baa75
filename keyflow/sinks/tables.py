"""Managed tables: create, append, scan, preview, count and storage detail.

The data format is a parameter (Parquet by default, Delta where installed).
File formats need one guard that a transactional format does not: the
streaming file sink records its files in ``_spark_metadata`` and readers
trust that log alone, so mixing batch and streaming writes on one table can
hide rows without an error. :func:`append_table` refuses to append to a
table a stream has written; the streaming side is guarded in
:mod:`keyflow.streaming.ingest`.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.storage import list_names

CREATED_AT_PROPERTY = "keyflow.created_at_ms"
FILE_FORMATS = {"parquet", "orc", "json", "csv", "text", "avro"}


class TableGuardError(RuntimeError):
    """A write that would make committed rows invisible, refused before it starts."""


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def describe(spark: SparkSession, name: str) -> dict[str, str]:
    """The detailed-information section of ``DESCRIBE TABLE EXTENDED`` as a dict.

    Only rows after the section header are read, so a column that happens to
    be called ``Location`` or ``Provider`` cannot shadow a table fact.
    """
    info: dict[str, str] = {}
    in_detail = False
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if r.col_name == "# Detailed Table Information":
            in_detail = True
        elif in_detail and r.col_name and not r.col_name.startswith("#"):
            info[r.col_name] = r.data_type
    return info


def table_format(spark: SparkSession, name: str) -> str:
    return describe(spark, name).get("Provider", "").lower()


def table_location(spark: SparkSession, name: str) -> str:
    return describe(spark, name)["Location"]


def stream_log_entries(spark: SparkSession, location: str) -> list[str]:
    """Committed batch entries of the streaming file sink's log below a table location."""
    return [n for n in list_names(spark, f"{location}/_spark_metadata") if not n.startswith(".")]


def create_table(df: DataFrame, name: str, format: str = "parquet",
                 properties: dict[str, str] | None = None) -> None:
    """Create a managed table holding exactly ``df``; fail if the name is taken.

    Rows are written as given: nothing is trimmed, case-folded or
    deduplicated. The creation time is recorded as a table property.
    """
    props = {CREATED_AT_PROPERTY: str(int(time.time() * 1000)), **(properties or {})}
    writer = df.writeTo(name).using(format)
    for k, v in props.items():
        writer = writer.tableProperty(k, v)
    writer.create()


def create_empty_table(spark: SparkSession, name: str, schema: T.StructType, format: str = "parquet") -> bool:
    """Create the table with no rows if it does not exist; True when it was created."""
    if table_exists(spark, name):
        return False
    create_table(spark.createDataFrame([], schema), name, format)
    return True


def append_table(df: DataFrame, name: str) -> None:
    """Append ``df`` to an existing table as new files, keeping the old ones.

    Columns are matched by name; a missing, extra or wrongly typed column
    fails before anything is written. A file-format table a stream has
    written is refused, since its readers would never see the appended files.
    """
    spark = df.sparkSession
    info = describe(spark, name)
    fmt = info.get("Provider", "").lower()
    if fmt in FILE_FORMATS and stream_log_entries(spark, info["Location"]):
        raise TableGuardError(
            f"{name} is written by a stream; a batch append to it would be invisible to readers")
    own, given = ({f.name: f.dataType.simpleString() for f in d.schema} for d in (spark.table(name), df))
    if own != given or len(df.columns) != len(given):
        raise TableGuardError(f"the columns {given} do not match those of {name}, {own}")
    df.select(*(F.col(f"`{c}`") for c in own)).write.format(fmt).mode("append").saveAsTable(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Every committed row of a table, by bare or qualified name; safe while a stream writes it."""
    return spark.table(name)


def row_count(df: DataFrame) -> DataFrame:
    """One row, one column ``row_count``; 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def rows_added(table: DataFrame, after: datetime | None = None) -> tuple[int, datetime | None]:
    """The rows in files of a table written later than ``after``, and when the newest of them was written.

    Adding these counts up follows a growing table without counting its older
    files again. For tables that only grow, counted between their commits.
    """
    written = F.col("_metadata.file_modification_time")
    new = table if after is None else table.where(written > F.lit(after))
    found = new.agg(F.count(F.lit(1)).alias("n"), F.max(written).alias("newest")).first()
    return found.n, found.newest or after


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """At most ``n`` rows, in no promised order; the scan stops early."""
    return df.limit(n)


DETAIL_SCHEMA = T.StructType([
    T.StructField("format", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("createdAt", T.TimestampType()),
    T.StructField("lastModified", T.TimestampType()),
    T.StructField("partitionColumns", T.ArrayType(T.StringType())),
    T.StructField("numFiles", T.LongType()),
    T.StructField("sizeInBytes", T.LongType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
])


def _created_at(info: dict[str, str], props: dict[str, str]) -> datetime | None:
    """Creation time as a naive local datetime, the form PySpark collects timestamps in."""
    if CREATED_AT_PROPERTY in props:
        return datetime.fromtimestamp(int(props[CREATED_AT_PROPERTY]) / 1000)
    raw = info.get("Created Time")
    if raw:
        try:
            parsed = datetime.strptime(raw, "%a %b %d %H:%M:%S %Z %Y").replace(tzinfo=timezone.utc)
            return datetime.fromtimestamp(parsed.timestamp())
        except ValueError:
            return None
    return None


def table_detail_row(spark: SparkSession, name: str) -> dict:
    """Storage facts of a table, taken now.

    numFiles and sizeInBytes cover the data files a reader of the table uses
    (for a streamed file table, those its log names). Their sizes and times
    come from a distributed metadata-only ``binaryFile`` listing; contents are
    not read. lastModified is the latest data-file change, and never earlier
    than the creation itself.
    """
    info = describe(spark, name)
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    created = _created_at(info, props)
    # For a streamed table Spark lists the files that its log names.
    stats = spark.read.format("binaryFile").load(unquote(info["Location"])).agg(
        F.count(F.lit(1)).alias("n"), F.sum("length").alias("size"), F.max("modificationTime").alias("newest")).first()
    n_files, size, newest = int(stats.n), int(stats.size or 0), stats.newest
    known = [t for t in (newest, created) if t is not None]
    last = max(known) if known else None
    partition_columns = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    qualified = ".".join(x for x in (info.get("Catalog"), info.get("Database"), info.get("Table")) if x)
    return {
        "format": info.get("Provider", "").lower(),
        "name": qualified or name,
        "description": info.get("Comment"),
        "location": info.get("Location"),
        "createdAt": created,
        "lastModified": last,
        "partitionColumns": partition_columns,
        "numFiles": n_files,
        "sizeInBytes": size,
        "properties": props,
    }


def table_detail(spark: SparkSession, name: str) -> DataFrame:
    """One-row DataFrame of a table's storage facts.

    A Delta table answers ``DESCRIBE DETAIL`` from its transaction log;
    other formats are described by :func:`table_detail_row`.
    """
    if table_format(spark, name) == "delta":
        detail = spark.sql(f"DESCRIBE DETAIL {name}")
        return detail.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DETAIL_SCHEMA.fields])
    return detail_frame(spark, [table_detail_row(spark, name)])


def detail_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[f.name] for f in DETAIL_SCHEMA.fields) for r in rows], DETAIL_SCHEMA)
