"""Readers for the input tables, checked against their declared schemas.

Every table is read by column name into its declared column order.  A missing
column or a column of another type fails the read instead of turning into
NULLs, so a changed export is caught before any run writes results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as Parquet under a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform_read(df: DataFrame, schema: T.StructType, source: str = "table") -> DataFrame:
    """Select the declared columns by name, failing on a missing or retyped column."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))
    return df.select(*schema.fieldNames())


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table checked against ``schema``."""
    return conform_read(spark.read.parquet(path), schema, path)


def _absent(kind: T.DataType) -> str:
    """A value, as SQL, that no stored row has in a column of this type."""
    if isinstance(kind, T.StringType):
        return "'\uffff absent column'"
    if isinstance(kind, T.DecimalType):
        whole = min(kind.precision, 18) - kind.scale  # defaults must fit into 64 bits
        return f"CAST('-{'9' * whole}.{'9' * kind.scale}' AS {kind.simpleString()})"
    return f"CAST('-9223372036854775808' AS {kind.simpleString()})"


def check_files(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail if any Parquet file under ``path`` lacks a column of ``schema``.

    Spark fills a column that a file lacks with its default, so a search for a default
    that no row holds finds such files.  Row group statistics rule out all others."""
    marked = T.StructType([T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": _absent(f.dataType)}) for f in schema])
    lacks = [F.when(F.expr(f"`{f.name}` = {_absent(f.dataType)}"), F.lit(f.name)) for f in schema]
    rows = spark.read.schema(marked).parquet(path)
    found = rows.where(" OR ".join(f"`{f.name}` = {_absent(f.dataType)}" for f in schema))
    first = found.select(F.col("_metadata.file_path"), F.concat_ws(", ", *lacks)).first()
    if first:
        raise SchemaMismatch(f"{first[0]}: missing column {first[1]}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the known input tables from a folder of Parquet tables."""
    if name.endswith("_responses"):  # a reply that repeats a field is still JSON
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_parquet_table(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])


def read_addresses(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """The address master: ``source`` is a Parquet path, or a table name when fmt='table'.

    Every Parquet file must have the declared columns, not just the first."""
    schema = TABLE_SCHEMAS["addresses"]
    if fmt == "table":
        return conform_read(spark.read.table(source), schema, source)
    if fmt == "parquet":
        merged = conform_read(spark.read.option("mergeSchema", "true").parquet(source), schema, source)
        check_files(spark, source, schema)
        return merged
    return conform_read(spark.read.format(fmt).load(source), schema, source)


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str, **options: str) -> DataFrame:
    """A known table from a database over JDBC, checked like the Parquet tables."""
    df = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options).load()
    return conform_read(df, TABLE_SCHEMAS[name], table)
