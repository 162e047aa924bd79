"""Feature-store and keyed-lookup I/O, the prediction log and the drift
reference, all as Parquet or JSON under caller-given paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairtime.operators.common import EmptyInputError


def write_matrix(df: DataFrame, path: str, partition_by: str | None = "split") -> None:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def read_matrix(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The matrix at ``path``. An empty one is an error, unless its ``schema`` is given."""
    if schema is not None:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    df = spark.read.parquet(path)
    if df.isEmpty():
        raise EmptyInputError(f"feature matrix at {path} is empty")
    return df


def write_lookup(df: DataFrame, key: str, path: str) -> None:
    """Keyed JSON: one object {key value: {other columns}} per line, written by
    the executors (no collect)."""
    others = [c for c in df.columns if c != key]
    out = df.select(F.to_json(F.create_map(F.col(key), F.struct(*others)),
                              {"ignoreNullFields": "false"}).alias("value"))
    out.write.mode("errorifexists").text(path)


def read_lookup(spark: SparkSession, path: str, key: str, value_schema: T.StructType,
                allow_empty: bool = False) -> DataFrame:
    """Inverse of :func:`write_lookup` with the declared schema of the values."""
    raw = spark.read.text(path)
    if not allow_empty and raw.isEmpty():
        raise EmptyInputError(f"lookup at {path} is empty")
    parsed = raw.select(F.from_json("value", T.MapType(T.StringType(), value_schema)).alias("m"))
    return parsed.select(F.explode("m").alias(key, "_v")).select(key, "_v.*")


def lookup_schema(df: DataFrame, key: str) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name != key])


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("header", True).csv(path)
