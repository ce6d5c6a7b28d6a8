"""Helpers for building and combining result tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_metrics_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a table of model coefficients, from local rows and a DDL schema."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_with_labels(
    label_col: str, tables: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union DataFrames with the same schema, storing each one's mapping key in ``label_col``."""
    return reduce(
        DataFrame.unionByName,
        (df.withColumn(label_col, lit(label)) for label, df in tables.items()),
    )
