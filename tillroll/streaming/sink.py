"""Result tables of streaming queries: plain Parquet, one folder for the changes of each batch.

A batch that is replayed after a failure writes the same rows to the same folder, so nothing is
lost or counted twice. The newest row of every key is the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores the changed rows of each batch below ``path``."""
    return lambda changes, batch: changes.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch}")


def newest_rows(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The table as of the last batch; empty before the first one.

    :param schema: columns of the table, keys included
    """
    empty = spark.createDataFrame([], schema)
    try:
        changes = spark.read.schema(f"{schema}, batch bigint").parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty
    values = [c for c in empty.columns if c not in keys]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("row"))
    return newest.select(*keys, "row.*").select(*empty.columns)
