"""Results kept on storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from runwright.operators.graph import components
from runwright.session import checkpoint_root, durable

__all__ = ["components", "durable", "shared_folder", "written"]


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; on a cluster it must be set."""
    return checkpoint_root(spark)


def written(df: DataFrame) -> DataFrame:
    """The same rows from a new compressed table in the shared folder: for results too large for a checkpoint."""
    path = f"{shared_folder(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
