"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from playtally.sources.files import list_child_names, new_folder_name, remove_if_owned


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if shared_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="playtally-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new scratch path under the checkpoint directory."""
    checkpoint_dir = checkpoint_folder(spark)
    return f"{checkpoint_dir}/{new_folder_name(checkpoint_dir, purpose)}"


def clear_scratch(spark: SparkSession) -> None:
    """Remove this process's scratch directories. DataFrames that still read from them become unusable."""
    if checkpoint_dir := spark.sparkContext.getCheckpointDir():
        for name in list_child_names(spark, checkpoint_dir):
            remove_if_owned(spark, checkpoint_dir, name)


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet to allow column pruning and predicate pushdown on wide tables."""
    staging_dir = scratch_folder(df.sparkSession, "staged")
    df.write.parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputation and truncate its lineage."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute the given SQL aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get
