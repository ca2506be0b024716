"""Session helpers: checkpoint location and tables computed once."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Jobs that cut lineage or keep stream progress write under it. It must be a
    folder every executor sees; a missing setting is an error rather than a
    silent fallback to a machine-local folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and cut its lineage with a reliable checkpoint.

    Used where a plan reads the same derived table several times (the current
    document table feeds token counts, document frequency, corpus size and
    snippets). The checkpoint lands in the shared spark.checkpoint.dir, so a
    lost executor does not force a recompute from the raw deliveries.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def as_table(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and keep it as a Parquet table in the shared checkpoint folder.

    For large tables that a plan reads several times. Parquet writes a repeated
    path or term once for many rows, where a checkpoint holds every row in full,
    and later steps read only the columns they use.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def adaptive(spark: SparkSession) -> Iterator[None]:
    """Let queries take as many tasks as their rows need, in the session of a micro-batch too.

    Spark turns this off for streams, whose state has a fixed number of parts.
    What is done with the rows of a batch afterwards has no such state, and would
    run every small shuffle in as many tasks.
    """
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
