"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings the engine relies on. AQE re-plans joins at run time: it turns a join
# into a broadcast only when the measured side is below the threshold, splits
# skewed partitions, and merges small ones.
ENGINE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str = "local[8]",
    app_name: str = "veilgraph",
    shuffle_partitions: int = 8,
    conf: dict[str, str] | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """Create (or reuse) a session with the engine's settings.

    ``driver_memory`` only matters in local mode, where the driver runs all tasks.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(ENGINE_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings["spark.driver.memory"] = driver_memory
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints, as the session names it.

    Iterative operators cut their lineage with ``DataFrame.checkpoint`` so that a
    lost executor never forces a replay of all earlier rounds. The folder must be
    visible to every executor, so it is taken from ``spark.checkpoint.dir`` (or a
    folder already given to the SparkContext) and never invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative operators need a shared "
            "checkpoint folder"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str = "work") -> str:
    """A fresh folder for job outputs, inside the session's shared checkpoint folder.

    Job outputs must be readable by every executor, so they go beside the
    checkpoints rather than to a machine-local temporary folder.
    """
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str = "stored") -> DataFrame:
    """Write ``df`` to a fresh folder in the shared checkpoint folder and read it back.

    The plan behind it is cut, the rows no longer change between uses, and they
    survive the loss of an executor.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
