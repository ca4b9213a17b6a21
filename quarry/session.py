"""Session helpers: building a session for local runs and finding the shared work folder.

Jobs that persist intermediate tables, models, topics or stream checkpoints put them below
the folder named by ``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; it is read from the session and never replaced. Only a local session without the
setting gets a fresh private folder, so that tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "quarry") -> SparkSession:
    """A local session with the settings the library is tuned for (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def large_input_settings(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` (for example 100 TB).

    AQE can merge small shuffle partitions after the fact but cannot split large ones, so the
    initial number of shuffle partitions is sized from the input (one per ``target_partition_bytes``,
    between 200 and 200,000) and AQE coalesces it down to ~128 MB partitions at run time. Scans
    read 256 MB splits; skewed join partitions are split; streaming state lives in RocksDB so it
    is not bounded by executor heap.
    """
    partitions = max(200, min(200_000, -(-input_bytes // target_partition_bytes)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on a session (static ones belong in spark-submit)."""
    for key, value in settings.items():
        spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or an already set SparkContext checkpoint folder). A
    local session without one gets a fresh private folder; a cluster session without one is an
    error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_KEY} to a folder on shared storage; jobs write checkpoints and "
            "intermediate tables there."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-checkpoints-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def saved_model_path(spark: SparkSession, name: str, table: DataFrame) -> str:
    """Where the model ``name`` of a stored table is kept, the same for every application.

    The place is below ``spark.checkpoint.dir`` and depends on the names, sizes and times of the
    table's files, so another application finds the model, and a changed table never gets an old one.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or checkpoint_root(spark)
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
    return f"{root.rstrip('/')}/models/{name}-{hashlib.md5(str(tuple(state)).encode()).hexdigest()}"


def save_model(spark: SparkSession, model, place: str, **figures: float) -> str:
    """Save a fitted Spark ML model below ``place`` and return its path.

    Each save has a folder of its own, and a note of it, with ``figures`` such as test accuracies, is written
    last. So a save that was interrupted is never loaded, and training again replaces nothing.
    """
    path = f"{place}/model-{uuid.uuid4().hex[:12]}"
    model.save(path)
    noted = F.create_map(*[F.lit(x) for pair in figures.items() for x in pair]).cast("map<string,double>")
    note = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("saved_at"), noted.alias("figures"))
    note.coalesce(1).write.mode("append").parquet(f"{place}/saved")
    return path


def saved_model(spark: SparkSession, place: str) -> tuple[str, dict[str, float]] | None:
    """Path and figures of the model saved last below ``place``; None if no save was completed."""
    from pyspark.errors import AnalysisException

    try:
        last = spark.read.parquet(f"{place}/saved").orderBy(F.col("saved_at").desc(), "path").first()
    except AnalysisException:
        return None
    return (last["path"], dict(last["figures"])) if last else None


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new location ``path`` and return the table read back.

    Used where a result is both written and returned, or reused by several later steps, so that
    the work is done once and the lineage is cut at shared storage (it survives executor loss).
    Such tables stay until the job's folder is removed, so they are compressed with zstd: texts take about
    a third less than with Spark's default.
    """
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
