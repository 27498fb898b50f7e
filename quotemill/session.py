"""Spark session defaults and the shared folder for checkpoints and scratch output."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A merge generates more classes than the default codegen cache holds, and streams rerun it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}
# Maximum number of output partitions a task writes concurrently before sorting its remaining rows.
INITIAL_SHUFFLE_PARTITIONS = 64


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("quotemill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    In local mode it defaults to a temporary folder. On a cluster it must be set explicitly.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="quotemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path inside the shared folder."""
    return f"{get_shared_dir(spark)}/quotemill-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Run :func:`checkpoint` on ``df`` and also return ``aggregates``, without an extra job."""
    observation = Observation()
    names = [f"figure_{i}" for i in range(len(aggregates))]
    metric_exprs = (aggregate.alias(name) for aggregate, name in zip(aggregates, names))
    df = checkpoint(df.observe(observation, *metric_exprs))
    metrics = observation.get
    return df, [metrics[name] for name in names]


@contextmanager
def without_partition_sort(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers so that a write to a few partitions avoids a full sort."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    previous_value = spark.conf.get(key)
    spark.conf.set(key, INITIAL_SHUFFLE_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), spark_schema
    )
