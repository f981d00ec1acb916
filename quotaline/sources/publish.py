"""Publishing layers so readers never see a partial write.

A layer is published as a new immutable *version* folder under
``{base}/{name}/data/``. Only after Spark has committed the data does the
publisher write a one-row *commit record* naming the version into
``{base}/{name}/commits/``. Readers take the newest committed version, so a
write that fails or is stopped halfway is never visible, and publishing again
needs no cleanup. Old versions stay until an operator's retention job removes
them; this module never deletes anything.

Version keys sort by name: ``v=<epoch millis>-<random>`` for ad-hoc
publishes, or a caller-chosen key such as a run id or a stream batch id.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

COMMIT = "version string, path string, schema string"


def workspace(spark: SparkSession) -> str:
    """The shared folder jobs write to: the session's ``spark.checkpoint.dir``.

    On a cluster this must name shared storage. Only a local-mode session
    without the setting gets a private temporary folder, which is then also
    registered as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for published layers")
    import tempfile

    folder = tempfile.mkdtemp(prefix="quotaline-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table of its own under the session's shared folder, and read back.

    Cuts the lineage: what follows reads files, so a lost executor costs no
    recomputation and a result used twice is computed once.
    """
    path = f"{workspace(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version_key() -> str:
    return f"v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_version(
    df: DataFrame,
    base: str,
    name: str,
    version: str | None = None,
    partition_by: Sequence[str] = (),
    check: Callable[[], None] | None = None,
) -> str:
    """Write ``df`` as one attempt of a version of ``name`` and commit it; returns its folder.

    ``check`` runs once the data is written; if it raises, nothing is committed.

    Each attempt gets its own folder, so a rerun after a failure never
    overwrites or removes what an earlier attempt left behind.
    """
    version = version or new_version_key()
    attempt = uuid.uuid4().hex[:12]
    path = f"{base}/{name}/data/{version}/attempt={attempt}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    if check:
        check()
    spark = df.sparkSession
    record = spark.createDataFrame([(version, path, df.schema.json())], COMMIT).coalesce(1)
    record.write.mode("errorifexists").parquet(f"{base}/{name}/commits/{version}--{attempt}")
    return path


def _commits(spark: SparkSession, base: str, name: str, version: str = "*") -> DataFrame:
    try:
        return spark.read.schema(COMMIT).parquet(f"{base}/{name}/commits/{version}--*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMIT).limit(0)  # known to be empty, so looking for the newest runs no job


def _newest(commits: DataFrame) -> Row | None:
    """The commit record of the newest version; of several attempts the one with the smallest path counts."""
    return commits.orderBy(F.desc("version"), "path").first()


def _open(spark: SparkSession, record: Row) -> DataFrame:
    """A committed version under the schema it was written with, so an empty one can be read too."""
    return spark.read.schema(StructType.fromJson(json.loads(record.schema))).parquet(record.path)


def versions(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Keys of the committed versions of ``name``, one row each."""
    return _commits(spark, base, name).select("version").distinct()


def publish(
    df: DataFrame, base: str, name: str, partition_by: Sequence[str] = (), version: str | None = None
) -> DataFrame:
    """Publish ``df`` as the newest version of ``name`` and return it read back."""
    path = write_version(df, base, name, version, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_published(spark: SparkSession, base: str, name: str, version: str | None = None) -> DataFrame:
    """The newest complete version of ``name`` (or the given version)."""
    found = _newest(_commits(spark, base, name, version or "*"))
    if found is None:
        raise FileNotFoundError(f"{name}: no complete version {version or ''} under {base}")
    return _open(spark, found)


def published_or_none(spark: SparkSession, base: str, name: str, version: str = "*") -> DataFrame | None:
    """One version, found by its name without reading the others' records; by default the newest."""
    found = _newest(_commits(spark, base, name, version))
    return _open(spark, found) if found else None


def month_column_first(df: DataFrame, month: str = "plan_month") -> DataFrame:
    """Columns reordered with ``month`` last, the layout of a month-partitioned table."""
    return df.select(*[c for c in df.columns if c != month], F.col(month))
