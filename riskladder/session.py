"""Spark session setup and helpers for parallelism and concurrent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from typing import TypeVar
from zipfile import ZipFile

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
}

_SHIP_PACKAGE_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with defaults tuned for these jobs. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("riskladder").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors so that tasks can import it.

    Does nothing if the package was loaded from an archive, which was already distributed with the job.
    """
    package_dir = Path(__file__).parent
    archive_path = Path(SparkFiles.getRootDirectory()) / "riskladder-for-tasks.zip"
    with _SHIP_PACKAGE_LOCK:
        if package_dir.is_dir() and not archive_path.exists():
            with ZipFile(archive_path, "w") as zip_file:
                for module_path in sorted(package_dir.rglob("*.py")):
                    zip_file.writestr(
                        module_path.relative_to(package_dir.parent).as_posix(),
                        module_path.read_bytes(),
                    )
            spark.sparkContext.addPyFile(str(archive_path))


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently, as given by its default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count for large tables, with at least one partition per core."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), core_count(spark))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a table or checkpoint if it has fewer partitions than cores. Use before expensive per-row work."""
    n_cores = core_count(df.sparkSession)
    return df if df.rdd.getNumPartitions() >= n_cores else df.repartition(n_cores)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
