"""SparkSession helpers. Jobs accept any session and restore its configuration when they finish."""

import re
import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Batch jobs favor throughput over short GC pauses, and generate more code than the default JVM code cache holds.
_JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
# Without its native library, Hadoop spawns chmod for every local file and directory. vfork halves the exec calls.
_LINUX_JVM_OPTIONS = f"{_JVM_OPTIONS} -Djdk.lang.Process.launchMechanism=vfork"

_LOCAL_DEFAULTS = {
    "spark.driver.extraJavaOptions": (
        _LINUX_JVM_OPTIONS if sys.platform == "linux" else _JVM_OPTIONS
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Compressed rows expand 10-20x in memory when sorted or aggregated.
TASK_BYTES = 16 << 20
TASK_ROWS = 250_000
_FILES_PER_TASK = 1_000

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def get_local_session(
    cores: int | str = "*",
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a local session, or return the running one."""
    config = {**_LOCAL_DEFAULTS, "spark.driver.memory": memory, **(settings or {})}
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("snaptide")
        .config(map=config)
        .getOrCreate()
    )


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block, skipping any keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def bounded_tasks(
    spark: SparkSession, rows: int = 0, shuffle_bytes: int = TASK_BYTES
) -> Iterator[None]:
    """Cap partition sizes within a ``with`` block, so larger inputs produce more tasks instead of larger ones.

    Each task scans about ``TASK_BYTES`` of input or reads about ``shuffle_bytes`` of shuffle data, and the initial
    shuffle partition count is sized for ``rows``. Session settings that already produce smaller tasks are kept.
    """
    size_limits = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.files.openCostInBytes": TASK_BYTES // _FILES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": min(
            shuffle_bytes, TASK_BYTES
        ),
    }
    overrides = {
        key: limit
        for key, limit in size_limits.items()
        if _parse_byte_size(spark.conf.get(key)) > limit
    }
    num_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    if rows // TASK_ROWS > int(num_partitions):
        overrides[_INITIAL_PARTITIONS_KEY] = rows // TASK_ROWS
    original_conf = spark.conf.getAll
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        current_conf = spark.conf.getAll
        for key in overrides:
            # If the key has since been unset, its saved value was another thread's override, so don't restore it.
            if key in original_conf and key in current_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
