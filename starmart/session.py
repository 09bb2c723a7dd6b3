"""Session helpers: building a session and finding shared scratch space.

Jobs that must cut lineage or keep streaming progress write under the folder
that the cluster names in ``spark.checkpoint.dir``. That folder is shared by
every executor, so a lost executor never takes job state with it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "starmart", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured the way these jobs expect.

    Adaptive execution re-plans joins and coalesces shuffle partitions from
    runtime sizes; skew-join splitting handles hot keys in sort-merge joins.
    Timestamps are handled as ``TIMESTAMP_NTZ`` and the session zone is UTC, so
    day boundaries never depend on the machine's zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Streams remember every reaction id; RocksDB keeps that state out of the heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir``. Only a local session (one machine, as
    in tests) may fall back to a fresh temporary folder; on a cluster a
    missing setting is an error, because a machine-local folder would not be
    visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; jobs need a shared folder for state"
            )
        root = tempfile.mkdtemp(prefix="starmart-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/starmart/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder is there, on whatever file system ``path`` names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


# Independent writes submitted at once; each is its own Spark job and the
# cluster shares executors between them.
CONCURRENT_WRITES = 4


def run_concurrently(tasks: Mapping[str, Callable[[], object]],
                     workers: int = CONCURRENT_WRITES) -> dict[str, object]:
    """Run independent Spark actions from a few threads.

    The first failure is raised, and no task starts after it.
    """
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        done, _ = wait(futures.values(), return_when=FIRST_EXCEPTION)
        failed = [f for f in done if f.exception() is not None]
        if failed:
            pool.shutdown(wait=True, cancel_futures=True)
            failed[0].result()
        return {name: f.result() for name, f in futures.items()}
