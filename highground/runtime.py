"""What every job needs from Spark: a session, shared scratch space and Arrow calls."""

from __future__ import annotations

import io
import re
import sys
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cached_property
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from highground.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# The least input for which starting a task is worthwhile.
_TASK_BYTES = 384 << 10
_COSTLY_TASK_BYTES = 256 << 10

# Regular series are stored in a byte or two a row, and take a hundred times that to group or sort.
_SERIES_TASK_BYTES = 1 << 20

# Up to this many partitions, Spark by default writes a shuffle without holding its rows.
_STREAMED_PARTITIONS = 200

# A kernel needs some tens of times the bytes of the geometries that it is given.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20

# Plan nodes whose output the planner takes to be as small as their input, whatever the function does.
_PYTHON_TABLE_FUNCTION = re.compile(r"(Map|Groups)In(Arrow|Pandas)")

_lock = threading.RLock()
_table_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)
_scratch_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_applications_with_package: set[str] = set()


def session_builder(name: str = "highground") -> SparkSession.Builder:
    """A builder with the settings that suit these jobs. Any other session works too."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", False)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", True)
        .config("spark.sql.streaming.stateStore.providerClass", _ROCKSDB_STATE_STORE)
        .config("spark.sql.codegen.cache.maxEntries", 1000)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
    )


def _is_cluster_mode(spark: SparkSession) -> bool:
    return not spark.sparkContext.master.startswith("local")


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if _is_cluster_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def require_shared_storage(spark: SparkSession, folder: str) -> None:
    """Refuse a folder in which the executors do not see what is written here, unlike on a shared mount."""
    count = min(spark.sparkContext.defaultParallelism, 256)
    with files.temporary_folder(spark, folder, "probe") as probe:
        for number in range(count):
            files.write_bytes(spark, f"{probe}/{number}", b"seen")
        seen = spark.read.option("ignoreMissingFiles", True).text(probe).count()
    if seen < count:
        raise RuntimeError(
            f"{folder} is local to one machine; set {CHECKPOINT_DIR_KEY} to a shared folder"
        )


def _get_application_folder(spark: SparkSession) -> str:
    shared = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared)
    with _lock:
        if key not in _scratch_folders:
            if _is_cluster_mode(spark) and files.qualify_path(spark, shared).startswith(
                "file:"
            ):
                require_shared_storage(spark, shared)
            _scratch_folders[key] = files.create_session_folder(
                spark, shared, "highground"
            )
        return _scratch_folders[key]


def _get_scratch_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _get_application_folder(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """An unused path in the shared checkpoint folder.

    It lasts as long as the application, or as the enclosing :func:`scratch_scope`.
    """
    return f"{_get_scratch_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Free the scratch tables of a block when it ends. The block must store whatever is to stay."""
    with files.temporary_folder(
        spark, _get_application_folder(spark), "scope"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialise(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table that outlives any executor.

    Unlike a cache, the table cuts the lineage and tells the planner its true size.
    """
    spark = rows.sparkSession
    path, remove = files.create_temp_folder(spark, _get_scratch_folder(spark), "table")
    rows.write.options(**files.DATA_FILES_ONLY_OPTIONS).parquet(path, mode="append")
    table = spark.read.schema(rows.schema).parquet(path)
    with _lock:
        _table_cleanup_callbacks[table] = remove
    return table


def release(*tables: DataFrame) -> None:
    """Free tables that :func:`materialise` returned, once nothing will read them again."""
    for table in tables:
        with _lock:
            remove = _table_cleanup_callbacks.pop(table)
        remove()


def observe_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Have the named SQL aggregates computed in passing by the next action on the rows."""
    observation = Observation()
    metrics = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return rows.observe(observation, *metrics), observation


def materialise_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialise`, and return the named SQL aggregates from the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return materialise(rows), observation.get


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """A few rows, such as fitted coefficients, as a table whose size the planner knows."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, fields), schema)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions side by side and return their results in order."""
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]


class shared_property(cached_property):
    """A cached property that :func:`concurrently` running tasks compute once between them."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)


def estimated_bytes(rows: DataFrame) -> int:
    """The planner's size estimate: the file size for a stored table, pessimistic after a join.

    Rows that a Python function makes, such as those of a decoded file, may be of any size.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    return (
        sys.maxsize
        if _PYTHON_TABLE_FUNCTION.search(plan.toString())
        else int(plan.stats().sizeInBytes())
    )


def fits_broadcast(size_in_bytes: int, spark: SparkSession) -> bool:
    return size_in_bytes <= spark._jconf.autoBroadcastJoinThreshold()


def task_count(spark: SparkSession, work: int, work_per_task: int) -> int:
    """Enough tasks to keep each within its share of the work, and every core busy."""
    return max(spark.sparkContext.defaultParallelism, work // work_per_task)


def repartition_for_compute(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partition rows that cost far more than their bytes suggest, so that none are coalesced by size."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def series_partition_count(rows: DataFrame) -> int:
    """How many tasks should group or sort a stored series, such as daily readings.

    The number follows the size, up to a few hundred or the session's shuffle partitions if those are more.
    """
    spark = rows.sparkSession
    size = estimated_bytes(rows)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if size == sys.maxsize:
        return partitions
    return min(
        task_count(spark, size, _SERIES_TASK_BYTES),
        max(partitions, _STREAMED_PARTITIONS),
    )


def repartition_series(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partition a series ahead of an aggregate that has nearly as many groups as rows.

    Spark would first aggregate each split of the files, which saves little and holds all its groups at once.
    """
    return rows.repartition(series_partition_count(rows), *keys)


def repartition_small_input(
    scan: DataFrame, costly: bool = False, together: str | None = None
) -> DataFrame:
    """Share out an input that is too small to give most cores a split; leave any other as it is.

    For ``costly`` rows, such as geometries, the shuffle pays up to a full-size split per core, since
    a file that small may well be a single row group. Nearby rows that agree in the SQL expression
    ``together`` go to one task, which saves files if the result is written partitioned by it.
    """
    spark = scan.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size = estimated_bytes(scan)
    split = (
        spark._jconf.filesMaxPartitionBytes()
        if costly
        else spark._jconf.filesOpenCostInBytes() / 2
    )
    tasks = min(cores, size // (_COSTLY_TASK_BYTES if costly else _TASK_BYTES))
    if tasks < 2 or size >= cores * split:
        return scan
    keys = (
        [together, "shiftright(monotonically_increasing_id(), 16)"] if together else []
    )
    return scan.repartition(tasks, *map(F.expr, keys))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    application = spark.sparkContext.applicationId
    package = Path(__file__).parent
    with _lock:
        if application in _applications_with_package or not package.is_dir():
            return
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for module in sorted(package.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        path = (
            f"{_get_application_folder(spark)}/highground-{uuid.uuid4().hex[:12]}.zip"
        )
        files.write_bytes(spark, path, content.getvalue())
        spark.sparkContext.addPyFile(path)
        _applications_with_package.add(application)


def prepare_workers(spark: SparkSession, batch_bytes: int = _BATCH_BYTES) -> None:
    """Ship the package and, unless the session says otherwise, have Python sent ``batch_bytes`` at a time.

    Spark's default suits short rows, and a worker keeps much of the memory that its largest batch took.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, batch_bytes)


def apply_arrow_udf(
    kernel: Callable, returns: str, *columns: Column | str, **settings: Any
) -> Column:
    """The column that ``kernel`` computes from Arrow batches of ``columns``.

    A column belongs to no session, so only the active one is prepared here. Whoever applies the column
    calls :func:`prepare_workers` with the session of the rows, which may be another.
    """
    prepare_workers(SparkSession.active())

    def call(*batches):
        return kernel(*batches, **settings)

    call.__name__ = kernel.__name__
    return F.arrow_udf(call, returns)(*columns)


def apply_arrow_iter_udf(
    kernel: Callable, returns: str, *columns: Column | str, **settings: Any
) -> Column:
    """Like :func:`arrow_call` for a ``kernel`` that yields a batch's rows in parts, which Spark takes as they come.

    Applied to another such column alone, it runs in the same Python worker.
    """
    prepare_workers(SparkSession.active())

    # Spark tells the kind of function from these hints. It passes a single column without the tuple.
    def call(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from kernel(
                *(batch if isinstance(batch, tuple) else [batch]), **settings
            )

    call.__name__ = kernel.__name__
    return F.arrow_udf(call, returns)(*columns)
