"""File and partition I/O helpers. They use the Hadoop FileSystem API, so they support any path Spark can read."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally.session import temporary_settings

_WRITE_SETTINGS = {
    # Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A stateful stream disables AQE for its session, but the writes in its micro-batches are ordinary batch jobs.
    "spark.sql.adaptive.enabled": "true",
}
# Opening a file costs more than writing a few rows to it, so a small load that touches many partitions should still
# be parallelized across the available cores. Large loads use the session's advisory partition size as usual.
_SMALL_LOAD_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def size(spark: SparkSession, path: str) -> int:
    """Return a file's size in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def stamp(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's size and modification time, for change detection."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def count_input_files(rows: DataFrame, pattern: str) -> int:
    """Count the input files of ``rows``, including empty ones, whose path contains a match for the regex."""
    # Filter the paths in the JVM, because PySpark's ``inputFiles`` makes one Py4J call per path.
    jvm = rows.sparkSession._jvm
    paths = getattr(jvm, "scala.Predef").genericWrapArray(rows._jdf.inputFiles())
    unmatched = getattr(jvm, "java.util.ArrayList")(
        getattr(jvm, "scala.jdk.javaapi.CollectionConverters").asJava(paths)
    )
    unmatched.removeIf(
        getattr(jvm, "java.util.regex.Pattern").compile(pattern).asPredicate()
    )
    return paths.size() - unmatched.size()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: str, **options: object
) -> DataFrame:
    """Read zero or more directories. The ``format`` option defaults to Parquet."""
    if not folders:
        return spark.sql(
            f"select inline(array(cast(null as struct<{schema}>))) limit 0"
        )
    return spark.read.schema(schema).format("parquet").load(list(folders), **options)


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a job's Parquet table in ``schema`` column order, or return an empty DataFrame if it does not exist yet."""
    return read_folders(spark, [path] if exists(spark, path) else [], schema).select(
        StructType.fromDDL(schema).names
    )


def read_partitions(
    spark: SparkSession, path: str, pattern: str, schema: str, **options: object
) -> DataFrame:
    """Read the partitions that match a glob pattern, without listing the other partitions."""
    return read_folders(
        spark, glob(spark, f"{path}/{pattern}"), schema, basePath=path, **options
    )


def read_partitions_by_value(
    spark: SparkSession, path: str, key: str, values: Iterable[int], schema: str
) -> DataFrame:
    """Read the partitions whose top-level partition column ``key`` is in ``values``, without listing the table."""
    partition_dirs = [
        directory
        for value in sorted(values)
        if exists(spark, directory := f"{path}/{key}={value}")
    ]
    return read_folders(spark, partition_dirs, schema, basePath=path)


def write_partitioned(
    rows: DataFrame,
    path: str,
    folders: Sequence[str],
    mode: str,
    regroup: bool = True,
    **options: object,
) -> None:
    """Write ``rows`` partitioned by the columns in ``folders``. The ``format`` option defaults to Parquet.

    ``regroup`` rebalances the data so that small partitions get one file and large ones are split across tasks by
    size. This requires a shuffle, which is not worthwhile when writing to only one or two partitions.
    """
    with temporary_settings(
        rows.sparkSession, _WRITE_SETTINGS | (_SMALL_LOAD_SETTINGS if regroup else {})
    ):
        writer = (rows.hint("rebalance", *folders) if regroup else rows).write.format(
            "parquet"
        )
        writer.save(path, mode=mode, partitionBy=list(folders), **options)


def replace_partitions(
    rows: DataFrame,
    path: str,
    folders: Sequence[str],
    regroup: bool = True,
    **options: object,
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite), so retries are idempotent."""
    if exists(rows.sparkSession, path):
        write_partitioned(
            rows,
            path,
            folders,
            "overwrite",
            regroup,
            partitionOverwriteMode="dynamic",
            **options,
        )
    else:
        write_partitioned(rows, path, folders, "append", regroup, **options)
