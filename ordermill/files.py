"""File system helpers that work on HDFS, object stores and local disk through the Hadoop API."""

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path so that the catalog does not resolve it against its own directory."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def sizes(spark: SparkSession, path: str) -> list[int]:
    """Return the size in bytes of a file, or of each file in a folder."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return [status.getLen() for status in file_system.listStatus(hadoop_path)]


def count_data_files(spark: SparkSession, folder: str) -> int:
    """Count the Parquet files in a folder recursively."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    return len(reader.format("binaryFile").load(folder).inputFiles())


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading splittable files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def list_completed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the subfolders that contain a `_SUCCESS` marker."""
    file_system, marker_glob = get_fs_and_path(spark, f"{folder}/*/_SUCCESS")
    markers = file_system.globStatus(marker_glob) or []
    return [marker.getPath().getParent().getName() for marker in markers]
