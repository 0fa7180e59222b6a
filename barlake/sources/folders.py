"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, resolving a relative path against the working directory."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it doesn't exist."""
    fs, folder = get_hadoop_fs_and_path(spark, path)
    if not fs.exists(folder):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(folder)]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, marker_path = get_hadoop_fs_and_path(spark, path)
    fs.create(marker_path, False).close()


def move_parts(spark: SparkSession, source: str, target: str) -> None:
    """Recursively move part files from ``source`` to ``target``, preserving relative paths.

    Part file names are unique, so nothing is overwritten and an interrupted move is safe to retry.
    """
    for name in list_folder(spark, source):
        if name.startswith("part-"):
            fs, target_folder = get_hadoop_fs_and_path(spark, target)
            src, dst = (
                get_hadoop_fs_and_path(spark, f"{root}/{name}")[1]
                for root in (source, target)
            )
            if not (fs.mkdirs(target_folder) and fs.rename(src, dst)):
                raise OSError(f"Could not move {source}/{name} to {target}")
        elif not name.startswith(("_", ".")):
            move_parts(spark, f"{source}/{name}", f"{target}/{name}")


def get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
