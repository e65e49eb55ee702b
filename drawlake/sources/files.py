"""Files and folders in whatever file system a path names (local, HDFS, object store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def located(spark: SparkSession, path: str):
    """The file system of ``path`` and the path itself, as the session's Hadoop settings have it."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its own file system; errors of that system surface."""
    files, location = located(spark, path)
    return files.exists(location)


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in ``path``, sorted; none if it does not exist."""
    files, location = located(spark, path)
    if not files.exists(location):
        return []
    return sorted(f.getPath().getName() for f in files.listStatus(location))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Paths of the data files anywhere below ``path``, relative to it."""
    files, location = located(spark, path)
    root = files.makeQualified(location).toUri()
    found, listing = [], files.listFiles(location, True)
    while listing.hasNext():
        file = listing.next().getPath()
        if not file.getName().startswith(("_", ".")):
            found.append(root.relativize(file.toUri()).getPath())
    return sorted(found)
