"""Path and file utilities built on the same Hadoop file systems that Spark uses for I/O."""

from contextlib import closing

from pyspark.sql import SparkSession

# Marker file that Spark adds to a directory once the write is committed.
SUCCESS_MARKER = "_SUCCESS"
# Options for manually edited files. Hadoop stores a checksum next to each local file and would reject an edited one.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def get_filesystem_and_path(spark: SparkSession, path: str, **options: str):
    """Return the Hadoop `FileSystem` for a path, configured with `options`, and the corresponding Hadoop `Path`."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if options:
        hadoop_conf = hadoop.conf.Configuration(hadoop_conf)
        for key, value in options.items():
            hadoop_conf.set(key, value)
    hadoop_path = hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise a descriptive `FileNotFoundError` if an input path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} does not exist: {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, in the form used by Spark's file sources."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_file_version(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a file's size and its modification time in milliseconds, or None if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the directory if it does not exist, and return its fully qualified URI."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def put_file(spark: SparkSession, path: str, content: bytes = b"") -> str:
    """Create a small file and return its fully qualified path. Fails if the file already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toString()


def get_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def list_part_numbers(
    spark: SparkSession, base_dir: str, prefix: str, required_entry: str | None = None
) -> list[int]:
    """Return the sorted numbers of the `<prefix>-<number>` subdirectories that contain `required_entry`, if given."""
    fs, glob_pattern = get_filesystem_and_path(
        spark, f"{base_dir}/{prefix}-*/{required_entry or ''}"
    )
    matched_paths = (status.getPath() for status in fs.globStatus(glob_pattern) or [])
    suffixes = (
        (path.getParent() if required_entry else path)
        .getName()
        .removeprefix(f"{prefix}-")
        for path in matched_paths
    )
    return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())


def list_completed_parts(spark: SparkSession, base_dir: str, prefix: str) -> list[int]:
    """Return the sorted numbers of the parts that have a `_SUCCESS` marker."""
    return list_part_numbers(spark, base_dir, prefix, SUCCESS_MARKER)
