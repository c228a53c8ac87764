"""Helpers for listing folders and reading and writing small files on any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file, which caps its read parallelism."""
    (fs, hadoop_path), parquet = (
        _get_fs_and_path(spark, path),
        spark._jvm.org.apache.parquet.hadoop,
    )
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def list_numbered_folders(spark: SparkSession, parent: str) -> list[tuple[int, str]]:
    """Return sorted ``(number, path)`` pairs for the folders in ``parent`` named ``NUMBER`` or ``NUMBER-LABEL``."""
    fs, hadoop_path = _get_fs_and_path(spark, parent)
    names = (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    prefixes = {name: name.partition("-")[0] for name in names}
    return sorted(
        (int(prefix), f"{parent}/{name}")
        for name, prefix in prefixes.items()
        if prefix.isdigit()
    )


def next_folder(spark: SparkSession, parent: str) -> str:
    """Return a path in ``parent`` numbered after all existing folders, including incomplete ones."""
    return f"{parent}/{max((number for number, _ in list_numbered_folders(spark, parent)), default=0) + 1:08d}"


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Add a ``_SUCCESS`` marker to ``folder``, creating the folder if needed."""
    if not is_complete(spark, folder):
        write_text(spark, f"{folder}/{_SUCCESS_MARKER}", "")


def last_complete_folder(spark: SparkSession, parent: str) -> str | None:
    """Return the highest-numbered complete folder in ``parent``, or None if there is none."""
    return next(
        (
            path
            for _, path in reversed(list_numbered_folders(spark, parent))
            if is_complete(spark, path)
        ),
        None,
    )


def require_latest_version(spark: SparkSession, parent: str) -> str:
    """Like :func:`last_complete_folder`, but raise ``FileNotFoundError`` if there is no complete folder."""
    if (folder := last_complete_folder(spark, parent)) is None:
        raise FileNotFoundError(f"nothing has been saved in {parent}")
    return folder


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
