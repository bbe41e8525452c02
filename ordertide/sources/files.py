"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from ordertide.errors import MissingInputError


def join(folder: str, *segments: str) -> str:
    """Append path segments to ``folder``, which may be a path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is not a directory."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.isFile(jvm_path)


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``MissingInputError`` if the path or glob has no matches."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.globStatus(jvm_path):
        raise MissingInputError(f"{what} not found at {path}")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file at ``path`` is added, removed or rewritten.

    Uses only file metadata; no file is opened.
    """
    listing_df = spark.read.format("binaryFile").load(path)
    file_count, digest = listing_df.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{file_count}-files-{digest}"


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, folder)
    if not fs.exists(jvm_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jvm_path)]


def disk_usage(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of ``folder``."""
    fs, jvm_path = hadoop_path(spark, folder)
    summary = fs.getContentSummary(jvm_path)
    return summary.getFileCount(), summary.getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing and renaming a temporary file."""
    fs, jvm_path = hadoop_path(spark, path)
    temp_path = jvm_path.suffix(".pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, jvm_path):
        raise OSError(f"could not create {path}")


def publish_texts(
    spark: SparkSession, folder: str, texts: Mapping[str, Iterable[str]]
) -> None:
    """Write or overwrite UTF-8 files in ``folder`` from a mapping of file name to text chunks.

    All files are staged under hidden names, then each is renamed atomically, so readers never see
    a partial file. The staging names are deterministic, so a rerun after an interruption
    overwrites them and leaves no orphaned files.
    """
    fs, _ = hadoop_path(spark, folder)
    if fs.getUri().getScheme() == "file":
        # The raw file system skips checksum files, which cannot be renamed atomically with the data.
        fs = fs.getRawFileSystem()
    renames = []
    for name, chunks in texts.items():
        _, temp_path = hadoop_path(spark, join(folder, f".{name}.pending"))
        _, target_path = hadoop_path(spark, join(folder, name))
        stream = fs.create(temp_path, True)
        try:
            for chunk in chunks:
                stream.write(bytearray(chunk.encode()))
        finally:
            stream.close()
        renames.append((temp_path, target_path))
    for temp_path, target_path in renames:
        # A plain rename atomically replaces a local file; HDFS needs the overwrite option.
        if not fs.rename(temp_path, target_path):
            _rename_with_overwrite(spark, fs, temp_path, target_path)


def _rename_with_overwrite(
    spark: SparkSession, system: object, source: object, target: object
) -> None:
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    context_cls.getFileContext(system.getUri(), system.getConf()).rename(
        source, target, options
    )
