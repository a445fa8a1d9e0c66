"""Checkpointing, staging and small-file I/O on Hadoop-compatible file systems."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64, zeroifnull

from farelake.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which outlives any executor.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="farelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return join_path(root, f"farelake-{sc.applicationId}")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return join_path(get_checkpoint_dir(spark), uuid.uuid4().hex)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the checkpoint directory and read it back.

    Prefer this to ``checkpoint_dataframe`` for large results: it is smaller and supports pruning.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_path(directory: str, *parts: str) -> str:
    """Join path parts, leaving a URI's scheme intact."""
    return "/".join([str(directory).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def hash_file_metadata(spark: SparkSession, paths: list[str]) -> str:
    """Hash the path, size and mtime of all files at or under ``paths`` without reading them."""
    existing_paths = [path for path in paths if exists(spark, path)]
    files_df = spark.read.format("binaryFile").load(
        existing_paths, recursiveFileLookup=True
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(zeroifnull(digest))).first()[0]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, such as a report or a manifest."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, or return an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    # Bypass checksum verification, which would fail on a partially written local file.
    checksum_fs_class = (
        spark._jvm.org.apache.hadoop.fs.ChecksumFileSystem._java_lang_class
    )
    if checksum_fs_class.isInstance(file_system):
        file_system = file_system.getRawFileSystem()
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
