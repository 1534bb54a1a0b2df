"""File system utilities that complement Spark's readers and writers. Paths may be local or any Hadoop URI."""

import hashlib
import re
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Matches the characters that make Spark's readers interpret a path as a glob pattern.
_GLOB_CHARACTER = r"[\\*?\[\]{}]"

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_READY, _FINISHED = "_READY", "_FINISHED"

_arrow_clients: dict[str, tuple[arrow_fs.FileSystem, str]] = {}


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (absolute, with a scheme) for use in executor tasks."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its qualified path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted when the application's JVM exits."""
    folder = make_folder(spark, f"{parent}/furrow-{uuid.uuid4().hex}")
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.deleteOnExit(hadoop_path)
    return folder


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by `DataFrame.inputFiles`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return filesystem.getFileStatus(hadoop_path).getLen()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """List the qualified paths of a folder's direct children. For a file, the list contains only its own path.

    Intended for folders with few entries, such as date partitions.
    """
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        raise FileNotFoundError(f"No such folder: {path}")
    children = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    # Fetch all paths as one string, because a JVM call per path would cost more than the listing itself.
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(children).mkString("\0")
    return joined_paths.split("\0") if joined_paths else []


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rpartition("/")[2]


def is_visible(name: str) -> bool:
    """Return whether Spark's readers treat a file with this name as a data file."""
    return not name.startswith(("_", "."))


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers interpret the path literally."""
    return re.sub(_GLOB_CHARACTER, r"\\\g<0>", path)


def resolve_arrow_path(qualified_path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and path that a Python task can open."""
    scheme, _, remainder = qualified_path.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), remainder
    authority, _, path = remainder.removeprefix("//").partition("/")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if uri not in _arrow_clients:
        _arrow_clients[uri] = arrow_fs.FileSystem.from_uri(uri)
    filesystem, root = _arrow_clients[uri]
    return filesystem, f"{root.rstrip('/')}/{path}"


def compute_files_signature(files: Iterable[arrow_fs.FileInfo]) -> str:
    """Return a hash of the files' names, sizes and modification times."""
    file_metadata = sorted(
        (file.base_name, file.size or 0, file.mtime_ns or 0) for file in files
    )
    return hashlib.blake2b(repr(file_metadata).encode(), digest_size=12).hexdigest()


def compute_folder_signature(spark: SparkSession, path: str) -> str:
    """Apply `compute_files_signature` to a folder's data files, recursively. A missing folder is treated as empty."""
    root = qualify_path(spark, path)

    def compute_signature() -> str:
        filesystem, arrow_path = resolve_arrow_path(root)
        entries = filesystem.get_file_info(
            arrow_fs.FileSelector(arrow_path, allow_not_found=True, recursive=True)
        )
        return compute_files_signature(
            entry for entry in entries if entry.is_file and is_visible(entry.base_name)
        )

    return _run_in_single_task(spark, compute_signature)


def concatenate_parts(
    spark: SparkSession, parts_folder: str, folder: str, file_name: str
) -> None:
    """Concatenate part files in order into a temporary file, and rename it to `file_name` once complete."""
    source = qualify_path(spark, parts_folder)
    target = make_folder(spark, folder)

    def copy_parts() -> str:
        (source_fs, source_path), (target_fs, target_path) = resolve_arrow_path(
            source
        ), resolve_arrow_path(target)
        entries = source_fs.get_file_info(arrow_fs.FileSelector(source_path))
        parts = sorted(
            (len(entry.path), entry.path)
            for entry in entries
            if is_visible(entry.base_name)
        )
        temp_path = f"{target_path}/.{uuid.uuid4().hex}"
        with target_fs.open_output_stream(temp_path) as output_stream:
            for _, part_path in parts:
                with source_fs.open_input_stream(part_path) as input_stream:
                    shutil.copyfileobj(input_stream, output_stream)
        target_fs.move(temp_path, f"{target_path}/{file_name}")
        return file_name

    _run_in_single_task(spark, copy_parts)


def _run_in_single_task(spark: SparkSession, func: Callable[[], str]) -> str:
    result = spark.range(1, numPartitions=1).mapInArrow(
        lambda _: iter([pa.record_batch({"r": [func()]})]), "r string"
    )
    return result.collect()[0][0]


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist([], to_arrow_schema(schema)), schema
    )


def scan_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str, **options: str
) -> DataFrame:
    """Read Parquet files and folders without glob expansion. `schema` also sets the partition column types."""
    if not paths:
        return create_empty_dataframe(spark, schema)
    return (
        spark.read.schema(schema).options(**options).parquet(*map(literal_path, paths))
    )


def read_dataset(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet dataset, or return an empty DataFrame if the path does not exist."""
    return scan_parquet(spark, [path] if exists(spark, path) else [], schema)


@contextmanager
def staged(rows: DataFrame, parent: str) -> Iterator[DataFrame]:
    """Stage a durable copy of `rows` in a new folder under `parent`. Delete it only if the `with` block succeeds."""
    spark = rows.sparkSession
    folder = f"{parent}/{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(folder)
    ready_marker = make_folder(spark, f"{folder}/{_READY}")
    yield scan_parquet(spark, [folder], rows.schema)
    # Delete the marker first, so that a partially deleted copy is never mistaken for a complete one.
    for cleanup_path in (ready_marker, folder):
        filesystem, hadoop_path = _resolve_hadoop_path(spark, cleanup_path)
        filesystem.delete(hadoop_path, True)


def recover_staged_writes(
    spark: SparkSession, parent: str, commit: Callable[[DataFrame], None]
) -> None:
    """Call `commit` on each copy left under `parent` by an interrupted `staged` block, and mark it as finished."""
    for folder in list_folder(spark, parent) if exists(spark, parent) else []:
        if exists(spark, f"{folder}/{_READY}") and not exists(
            spark, f"{folder}/{_FINISHED}"
        ):
            commit(spark.read.parquet(folder))
            make_folder(spark, f"{folder}/{_FINISHED}")
