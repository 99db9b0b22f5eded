"""Read Parquet footer metadata on the executors without scanning data pages."""

import json
import re
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from curbline.functions.values import quoted_col, quoted
from curbline.session import run_concurrently
from curbline.sources.filesystem import FileSystem, literal_path
from curbline.sources.tables import create_small_table

# Pickle this module by value so that the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAYOUT_TYPE = "array<struct<name: string, type: string>>"
FILE_URI = "_file_uri"

# Maps Arrow types with no Spark equivalent to the types that Spark reads them as.
_ARROW_TYPE_OVERRIDES = {
    "null": "int",
    "uint8": "smallint",
    "uint16": "int",
    "uint32": "bigint",
    "uint64": "decimal(20,0)",
}

_PART_FILE_PATTERN = re.compile(r".*/part-[0-9]+-([0-9a-f-]{36})[^/]*")


def load_footers(files_df: DataFrame, root: str) -> DataFrame:
    """Add footer metadata for files under the qualified ``root``, using Arrow if it has access and Spark otherwise."""
    return (
        with_footers(files_df)
        if is_arrow_accessible(root)
        else with_footers_via_spark(files_df)
    )


def read_layout(spark: SparkSession, layout: str, paths: Sequence[str]) -> DataFrame:
    """Recursively read files that share the schema ``layout``, adding each row's source file as ``FILE_URI``.

    Spark has no nanosecond timestamp type, so such columns are read as integers and truncated to microseconds.
    """
    columns = json.loads(layout)
    schema = ", ".join(
        f"{quoted(col['name'])} {'bigint' if col.get('nanos') else col['type']}"
        for col in columns
    )
    reader = spark.read.schema(schema).options(
        recursiveFileLookup=True, ignoreCorruptFiles=False
    )
    df = reader.parquet(*map(literal_path, paths)).withColumn(
        FILE_URI, F.col("_metadata.file_path")
    )
    return df.withColumns(
        {
            col["name"]: _from_nanos(col["name"], col["type"])
            for col in columns
            if col.get("nanos")
        }
    )


def _from_nanos(name: str, dtype: str) -> Column:
    micros = F.call_function(
        "div", quoted_col(name) - F.pmod(quoted_col(name), 1000), F.lit(1000)
    )
    if dtype == "timestamp":
        return F.timestamp_micros(micros)
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.expr("INTERVAL '0.000001' SECOND") * micros
    )


def is_arrow_accessible(directory: str) -> bool:
    """Check if Arrow can open a qualified directory. It has fewer backends than Hadoop and separate credentials."""
    try:
        filesystem, location = _resolve_arrow_path(directory, {})
        return filesystem.get_file_info(location).type == pyarrow.fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def with_footers(files_df: DataFrame) -> DataFrame:
    """Add ``size_bytes``, ``row_count`` and ``layout`` to a DataFrame of files with a qualified ``path`` column.

    ``layout`` is the file's schema as JSON of type ``LAYOUT_TYPE``. An unreadable file fails the job.
    """
    schema = (
        StructType(list(files_df.schema))
        .add("size_bytes", "long")
        .add("row_count", "long")
    )
    return files_df.mapInArrow(_read_footers, schema.add("layout", "string"))


def with_footers_via_spark(files_df: DataFrame) -> DataFrame:
    """Add the same columns as ``with_footers`` using Spark's reader, for storage that Arrow cannot access.

    This is slower: rows are counted by a scan with an empty projection, and the driver fetches schemas through
    Hadoop. Part files written by the same Spark job share a schema, so only one per job is inspected.
    """
    spark = files_df.sparkSession
    paths = [row.path for row in files_df.select("path").collect()]
    if not paths:
        return with_footers(files_df)
    job_ids = [_PART_FILE_PATTERN.sub(r"\1", path) for path in paths]
    sample_paths = dict(zip(job_ids, paths))
    layouts = dict(
        zip(
            sample_paths,
            run_concurrently(
                spark, partial(_fetch_layout, spark), sample_paths.values()
            ),
        )
    )
    patterns = list(map(literal_path, paths))
    uri = F.col("_metadata.file_path").alias("uri")
    sizes_df = (
        spark.read.format("binaryFile")
        .load(patterns)
        .select("path", uri, F.col("length").alias("size_bytes"))
    )
    counts_df = spark.read.schema(StructType()).parquet(*patterns).groupBy(uri).count()
    return (
        files_df.join(
            create_small_table(
                spark,
                zip(paths, map(layouts.get, job_ids)),
                "path string, layout string",
            ),
            "path",
        )
        .join(sizes_df.join(counts_df, "uri", "left"), "path", "left")
        .select(
            *files_df.columns,
            "size_bytes",
            F.coalesce("count", F.lit(0)).alias("row_count"),
            "layout",
        )
    )


def _fetch_layout(spark: SparkSession, path: str) -> str:
    """Read the schema from a Parquet file's tail: the footer, its 4-byte length and the 4-byte magic number."""
    filesystem = FileSystem(spark, path)
    try:
        trailer = filesystem.read_bytes(path, last=8)
        size = int.from_bytes(trailer[:4], "little") if trailer.endswith(b"PAR1") else 0
        return _serialize_layout(
            pyarrow.parquet.ParquetFile(
                pa.BufferReader(filesystem.read_bytes(path, last=size + 12))
            )
        )
    except (Py4JJavaError, OSError, pa.ArrowException) as error:
        raise OSError(f"unreadable Parquet file {path}") from error


def _serialize_layout(parquet_file: pyarrow.parquet.ParquetFile) -> str:
    int64_columns = {
        column.path for column in parquet_file.schema if column.physical_type == "INT64"
    }
    columns = []
    for field in parquet_file.schema_arrow:
        is_nanos = (
            pa.types.is_timestamp(field.type)
            and field.type.unit == "ns"
            and field.name in int64_columns
        )
        columns.append(
            {"name": field.name, "type": _type_name(field.type)}
            | ({"nanos": True} if is_nanos else {})
        )
    return json.dumps(columns)


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache = {}
    for batch in batches:
        sizes, row_counts, layouts = zip(
            *(_read_footer(path, fs_cache) for path in batch["path"].to_pylist())
        )
        yield (
            batch.append_column("size_bytes", pa.array(sizes, pa.int64()))
            .append_column("row_count", pa.array(row_counts, pa.int64()))
            .append_column("layout", pa.array(layouts, pa.string()))
        )


def _read_footer(path: str, fs_cache: dict) -> tuple[int, int, str]:
    try:
        filesystem, location = _resolve_arrow_path(path, fs_cache)
        with filesystem.open_input_file(location) as file:
            parquet_file = pyarrow.parquet.ParquetFile(file)
            return (
                file.size(),
                parquet_file.metadata.num_rows,
                _serialize_layout(parquet_file),
            )
    except (OSError, pa.ArrowException) as error:
        raise OSError(f"unreadable Parquet file {path}: {error}") from error


def _resolve_arrow_path(path: str, fs_cache: dict) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and path, caching one connection per bucket or host."""
    scheme, host, location = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    base_uri = f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    if base_uri not in fs_cache:
        fs_cache[base_uri] = pyarrow.fs.FileSystem.from_uri(base_uri)
    filesystem, root = fs_cache[base_uri]
    return filesystem, root.rstrip("/") + location


def _type_name(arrow_type: pa.DataType) -> str:
    if str(arrow_type) in _ARROW_TYPE_OVERRIDES:
        return _ARROW_TYPE_OVERRIDES[str(arrow_type)]
    return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
