"""Read the trip data lake, stored as ``<root>/<service>/<year>/<monthly file>``.

A monthly file is a single Parquet file or, when it was too large for one task to write, a directory of part
files with the same name. Layouts (file schemas) drift between years and even between months. A plain multi-file
read would infer the schema from one file and return nulls for columns renamed in the others, so every read
inspects the Parquet footers first and scans each layout separately.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions.file_names import (
    decode_uri_file_name,
    percent_decode,
    decode_file_name,
    encode_file_name,
)
from curbline.functions.values import quoted
from curbline.layouts import LATEST_LAYOUT_BY_SERVICE, PLACE_COLUMNS, PLACE_SCHEMA
from curbline.services import SERVICE_NAMES
from curbline.sources.filesystem import (
    FileSystem,
    file_uris,
    split_path,
    read_binary_files,
)
from curbline.sources.footers import FILE_URI, load_footers, read_layout
from curbline.sources.tables import create_empty_table

Services = str | Iterable[str]
Years = int | Iterable[int] | None


class LakeLocation(NamedTuple):
    """A service's year folder, or one monthly file in it."""

    service: str
    year: int
    file_name: str | None = None


class Lake:
    """Reader for the data lake at ``root``. ``years`` arguments accept one year, several, or ``None`` for all."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.filesystem = FileSystem(spark, root)
        self.root = self.filesystem.qualified(root)

    def path(self, location: LakeLocation) -> str:
        """Return the qualified path of a year folder or monthly file, whether or not it exists."""
        folder = f"{self.root}/{location.service}/{location.year}"
        return (
            folder
            if location.file_name is None
            else f"{folder}/{encode_file_name(location.file_name)}"
        )

    def year_folders(
        self, services: Services = SERVICE_NAMES, years: Years = None
    ) -> list[LakeLocation]:
        """List the requested year folders that exist, without listing or opening their contents."""
        folders = [
            LakeLocation(service, int(name))
            for service in _service_names(services)
            for name in self.filesystem.names_in(self._service_folder(service))
            if re.fullmatch(r"0|-?[1-9][0-9]*", name)
        ]
        if years is None:
            return folders
        requested_years = {years} if isinstance(years, int) else set(years)
        return [folder for folder in folders if folder.year in requested_years]

    def monthly_files(
        self, services: Services = SERVICE_NAMES, years: Years = None
    ) -> list[LakeLocation]:
        """List the monthly files in the requested year folders."""
        return [
            folder._replace(file_name=decode_file_name(name))
            for folder in self.year_folders(services, years)
            for name in self.filesystem.names_in(self.path(folder))
        ]

    def footers(
        self, services: Services = SERVICE_NAMES, years: Years = None
    ) -> DataFrame:
        """Return footer metadata, with one row per Parquet file or part file.

        Columns: ``service, source_year, file_name, path, size_bytes, row_count, layout``.
        """
        return self._footers_in(self.year_folders(services, years))

    def versions(self, locations: Sequence[LakeLocation]) -> dict[LakeLocation, int]:
        """Return a fingerprint per location that changes when any file in it is added, removed or rewritten."""
        file_hash = F.xxhash64(
            self._pieces(F.col("_metadata.file_path")), "length", "modificationTime"
        )
        files_df = read_binary_files(
            self.spark, [self.path(location) for location in locations]
        )
        files_df = files_df.select(
            *self._place_columns(F.col("_metadata.file_path")), file_hash.alias("mark")
        )
        version_rows = (
            files_df.groupBy(*_location_keys(locations))
            .agg(F.bit_xor("mark"))
            .collect()
        )
        return dict.fromkeys(locations, 0) | {
            LakeLocation(*key): version for *key, version in version_rows
        }

    def layouts(
        self, services: Services = SERVICE_NAMES, years: Years = None
    ) -> list[DataFrame]:
        """Read the requested year folders into one DataFrame per stored layout; see ``layouts_in``.

        If they contain no files, the result is one empty DataFrame with the first service's latest layout.
        """
        services = _service_names(services)
        return self._scans(self.year_folders(services, years)) or [
            self._no_trips(services[0])
        ]

    def layouts_in(self, locations: Sequence[LakeLocation]) -> list[DataFrame]:
        """Read one or more folders or files into one DataFrame per stored layout.

        Each DataFrame has ``service``, the layout's own columns, ``source_year`` and ``source_file``.
        """
        return self._scans(locations) or [self._no_trips(locations[0].service)]

    def scan(self, service: str, years: Years = None) -> DataFrame:
        """Read a service's monthly files into a single DataFrame, unioned by column name.

        Missing columns are filled with nulls and numeric types are widened. A column stored as a string in any
        file is cast to string in all of them.
        """
        layout_dfs = self.layouts(service, years)
        aligned_dfs = [_align_column_types(df, layout_dfs) for df in layout_dfs]
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            aligned_dfs,
        )

    def _service_folder(self, service: str) -> str:
        """Return the service's folder path, raising ``FileNotFoundError`` if a required folder is missing.

        A known service may have no files yet, so it only requires the lake root to exist.
        """
        folder = f"{self.root}/{service}"
        if not self.filesystem.exists(
            required_path := self.root if service in SERVICE_NAMES else folder
        ):
            raise FileNotFoundError(required_path)
        return folder

    def _pieces(self, uri: Column) -> Column:
        """Split a file URI into path segments relative to the root, leaving them percent-encoded."""
        root_pattern = rf"^[\w+.-]+:(//[^/]*)?(/[^/]+){{{len(split_path(self.root))}}}/"
        return F.split(F.regexp_replace(uri, root_pattern, ""), "/")

    def _place_columns(self, uri: Column) -> list[Column]:
        service, year, name = (F.get(self._pieces(uri), index) for index in range(3))
        columns = {
            "service": percent_decode(service),
            "source_year": year.cast("int"),
            "file_name": decode_uri_file_name(name),
        }
        return [expr.alias(column_name) for column_name, expr in columns.items()]

    def _footers_in(self, locations: Sequence[LakeLocation]) -> DataFrame:
        uri = F.col("uri")
        files_df = file_uris(
            self.spark, [self.path(location) for location in locations]
        )
        path = percent_decode(F.regexp_replace(uri, "^([^:]+):///", "$1:/"))
        return load_footers(
            files_df.select(*self._place_columns(uri), path.alias("path")), self.root
        )

    def _scans(self, locations: Sequence[LakeLocation]) -> list[DataFrame]:
        groups = sorted(
            self._paths_by_layout(locations).items(), key=lambda group: min(group[1])
        )
        return [
            self._scan_paths(service, layout, paths)
            for (service, layout), paths in groups
        ]

    def _paths_by_layout(
        self, locations: Sequence[LakeLocation]
    ) -> dict[tuple[str, str], list[str]]:
        """Group the paths to scan by service and layout.

        A location with a single layout is scanned whole. Mixed-layout folders are expanded into monthly files,
        and mixed-layout monthly files into part files.
        """
        layout_rows = (
            self._footers_in(locations)
            .select(*_location_keys(locations), "layout")
            .distinct()
            .collect()
        )
        layout_counts = Counter(LakeLocation(*key) for *key, _ in layout_rows)
        paths = defaultdict(list)
        for *key, layout in layout_rows:
            if layout_counts[location := LakeLocation(*key)] == 1:
                paths[location.service, layout].append(self.path(location))
        mixed_locations = [
            location for location, count in layout_counts.items() if count > 1
        ]
        if mixed_locations and mixed_locations[0].file_name is None:
            files = [
                file
                for folder in mixed_locations
                for file in self.monthly_files(folder.service, folder.year)
            ]
            for group_key, group_paths in self._paths_by_layout(files).items():
                paths[group_key] += group_paths
        elif mixed_locations:
            for service, layout, path in (
                self._footers_in(mixed_locations)
                .select("service", "layout", "path")
                .collect()
            ):
                paths[service, layout].append(path)
        return paths

    def _scan_paths(self, service: str, layout: str, paths: Sequence[str]) -> DataFrame:
        """Read paths that share a layout, adding ``service``, ``source_year`` and ``source_file``.

        Year and file name are derived from each row's file path, so filtering on either prunes files without
        opening them. Slicing at a known byte offset is cheap; a regex would take longer than the scan itself.
        """
        trips_df = read_layout(self.spark, layout, paths)
        byte_offset = len(self.filesystem.uri(f"{self.root}/{service}").encode()) + 2
        relative_path = F.substr(
            F.col(FILE_URI).cast("binary"), F.lit(byte_offset)
        ).cast("string")
        with_source_df = trips_df.select(
            F.lit(service).alias("service"),
            *[
                quoted(name)
                for name in trips_df.columns
                if name.lower() not in (*PLACE_COLUMNS, FILE_URI)
            ],
            F.substring_index(relative_path, "/", 1).cast("int").alias("source_year"),
            F.substring_index(F.substring_index(relative_path, "/", 2), "/", -1).alias(
                "source_file"
            ),
        )
        return with_source_df.withColumn(
            "source_file", decode_uri_file_name(F.col("source_file"))
        )

    def _no_trips(self, service: str) -> DataFrame:
        schema = (
            LATEST_LAYOUT_BY_SERVICE[service].schema
            if service in LATEST_LAYOUT_BY_SERVICE
            else PLACE_SCHEMA
        )
        return create_empty_table(self.spark, f"service string, {schema}")


def scan_years(spark: SparkSession, folder: str, years: Years = None) -> DataFrame:
    """Run ``Lake.scan`` on a single service's files, stored as ``<folder>/<year>/<monthly file>``."""
    parent, _, name = FileSystem(spark, folder).qualified(folder).rpartition("/")
    return Lake(spark, f"{parent}/").scan(name, years).drop("service")


def _align_column_types(
    layout: DataFrame, layout_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Cast columns whose types a union cannot reconcile, such as an all-null timestamp column stored as ``int``."""
    casts = {}
    for name, dtype in layout.dtypes:
        dtypes = {
            col_type
            for df in layout_dfs
            for col_name, col_type in df.dtypes
            if col_name.lower() == name.lower()
        }
        target_type = next(
            (
                candidate
                for candidate in ("string", "timestamp_ntz")
                if candidate in dtypes
            ),
            dtype,
        )
        if target_type != dtype:
            casts[name] = layout[quoted(name)].cast("string").try_cast(target_type)
    return layout.withColumns(casts)


def _location_keys(locations: Sequence[LakeLocation]) -> list[str]:
    """Return the key columns that identify the locations, which must be either all folders or all files."""
    return [
        "service",
        "source_year",
        *(["file_name"] if any(loc.file_name is not None for loc in locations) else []),
    ]


def _service_names(services: Services) -> list[str]:
    return [services] if isinstance(services, str) else list(services)
