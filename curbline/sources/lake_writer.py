"""Write trips to the data lake.

Spark writes to a hidden staging directory in the lake, and each completed directory or file is then renamed to its
final path, so readers never see a partial write. An existing destination is an error: nothing is overwritten.
"""

from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.session import run_concurrently
from curbline.sources.filesystem import list_files, split_path
from curbline.sources.lake import Lake, LakeLocation

# Spark treats an empty partition value as null, so file names are prefixed during staging.
_NAME_PREFIX = "f"


def write_year_folders(lake: Lake, layouts: Sequence[DataFrame]) -> None:
    """Write trips partitioned by ``service`` and ``source_year``, with no shuffle and Spark-generated file names."""
    _write(lake, [df.drop("source_file") for df in layouts], ["service", "source_year"])


def write_monthly_files(lake: Lake, layouts: Sequence[DataFrame]) -> None:
    """Write trips partitioned by ``service``, ``source_year`` and ``source_file``, storing only the data columns.

    Each month becomes one Parquet file. A month that is too large for a single task, or that has several
    layouts, becomes a directory of part files with the same name.
    """
    prefixed_dfs = [
        df.withColumn("source_file", F.concat(F.lit(_NAME_PREFIX), "source_file"))
        for df in layouts
    ]
    rebalanced_dfs = [
        df.hint("rebalance", "source_year", "source_file") for df in prefixed_dfs
    ]
    _write(lake, rebalanced_dfs, ["service", "source_year", "source_file"])


def _write(lake: Lake, layouts: Sequence[DataFrame], partition_by: list[str]) -> None:
    with lake.filesystem.temporary_folder(lake.root, "_staging") as staging_dir:

        def stage_layout(index: int) -> list[str]:
            layouts[index].write.partitionBy(*partition_by).parquet(
                f"{staging_dir}/{index}"
            )
            return list_files(lake.spark, [f"{staging_dir}/{index}"])

        part_files = defaultdict(list)
        for staged_files in run_concurrently(
            lake.spark, stage_layout, range(len(layouts))
        ):
            for path in staged_files:
                part_files[_parse_location(path, len(partition_by))].append(path)
        run_concurrently(
            lake.spark,
            lambda location: _publish(lake, location, part_files[location]),
            part_files,
        )


def _parse_location(path: str, depth: int) -> LakeLocation:
    """Parse the lake location from the ``key=value`` partition directories in a staged file's path."""
    service, year, *name = (
        unquote(segment.partition("=")[2])
        for segment in split_path(path)[-depth - 1 : -1]
    )
    return LakeLocation(
        service, int(year), name[0].removeprefix(_NAME_PREFIX) if name else None
    )


def _publish(lake: Lake, location: LakeLocation, part_files: list[str]) -> None:
    if location.file_name is not None and len(part_files) == 1:
        lake.filesystem.move(part_files[0], lake.path(location))
        return
    merged_dir = part_files[0].rpartition("/")[0]
    for path in part_files:
        parent, _, name = path.rpartition("/")
        if parent != merged_dir:
            lake.filesystem.move(path, f"{merged_dir}/{name}")
    lake.filesystem.move(merged_dir, lake.path(location))
