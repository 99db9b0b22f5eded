"""Trip deduplication. Trips have no primary key, so rows are duplicates when all their data columns match.

Null equals null and NaN equals NaN, as in any Spark grouping. Duplicates are counted with map-side aggregation,
so even a trip that makes up a third of the table is shuffled only once per task.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.times import interval
from curbline.functions.values import normalize_base_number
from curbline.operators.frames import data_columns, distinct_values, replicate_rows
from curbline.operators.time_joins import count_nearby
from curbline.sources.workspace import materialize

_FILE_KEYS = ["source_year", "source_file"]


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate trips, returning each with its earliest source file and its occurrence count as ``copies``.

    The monthly files are numbered in order first. Unlike a string ``min``, a numeric ``min`` supports hash
    aggregation, which avoids sorting whole rows on both sides of the shuffle.
    """
    columns = data_columns(trips)
    file_number = F.row_number().over(Window.orderBy(*_FILE_KEYS))
    files = materialize(
        trips.select(*_FILE_KEYS).distinct().withColumn("file_number", file_number),
        "file-numbers",
    )
    return (
        trips.join(files, _FILE_KEYS)
        .groupBy(*columns)
        .agg(F.min("file_number").alias("file_number"), F.count("*").alias("copies"))
        .join(files, "file_number")
        .select(*columns, *_FILE_KEYS, "copies")
    )


def diff_file_versions(trips: DataFrame, downloads: DataFrame) -> DataFrame:
    """Count the rows kept, removed and added by each re-download of a monthly file.

    Each download is compared with the previous one, and a file's first download with its rows in ``trips``.
    Rows are compared as multisets, so a corrected trip is one removal and one addition. Trips from files that
    were never re-downloaded are filtered out at scan time.
    """
    columns = data_columns(trips)
    version_window = Window.partitionBy(*_FILE_KEYS).orderBy("fetched_at")
    versions = downloads.select(*_FILE_KEYS, "fetched_at").distinct()
    versions = materialize(
        versions.withColumn("replaces", F.lag("fetched_at").over(version_window)),
        "versions",
    )

    for column in _FILE_KEYS:
        trips = trips.filter(F.col(column).isin(distinct_values(versions, column)))
    previous_rows = trips.join(
        versions.filter(F.col("replaces").isNull()), _FILE_KEYS
    ).unionByName(
        downloads.withColumnRenamed("fetched_at", "replaces").join(
            versions, [*_FILE_KEYS, "replaces"]
        ),
        allowMissingColumns=True,
    )
    group_keys = [*_FILE_KEYS, "fetched_at", *columns]
    tagged_rows = previous_rows.select(*group_keys, F.lit(False).alias("is_new")).union(
        downloads.select(*group_keys, F.lit(True))
    )
    kept_count = F.least("old", "new")
    return (
        tagged_rows.groupBy(*group_keys)
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
        .groupBy(*_FILE_KEYS, "fetched_at")
        .agg(
            F.sum(kept_count).alias("kept_rows"),
            F.sum(F.col("old") - kept_count).alias("removed_rows"),
            F.sum(F.col("new") - kept_count).alias("added_rows"),
        )
    )


def reported_twice(
    trips: DataFrame, other_trips: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Find trips that another service also reports: same base and pickup zone, at most ``within_seconds`` apart.

    Each row includes the number of matches in the other service and the time gap to the nearest one. Few bases
    work for both services, so both sides are pre-filtered to candidate rows. Duplicate trips are collapsed to one
    row for the join and replicated afterwards.
    """
    join_keys = ["base", "pulocationid"]
    pickup_time = F.col("pickup_datetime")
    left, right = (
        df.withColumn("base", normalize_base_number("dispatching_base_num"))
        for df in (trips, other_trips)
    )
    left = left.join(
        materialize(right.select("base").distinct(), "bases"), "base", "left_semi"
    )

    tolerance = interval(timedelta(seconds=within_seconds))
    days = F.explode(
        F.sequence(
            (pickup_time - tolerance).cast("date"),
            (pickup_time + tolerance).cast("date"),
        )
    )
    candidate_days = materialize(
        left.select(*join_keys, days.alias("day")).distinct(), "base-days"
    )
    right = right.withColumn("day", pickup_time.cast("date")).join(
        candidate_days, [*join_keys, "day"], "left_semi"
    )

    # Force a sort-merge join: duplicate trips compress so well that their on-disk size could trigger a broadcast.
    matches = count_nearby(
        left, right, join_keys, "pickup_datetime", within_seconds
    ).hint("merge")
    trip_keys = ["source_file", "base", "pickup_datetime", "pulocationid"]
    matched = (
        left.groupBy(*trip_keys)
        .agg(F.count("*").alias("copies"))
        .join(matches, [*join_keys, "pickup_datetime"])
    )
    return replicate_rows(
        matched.select(*trip_keys, "match_count", "nearest_seconds", "copies"), "copies"
    )
