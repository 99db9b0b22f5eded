"""Data lake inventory, computed from ``Lake.footers`` alone. The cost scales with file count, not row count."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.file_names import file_month
from curbline.functions.values import array_diff
from curbline.services import SERVICE_NAMES, SERVICES, Service
from curbline.sources.footers import LAYOUT_TYPE
from curbline.sources.tables import create_small_table

TOTAL = "Total"


def file_inventory(footers: DataFrame) -> DataFrame:
    """List every monthly file with its row count and size in bytes, in path order. Empty files report 0 rows."""
    file_keys = ["service", "source_year", "file_name"]
    return (
        footers.groupBy(*file_keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("size_bytes").alias("size_bytes"),
        )
        .orderBy(*file_keys)
    )


def count_rows_by_service(
    footers: DataFrame, services: Sequence[str] = SERVICE_NAMES
) -> DataFrame:
    """Count rows per service, followed by a ``Total`` row. Services without files report 0."""
    zero_counts = create_small_table(
        footers.sparkSession,
        [(name, 0) for name in services],
        "service string, row_count bigint",
    )
    return (
        footers.select("service", "row_count")
        .union(zero_counts)
        .rollup("service")
        .agg(F.sum("row_count").alias("row_count"))
        .fillna({"service": TOTAL})
        .orderBy(F.col("service") == TOTAL, "service")
    )


def audit_months(
    footers: DataFrame,
    services: Sequence[Service] = SERVICES,
    min_row_ratio: float = 0.5,
) -> DataFrame:
    """Assign a completeness ``verdict`` to every month in each service's year range, using the month in file names.

    A month is ``missing`` if it has no rows, and ``short`` if it has fewer than ``min_row_ratio`` times
    ``usual_rows``, the median of the non-empty months in a centered five-month window. The median tracks a sustained
    drop in demand but is robust to a single truncated download.
    """
    date_ranges = [
        (service.name, date(service.first_year, 1, 1), date(service.last_year, 12, 1))
        for service in services
    ]
    expected_months = create_small_table(
        footers.sparkSession, date_ranges, "service string, first date, last date"
    ).selectExpr(
        "service", "explode(sequence(first, last, INTERVAL 1 MONTH)) AS file_month"
    )
    monthly_counts = footers.groupBy(
        "service", file_month(F.col("file_name")).alias("file_month")
    ).agg(F.nullifzero(F.sum("row_count")).alias("row_count"))
    row_count = F.col("row_count")
    rolling_window = (
        Window.partitionBy("service").orderBy("file_month").rowsBetween(-2, 2)
    )
    verdict = F.when(row_count.isNull(), "missing").when(
        row_count < F.col("usual_rows") * min_row_ratio, "short"
    )
    return (
        expected_months.join(monthly_counts, ["service", "file_month"], "left")
        .withColumn("usual_rows", F.percentile(row_count, 0.5).over(rolling_window))
        .withColumns(
            {"verdict": verdict.otherwise("fine"), "row_count": F.zeroifnull(row_count)}
        )
    )


def schemas_by_year(footers: DataFrame) -> DataFrame:
    """List the distinct column names, positions and types of non-empty files, per service and source year."""
    columns = F.posexplode(F.from_json("layout", LAYOUT_TYPE)).alias(
        "position", "column"
    )
    return (
        footers.filter(F.col("row_count") > 0)
        .select("service", "source_year", columns)
        .withColumns(
            {"column_name": F.col("column.name"), "data_type": F.col("column.type")}
        )
        .drop("column")
        .distinct()
    )


def schema_changes(schemas: DataFrame) -> DataFrame:
    """Return the columns added or removed between successive years of ``schemas_by_year``.

    Case and order are ignored. A renamed or retyped column is one removal and one addition.
    """
    column = F.struct(F.lower("column_name").alias("column_name"), "data_type")
    year_window = Window.partitionBy("service").orderBy("source_year")
    return (
        schemas.groupBy("service", "source_year")
        .agg(F.collect_set(column).alias("columns"))
        .withColumns(
            {
                "previous_year": F.lag("source_year").over(year_window),
                "previous_columns": F.lag("columns").over(year_window),
            }
        )
        .select("*", F.inline(array_diff(F.col("previous_columns"), F.col("columns"))))
        .select("service", "source_year", "previous_year", "item.*", "change")
    )
