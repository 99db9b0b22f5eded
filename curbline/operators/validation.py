"""Row-level validation.

The zone lookup table is joined without a hint. Spark broadcasts it when its stored size is below the broadcast
threshold, which holds for any real zone table. Otherwise Spark shuffles and AQE splits the skewed partitions.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.times import parse_timestamp
from curbline.functions.values import finite_or_null, to_exact_bigint
from curbline.layouts import PLACE_COLUMNS, TripLayout, column_types
from curbline.operators.roles import find_column

VALID = "valid"

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_FRACTIONAL_TYPES = ("float", "double", "decimal")


def require_columns(trips: DataFrame, schema: str) -> None:
    """Raise ``ValueError`` listing every column of ``schema`` that is missing or has the wrong type."""
    actual_types = {name.lower(): dtype for name, dtype in trips.dtypes}
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in column_types(schema).items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise ValueError("unexpected layout: " + "; ".join(errors))


def conform(
    trips: DataFrame,
    layout: TripLayout,
    required: Collection[str] = (),
    whole_rows: bool = True,
) -> DataFrame:
    """Conform trips to the columns and types of ``layout``, keeping their source metadata columns.

    Raises ``ValueError`` if the pickup time or a ``required`` column is missing, if a type cannot be cast, or if
    ``whole_rows`` is set and the input has a column that ``layout`` lacks. Other missing columns are filled with null.
    """
    target_types = column_types(layout.schema)
    input_columns = {name.lower() for name in trips.columns}
    required_columns = [
        name
        for name in target_types
        if name in required or name.endswith("pickup_datetime")
    ]
    if missing := [name for name in required_columns if name not in input_columns]:
        raise ValueError(f"it lacks {', '.join(missing)}")
    if whole_rows and (
        unexpected := sorted(input_columns - {*target_types, *PLACE_COLUMNS})
    ):
        raise ValueError(f"{layout.table} has no place for {', '.join(unexpected)}")
    return trips.select(
        *[
            _cast_or_raise(name, *find_column(trips, [name]), dtype).alias(name)
            for name, dtype in target_types.items()
        ]
    )


def _cast_or_raise(name: str, value: Column, from_type: str, to_type: str) -> Column:
    is_integer = from_type in _INTEGER_TYPES
    is_fractional = from_type.startswith(_FRACTIONAL_TYPES)
    if (
        from_type in (to_type, "void")
        or to_type == "string"
        or (to_type == "double" and (is_integer or is_fractional))
    ):
        return value.cast(to_type)
    if to_type == "timestamp_ntz" and from_type in ("string", "timestamp"):
        return parse_timestamp(value) if from_type == "string" else value.cast(to_type)
    if to_type in _INTEGER_TYPES and (is_integer or is_fractional):
        value = finite_or_null(value) if is_fractional else value
        converted = (to_exact_bigint(value) if is_fractional else value).try_cast(
            to_type
        )
    elif from_type == "int":
        converted = F.lit(None).cast(
            to_type
        )  # Publishers store all-null columns as int.
    else:
        raise ValueError(f"{name} should be {to_type} but is {from_type}")
    error_message = F.format_string(
        f"cannot take %s: {name} holds a value that is no {to_type}", "source_file"
    )
    return F.when(
        value.isNotNull(), F.coalesce(converted, F.raise_error(error_message))
    )


def with_hv_verdicts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a ``verdict`` column to high-volume trips: the first validation rule that fails, or ``valid``."""
    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    miles = finite_or_null("trip_miles")
    verdict = (
        F.when(pickup.isNull() | dropoff.isNull(), "missing_time")
        .when(dropoff < pickup, "time_order")
        .when(F.year(pickup) != F.col("source_year"), "wrong_year")
        .when(miles.isNull() | (miles < 0), "bad_miles")
        .when(
            F.col("listed_pickup").isNull() | F.col("listed_dropoff").isNull(),
            "unknown_zone",
        )
        .otherwise(VALID)
    )
    return (
        trips.join(
            zones.selectExpr("location_id AS listed_pickup"),
            F.expr("pulocationid = listed_pickup"),
            "left",
        )
        .join(
            zones.selectExpr("location_id AS listed_dropoff"),
            F.expr("dolocationid = listed_dropoff"),
            "left",
        )
        .select(*trips.columns, verdict.alias("verdict"))
    )


def with_yellow_verdicts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_borough`` and a validation ``verdict`` to yellow taxi trips."""
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    verdict = (
        F.when(pickup.isNull() | dropoff.isNull(), "missing_time")
        .when(dropoff < pickup, "time_order")
        .when(F.col("listed_pickup").isNull(), "unknown_zone")
        .otherwise(VALID)
    )
    boroughs = zones.selectExpr(
        "location_id AS listed_pickup", "borough AS pickup_borough"
    )
    return trips.join(boroughs, F.expr("pulocationid = listed_pickup"), "left").select(
        *trips.columns, "pickup_borough", verdict.alias("verdict")
    )
