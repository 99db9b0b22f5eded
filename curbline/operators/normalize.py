"""Normalize layouts with schema drift to one target schema. Each needs only a projection, so there is no shuffle."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.times import format_timestamp, parse_timestamp
from curbline.functions.values import decode, to_exact_bigint
from curbline.layouts import NORMALIZED_YELLOW_SCHEMA, column_types
from curbline.operators.frames import union_all
from curbline.operators.roles import find_column

# Maps yellow-taxi source column names to target fields. Matching is case-insensitive and * is a wildcard.
YELLOW_ALIASES = {
    "vendor_name": "vendor_id",
    "vendorid": "vendor_id",
    "*pickup_datetime": "pickup_datetime",
    "*dropoff_datetime": "dropoff_datetime",
    "start_lon": "pickup_longitude",
    "start_lat": "pickup_latitude",
    "ratecodeid": "rate_code",
    "store_and_forward": "store_and_fwd_flag",
    "end_lon": "dropoff_longitude",
    "end_lat": "dropoff_latitude",
    "fare_amt": "fare_amount",
    "extra": "surcharge",
    "tip_amt": "tip_amount",
    "tolls_amt": "tolls_amount",
    "total_amt": "total_amount",
}

# Maps the text labels in the oldest layout to the numeric codes used in later ones.
CODE_WORDS = {"payment_type": {"credit": 1, "cash": 2, "no charge": 3, "dispute": 4}}

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_FRACTIONAL_TYPES = ("float", "double", "decimal")


def normalize(
    layouts: Iterable[DataFrame],
    aliases: Mapping[str, str] | None = None,
    target: str = NORMALIZED_YELLOW_SCHEMA,
    keep: Sequence[str] = ("source_year",),
) -> DataFrame:
    """Union the layouts, projecting each to the ``keep`` columns followed by the fields of ``target``.

    Source columns are matched to fields by name or alias; ``aliases`` extends the built-in mapping of column name
    to field. Missing fields and values that fail to convert become null, and other columns are dropped. Raises
    ``ValueError`` if two columns in one layout match the same field.
    """
    target_types = column_types(target)
    if unknown_fields := set((aliases or {}).values()) - set(target_types):
        raise ValueError(
            f"aliases for fields that the target lacks: {sorted(unknown_fields)}"
        )
    aliases = {**YELLOW_ALIASES, **(aliases or {})}

    def resolve_field(trips: DataFrame, field: str) -> Column:
        value, source_type = find_column(
            trips, [field, *(name for name in aliases if aliases[name] == field)]
        )
        return _convert(
            value, source_type, target_types[field], CODE_WORDS.get(field)
        ).alias(field)

    return union_all(
        trips.select(*keep, *[resolve_field(trips, field) for field in target_types])
        for trips in layouts
    )


def _convert(
    value: Column,
    source_type: str,
    target_type: str,
    label_codes: dict[str, int] | None,
) -> Column:
    if source_type == target_type:
        return value
    if target_type == "string" and source_type.startswith("timestamp"):
        return format_timestamp(value)
    if target_type == "string" and source_type.startswith(_FRACTIONAL_TYPES):
        return F.coalesce(to_exact_bigint(value).cast("string"), value.cast("string"))
    if target_type == "timestamp_ntz" and source_type == "string":
        return parse_timestamp(value)
    if target_type in _INTEGER_TYPES and source_type.startswith(_FRACTIONAL_TYPES):
        return to_exact_bigint(value).try_cast(target_type)
    if target_type in _INTEGER_TYPES and source_type == "string":
        trimmed = F.trim(value)
        parsed = F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast(target_type))
        return (
            F.coalesce(decode(F.lower(trimmed), label_codes).cast(target_type), parsed)
            if label_codes
            else parsed
        )
    return value.try_cast(target_type)
