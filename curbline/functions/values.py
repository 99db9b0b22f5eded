"""Column expressions for cleaning and normalizing values in trip records."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: Column | str) -> Column:
    """Check that a value is finite: false for NaN and infinities (Spark orders NaN above infinity), null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(is_finite(value), value)


def to_exact_bigint(value: Column) -> Column:
    """Cast a floating-point or decimal value to ``bigint``, returning null unless it is an integer within range."""
    bigint_value = value.try_cast("bigint")
    return F.when((bigint_value == value) & (value < 2.0**63), bigint_value)


def flag_is_set(flag: Column | str) -> Column:
    """Return true if the trimmed flag is ``Y`` or ``y``, and false for anything else, including null."""
    return F.coalesce(F.trim(flag).isin("Y", "y"), F.lit(False))


def normalize_base_number(base: Column | str) -> Column:
    """Trim and uppercase a dispatching base number, returning null if it is blank."""
    return F.upper(F.nullif(F.trim(base), F.lit("")))


def decode(code: Column, mapping: dict) -> Column:
    """Look up a code in ``mapping``, returning null for unknown codes."""
    map_args = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*map_args), code)


def ratio_of_totals(
    numerator: Column, denominator: Column, condition: Column
) -> Column:
    """Compute ``sum(numerator) / sum(denominator)`` over rows matching ``condition``, or null if none match."""
    return F.try_divide(
        F.sum(F.when(condition, numerator)), F.sum(F.when(condition, denominator))
    )


def array_diff(before: Column, after: Column) -> Column:
    """Return an ``(item, change)`` struct for each added or removed element, or null if either array is null."""

    def label_difference(left: Column, right: Column, change: str) -> Column:
        label = F.lit(change).alias("change")
        return F.transform(
            F.array_except(left, right),
            lambda item: F.struct(item.alias("item"), label),
        )

    return F.concat(
        label_difference(after, before, "added"),
        label_difference(before, after, "removed"),
    )
