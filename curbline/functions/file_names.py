"""Helpers for the names, URLs and paths of monthly files."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A name that is not a valid, non-hidden Hadoop path segment is encoded as a tilde followed by its bytes in hex.
_ENCODED_NAME_PATTERN = r"~(?:[0-9a-f]{2})*"
_NEEDS_ENCODING = re.compile(
    rf"|[._].*|.*[/:\\\x00-\x1f].*|.*\._COPYING_|{_ENCODED_NAME_PATTERN}", re.DOTALL
)


def extract_file_name(href: Column) -> Column:
    """Extract ``file`` from ``scheme://host/folder/file``, or null if the URL has fewer segments."""
    return F.get(F.split(href, "/"), 4)


def lake_path(service: Column, year: Column, file_name: Column) -> Column:
    """Build a file's path relative to the lake root, or null if the file name is null."""
    return F.concat(service, F.lit("/"), year.cast("string"), F.lit("/"), file_name)


def file_month(file_name: Column) -> Column:
    """Return the first day of the month for a file name ending in ``yyyy-MM.parquet``, otherwise null."""
    month = F.regexp_extract(file_name, r"((?!0000)[0-9]{4}-[0-9]{2})\.parquet\z", 1)
    return F.concat(F.nullif(month, F.lit("")), F.lit("-01")).try_cast("date")


def encode_file_name(file_name: str) -> str:
    """Encode a published file name for storage in the lake. Most names are path-safe and stay unchanged."""
    return (
        f"~{file_name.encode().hex()}"
        if _NEEDS_ENCODING.fullmatch(file_name)
        else file_name
    )


def decode_file_name(file_name: str) -> str:
    """Decode a file name produced by ``encode_file_name``."""
    return (
        bytes.fromhex(file_name[1:]).decode()
        if re.fullmatch(_ENCODED_NAME_PATTERN, file_name)
        else file_name
    )


def decode_uri_file_name(segment: Column) -> Column:
    """Decode a percent-encoded segment of ``_metadata.file_path``; the column equivalent of ``decode_file_name``."""
    is_encoded = segment.startswith("~") & segment.rlike(rf"^{_ENCODED_NAME_PATTERN}\z")
    return F.when(
        is_encoded, F.unhex(F.substr(segment, F.lit(2))).cast("string")
    ).otherwise(percent_decode(segment))


def percent_decode(uri: Column) -> Column:
    """Percent-decode a URI or URI segment, preserving literal plus signs."""
    return F.when(
        uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    ).otherwise(uri)
