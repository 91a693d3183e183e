"""Parsing of log lines from producers that use alternative field names or timestamp formats."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airtally.operators.events import LOG_FIELDS, extract_events
from airtally.operators.json_lines import with_json_object

# Timestamp components in canonical order. Alternative formats may omit the last two.
_TIME_PARTS = ("yyyy", "MM", "dd", "HH", "mm", "ss", "SSS")
_TIME_PART = re.compile("|".join(_TIME_PARTS))


@dataclass(frozen=True)
class FormatVariants:
    """Field aliases and timestamp formats accepted as equivalent to the canonical log format.

    ``field_names`` maps top-level aliases to canonical names. Aliases are tried in order when the
    canonical field is absent or null. ``time_formats`` must match the entire end time and consist of
    ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm``, optionally ``ss`` and ``SSS``, and literal characters.
    """

    field_names: Mapping[str, str] = field(default_factory=dict)
    time_formats: Sequence[str] = ()

    def __post_init__(self) -> None:
        for alias, canonical in self.field_names.items():
            if alias in LOG_FIELDS or canonical not in LOG_FIELDS:
                raise ValueError(
                    f"{alias!r} must be a new name for one of {', '.join(LOG_FIELDS)}"
                )
        for time_format in self.time_formats:
            parts = _TIME_PART.findall(time_format)
            if len(parts) > len(set(parts)) or not set(parts) >= set(_TIME_PARTS[:-2]):
                raise ValueError(
                    f"{time_format!r} must have each of yyyy, MM, dd, HH and mm once"
                )


def parse_events_with_variants(
    df: DataFrame, variants: FormatVariants, text_col: str = "line"
) -> DataFrame:
    """Parse like :func:`parse_events`, also accepting ``variants``. The raw text is unchanged."""
    canonical_names = [*LOG_FIELDS, *variants.field_names.values()]
    source_schema = _string_schema([*LOG_FIELDS, *variants.field_names])
    # Select fields by position, because names that differ only in case are ambiguous to Spark.
    field_map = {
        f"field_{index}": canonical for index, canonical in enumerate(canonical_names)
    }
    fields = F.col("_fields").cast(_string_schema(field_map))
    values = {
        canonical: F.coalesce(
            *(fields[name] for name in field_map if field_map[name] == canonical)
        )
        for canonical in LOG_FIELDS
    }
    raw_end = values["receiveNotifyTime"]
    timestamps = (_normalize_timestamp(raw_end, fmt) for fmt in variants.time_formats)
    values["receiveNotifyTime"] = F.coalesce(*timestamps, raw_end)
    normalized = F.struct(*(value.alias(name) for name, value in values.items()))
    parsed = with_json_object(df, text_col, source_schema, "_fields")
    return extract_events(
        parsed.withColumn("_fields", F.when(F.isnotnull("_fields"), normalized))
    )


def _string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _normalize_timestamp(text: Column, time_format: str) -> Column:
    """Return ``text`` in canonical format, or null unless it exactly matches ``time_format``.

    Uses a regex because Spark's datetime parsing shifts times in a DST gap of the session time zone.
    """
    groups = _TIME_PART.sub(
        lambda m: f"(?<{m[0]}>[0-9]{{{len(m[0])}}})", re.escape(time_format)
    )
    digits = (
        f"${{{part}}}" if part in time_format else "0" * len(part)
        for part in _TIME_PARTS
    )
    pattern = rf"\A{groups}\z"
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, "".join(digits)))
