"""Strict parsing of timestamp and numeric strings in API responses."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_ISO_TIME = (
    rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?{_ZONE}?)?\z"
)
_DATE_LENGTH = len("2026-05-24")
_MINUTE_LENGTH = len("2026-05-24T12:00")
_STRICT_JSON = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def has_offset(text: Column) -> Column:
    """Check whether an ISO 8601 timestamp ends in ``Z`` or an offset such as ``+03:00``."""
    return (F.octet_length(text) > _MINUTE_LENGTH) & text.rlike(rf"{_ZONE}\z")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, returning null if invalid. Values without an offset are treated as UTC.

    A plain cast would resolve ``12:00`` to today's date, parse naive values in the session time zone and
    reject an offset directly after the minutes, so the input is validated and normalized first.
    """
    normalized = (
        F.when(F.octet_length(text) == _MINUTE_LENGTH, F.concat(text, F.lit(":00Z")))
        .when(F.octet_length(text) == _DATE_LENGTH, F.concat(text, F.lit("T00:00:00Z")))
        .when(~has_offset(text), F.concat(text, F.lit("Z")))
        .when(
            F.substring(text, _MINUTE_LENGTH + 1, 1) != ":",
            F.overlay(text, F.lit(":00"), _MINUTE_LENGTH + 1, 0),
        )
        .otherwise(text)
    )
    return F.when(text.rlike(_ISO_TIME), normalized.try_cast("timestamp"))


def are_numbers(texts: Column, numbers: Column) -> Column:
    """Check that the array ``texts`` contains only nulls and finite decimals, given its cast result ``numbers``.

    The cast alone turns malformed strings into null, and also accepts ``NaN``, ``1d`` and hex notation.
    """

    def is_invalid(number: Column, index: Column) -> Column:
        return F.coalesce(F.abs(number) > sys.float_info.max, texts[index].isNotNull())

    return F.array_join(texts, "").rlike(r"\A[-+.0-9eE]*+\z") & (
        F.size(F.filter(numbers, is_invalid)) == 0
    )


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse JSON into the struct fields in ``fields_ddl``, returning null unless it is exactly one matching object.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the text is wrapped
    in an envelope and followed by a sentinel that the parser only reaches if nothing trails the object.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"bodies":['), text, F.lit(',{"end_mark":"'), sentinel, F.lit('"}]}')
    )
    schema = f"bodies array<struct<{fields_ddl}, end_mark: string>>, corrupt string"

    def extract_body(envelope: Column) -> Column:
        bodies = envelope["bodies"]
        return F.when(
            envelope["corrupt"].isNull() & (F.get(bodies, 1)["end_mark"] == sentinel),
            F.get(bodies, 0),
        )

    # Use a single-element array so the envelope is parsed once despite being referenced three times.
    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON)), extract_body
    )[0]


def deduplicate_json_entries_sql(entries: str) -> str:
    """Return SQL that deduplicates JSON object entries by key, keeping the last occurrence as JSON parsers do."""
    return f"filter({entries}, (m, i) -> NOT array_contains(slice({entries}.key, i + 2, size({entries})), m.key))"
