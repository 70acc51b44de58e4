"""JSON parsing and typed field extraction.

Records are stored as variants, so a field can be an object in one record and a scalar in another,
missing fields are distinct from nulls, and a malformed field does not affect the others.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from opslake.functions.arrays import bind_once
from opslake.functions.text import lookup_label, null_if_empty
from opslake.functions.times import from_iso

# Keys that may hold a label object's text, in priority order.
_LABEL_KEYS = ("name", "display_value", "id")

_END_SENTINEL = f"end_{secrets.token_hex(8)}"
_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_OUTPUT_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this per session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_strict(text: Column, fields: str | None = None) -> Column:
    """Parse JSON into a struct of ``fields``, or into a variant if no fields are given.

    Returns null unless the text is exactly one complete document. Spark's parser returns partial
    results for truncated input and ignores trailing content. To detect both, the text is wrapped
    in an array followed by a random sentinel, which must be parsed as the second element.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_END_SENTINEL}":['), text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    element_type = f"struct<{fields},{_END_SENTINEL}:boolean>" if fields else "variant"

    def unwrap_if_complete(wrapper: Column) -> Column:
        document, sentinel = (F.get(wrapper[_END_SENTINEL], index) for index in (0, 1))
        has_sentinel = (
            sentinel[_END_SENTINEL]
            if fields
            else extract_field(sentinel, _END_SENTINEL, "boolean")
        )
        return F.when(has_sentinel & wrapper["corrupt"].isNull(), document)

    schema = f"{_END_SENTINEL} array<{element_type}>, corrupt string"
    return bind_once(
        F.from_json(wrapped, schema, _STRICT_PARSE_OPTIONS), unwrap_if_complete
    )


def extract_field(record: Column, path: str, data_type: str = "string") -> Column:
    """Extract the value at a path such as ``hosts[0].name``, or null if missing or invalid.

    Integers may be encoded as strings but must be whole numbers. Booleans must be ``true`` or
    ``false``, optionally as strings. Timestamps must be ISO 8601 strings.
    """
    if data_type == "boolean":
        return lookup_label(extract_field(record, path), {"true": True, "false": False})
    if data_type == "timestamp":
        return from_iso(extract_field(record, path))
    if data_type in ("int", "bigint"):
        return extract_field(record, path).try_cast(data_type)
    return F.try_variant_get(record, f"$.{path}", data_type)


def extract_scalar_text(record: Column, path: str) -> Column:
    """Extract a scalar as a string. Objects and arrays return null rather than their JSON text."""
    text = extract_field(record, path)
    variant_type = F.schema_of_variant(extract_field(record, path, "variant"))
    is_nested = F.left(text, F.lit(1)).isin("{", "[") & (variant_type != "STRING")
    return F.when(~is_nested, text)


def extract_flag(record: Column, path: str) -> Column:
    """Extract a boolean, defaulting to false if missing. An explicit JSON null stays null."""
    is_missing = extract_field(record, path, "variant").isNull()
    return F.when(is_missing, False).otherwise(extract_field(record, path, "boolean"))


def extract_label(record: Column, path: str) -> Column:
    """Extract the text of a label, which may be either an object or a scalar."""
    candidates = [
        null_if_empty(extract_field(record, f"{path}.{key}")) for key in _LABEL_KEYS
    ]
    return F.coalesce(*candidates, extract_scalar_text(record, path))


def extract_from_each(record: Column, path: str, key: str) -> Column:
    """Extract a string field from each object in an array. A missing array is treated as empty."""
    items = extract_field(record, path, "array<variant>")
    return F.coalesce(
        F.transform(items, lambda item: extract_field(item, key)), F.array()
    )


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, with explicit nulls and UTC timestamps."""
    return F.to_json(F.struct(*columns), _OUTPUT_OPTIONS)
