"""JSON text helpers: top-level shape checks and row encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.schemas import ERROR_MARKERS

# White space that JSON allows before an object, and the object's first character.
_OBJECT_START = r"^[ \t\r\n]*\{"

# Given any option, the optimizer keeps one parse of a text for all its fields
# instead of one parse for each field.
PARSE_WHOLE = {"mode": "PERMISSIVE"}


def top_level_keys(body: Column) -> Column:
    """Member names of a JSON object body, NULL when the body is not exactly one object.

    The parser stops after a complete object and ignores what follows. As a member
    of another object the body must be followed by that object's next member.
    """
    framed = F.concat(F.lit('{"body":'), body, F.lit(',"end":0}'))
    is_whole = F.json_object_keys(framed) == F.array(F.lit("body"), F.lit("end"))
    return F.when(body.rlike(_OBJECT_START) & is_whole, F.json_object_keys(body))


def payload_status(body: Column) -> Column:
    """'ERROR' for a non-object body or one with a vendor error member, else 'SUCCESS'.

    Only top-level member names count, whatever their value (JSON null included);
    nested names such as 'Meta Data'.'1. Information' do not.
    """
    keys = top_level_keys(body)
    markers = F.array(*[F.lit(k) for k in ERROR_MARKERS])
    is_error = keys.isNull() | F.arrays_overlap(keys, markers)
    return F.when(is_error, F.lit("ERROR")).otherwise(F.lit("SUCCESS"))


def vendor_message(body: Column) -> Column:
    """The text of the first error member of a body; NULL if it is not text or the body is no object."""
    keys = top_level_keys(body)
    members = F.from_json(body, ", ".join(f"`{k}` variant" for k in ERROR_MARKERS), PARSE_WHOLE)
    first = F.when(F.lit(False), F.lit(None).cast("string"))
    for name in ERROR_MARKERS:
        value = members.getField(name)
        text = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
        first = first.when(F.array_contains(keys, name), text)
    return first


def encode_json(*columns: str) -> Column:
    """One JSON object per row with exactly these members; NULLs kept as null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
