"""Strict reading of JSON objects from text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(text: Column) -> Column:
    """The object in ``text`` as a variant; null if the text is anything but one whole JSON object.

    Spark's parser stops after the first value, so the text is parsed as the first of two elements of an
    array. The second is the text's digest, which only counts as such if nothing in the text ended the
    array or added an element before it.
    """
    digest = F.md5(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    whole = ((F.try_variant_get(pair, "$[1]", "string") == digest)
             & F.schema_of_variant(F.try_variant_get(pair, "$[0]", "variant")).startswith("OBJECT"))
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def field_type(variant: Column, field: str) -> Column:
    """The type of a top-level field, such as ``BIGINT`` or ``ARRAY<STRING>``; null if absent or JSON null."""
    kind = F.schema_of_variant(F.try_variant_get(variant, f"$.{field}", "variant"))
    return F.when(kind != "VOID", kind)
