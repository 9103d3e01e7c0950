"""Schema-on-read access to JSON records.

Records are parsed once to VARIANT with ``try_parse_json`` and read with
``try_variant_get``.  Paths are case-sensitive; a missing path, a JSON null or
a record that is not an object gives NULL.

Text columns keep strings unchanged and give the JSON text of any other value.
Numeric columns accept a JSON number or a numeric string, rounded half away
from zero to a whole number; anything else, or more than ``digits`` digits,
gives NULL.  Failed casts never raise.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse(text: Column) -> Column:
    """JSON text to VARIANT; NULL unless the text is exactly one JSON value.

    Spark's parser stops after the first complete value, so the text is parsed
    inside ``[...]`` and must give a single element: ``{"a":1} x`` is NULL.  A
    text with a bracket that closes this wrapper early (``{"a":1}] x``) fails
    inside ``{"v":...}``; no text can close both.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = F.try_variant_get(in_array, "$[1]", "variant").isNull()
    closed_by_us = ~F.contains(text, F.lit("]")) | in_object.isNotNull()
    return F.when(alone & closed_by_us, F.try_variant_get(in_array, "$[0]", "variant"))


def repeats_member(text: Column) -> Column:
    """Whether a text that ``parse`` refuses is JSON apart from a member name that an object repeats."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "bad"}
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    in_object = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, bad string", strict)
    return F.coalesce((F.size(in_array) == 1) & in_object["v"].isNotNull() & in_object["bad"].isNull(), F.lit(False))


def text_at(variant: Column, path: str) -> Column:
    return F.try_variant_get(variant, path, "string")


def whole_number_at(variant: Column, path: str, digits: int = 10) -> Column:
    """Whole number at ``path`` as bigint, or NULL when it is not numeric or too long."""
    return text_at(variant, path).try_cast(T.DecimalType(digits, 0)).cast("bigint")


def typed_at(variant: Column, path: str, type_name: str) -> Column:
    """Value at ``path`` cast leniently to a Spark SQL type name.

    Whole numbers may use all 64 bits; only JSON true and false are boolean.
    """
    if type_name in ("bigint", "long", "int", "integer"):
        return text_at(variant, path).try_cast(T.DecimalType(38, 0)).try_cast("bigint")
    if type_name == "boolean":
        is_boolean = F.schema_of_variant(F.try_variant_get(variant, path, "variant")) == "BOOLEAN"
        return F.when(is_boolean, F.try_variant_get(variant, path, "boolean"))
    if type_name == "string":
        return text_at(variant, path)
    return F.try_variant_get(variant, path, type_name)


def canonical_json(text: Column) -> Column:
    """One text for all JSON texts of equal value: ``100``, ``1e2`` and ``100.0`` are the same number.

    Texts that are not JSON, or repeat a member name, stay as they are.  Spark
    keeps a number's notation, so this runs in Python; use it on few rows.
    """
    @F.pandas_udf("string")
    def canonical(texts: pd.Series) -> pd.Series:
        def number(digits: str) -> dict:
            sign, figures, exponent = Decimal(digits).as_tuple()
            shown = "".join(map(str, figures)).lstrip("0")
            kept = shown.rstrip("0")
            return {"": [sign if kept else 0, kept, exponent + len(shown) - len(kept) if kept else 0]}

        def members(pairs: list) -> dict:
            if len(dict(pairs)) < len(pairs):
                raise ValueError("an object repeats a member name")
            return {"members": dict(pairs)}

        def one(text: str | None) -> str | None:
            try:
                value = json.loads(text, parse_int=number, parse_float=number, object_pairs_hook=members)
                return json.dumps(value, sort_keys=True)
            except (TypeError, ValueError, RecursionError):
                return text

        return texts.map(one)

    return canonical(text)
