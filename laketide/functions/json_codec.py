"""JSON message bodies as Spark columns.

Values decode against a declared schema with ``from_json``: malformed JSON
(truncated text included) gives a row whose fields are all null, a value of
the wrong type nulls only its own field, a missing key gives null, and a
string field takes any value's JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _one_value(value: Column | str, kind: T.DataType) -> Column:
    """The text as one JSON value, or null if anything else stands beside it.

    On its own, the parser stops after the first value. Inside brackets the
    whole text must parse, and a second value makes the list longer. Only a
    bracket of the text's own could close the list early and hide what comes
    after it; inside an object, such a text does not parse.
    """
    text, strict = _col(value).cast("string"), {"allowSingleQuotes": "false"}
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(kind), strict)
    inside = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", strict)
    # Index 0 for a list of one, out of range for any other; both uses of the list share one parse.
    one = F.get(values, (F.size(values) - 1) * 1_000_000)
    return F.when(~text.rlike(r"\}\s*\]") | inside["v"].isNotNull(), one)


def decode_json(value: Column | str, schema: T.StructType | str) -> Column:
    """Decode UTF-8 JSON message values into a struct of the declared schema.

    All its fields are null where the value is not one well-formed object.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    empty = F.from_json(F.lit("{}"), schema)
    return F.when(_col(value).isNotNull(), F.coalesce(_one_value(value, schema), empty))


def json_object(value: Column | str) -> Column:
    """The top-level fields of a JSON object as raw JSON text.

    Null when the value is null or is not one well-formed JSON object.
    """
    return _one_value(value, T.MapType(T.StringType(), T.StringType()))


def mistyped(raw_fields: Column, decoded: Column, field: str) -> Column:
    """True when ``field`` holds a non-null value that decoding nulled.

    ``raw_fields`` is ``json_object(value)`` and ``decoded`` the typed struct.
    """
    return raw_fields.getItem(field).isNotNull() & decoded.getField(field).isNull()
