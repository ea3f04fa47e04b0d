"""Permissive JSON parsing that still tells a JSON object from anything else.

``from_json`` in permissive mode nulls a mistyped field and keeps the rest of
the record, which is the behaviour wanted for measurements. Left to itself it
also ignores whatever follows the first object, reads single-quoted text,
drops a whole array for one element of another type, and rewrites numbers that
a text field takes (``47.2860`` as ``47.286``). The functions here parse each
text as the only element of an array, which any trailing text breaks, and mend
the other cases; the extra work is done only for the few texts that need it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollumetry.schemas import CORRUPT_FIELD, with_corrupt_field

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, "allowSingleQuotes": "false"}

# A number with a fraction or exponent where a JSON value can stand; it may still lie inside a string.
_MAYBE_DECIMAL = r"[\[:,]\s*-?\d+[.eE]"
# Everything up to the next such number outside strings, then the number.
_NEXT_DECIMAL = r'\G((?:[^"\d\-]++|"(?:[^"\\]|\\.)*+"|-?\d++(?![.eE\d]))*+)(-?\d++[.eE][\d.eE+\-]*+)'


def _alone(text: Column, element: T.DataType) -> tuple[Column, T.StructType]:
    """``text`` as the only element of an array, followed by an end mark, and the schema to read both."""
    schema = T.StructType([T.StructField("only", T.ArrayType(element)), T.StructField("end", T.IntegerType())])
    return F.concat(F.lit('{"only":['), text, F.lit('],"end":1}')), schema


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one whole JSON object; false for any other text and for null."""
    wrapped, schema = _alone(text, T.StringType())
    found = F.from_json(wrapped, schema, _PARSE_OPTIONS)
    return F.coalesce(text.rlike(r"^\s*\{") & (F.size(found["only"]) == 1) & (found["end"] == 1), F.lit(False))


def top_level_keys(text: Column) -> Column:
    """Top-level field names of a JSON object, null for any other text; the text is parsed once."""
    wrapped, schema = _alone(text, T.MapType(T.StringType(), T.StringType()))
    whole = lambda found: F.when((F.size(found["only"]) == 1) & (found["end"] == 1), F.map_keys(F.get(found["only"], F.lit(0))))
    return F.when(text.rlike(r"^\s*\{"), F.get(F.transform(F.array(F.from_json(wrapped, schema, _PARSE_OPTIONS)), whole), F.lit(0)))


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as column ``name`` through a one-row generator, so that later steps read it instead of repeating it."""
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def quoted_decimals(text: Column) -> Column:
    """JSON text with its fractional numbers as strings, so that text fields take them as written."""
    return F.when(text.rlike(_MAYBE_DECIMAL), F.regexp_replace(text, _NEXT_DECIMAL, '$1"$2"')).otherwise(text)


def _parsed_elements(texts: Column, kind: T.DataType) -> Column:
    return F.transform(texts, lambda text: F.from_json(text, kind, _PARSE_OPTIONS))


def _with_mixed_arrays(struct: Column, text: Column, schema: T.StructType) -> Column:
    """``struct`` with arrays that one odd element made null read again, element by element."""
    arrays = [f for f in schema.fields if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType)]
    for field in arrays:
        loose = T.StructType([T.StructField(field.name, T.ArrayType(T.StringType()))])
        again = _parsed_elements(F.from_json(text, loose, _PARSE_OPTIONS)[field.name], field.dataType.elementType)
        struct = struct.withField(field.name, F.coalesce(struct[field.name], again))
    return struct


def parse_json_object(df: DataFrame, text_col: str, schema: T.StructType, out_col: str) -> DataFrame:
    """Add ``out_col``: ``text_col`` parsed against ``schema``, null unless it is a JSON object.

    Text fields take numbers as written, unless ``schema`` has fractional
    fields. Partially mistyped objects keep their readable fields, and arrays
    their readable elements. The parse runs in its own projection, so the struct is
    computed once per row, and the result leaves through a one-row generator.
    Catalyst pushes filters through projections by inlining their expressions;
    without the generator a later filter on a parsed field (say, a non-null
    event time) would be evaluated by re-parsing the JSON below the projection.
    """
    text = F.col(text_col) if "double" in schema.simpleString() else quoted_decimals(F.col(text_col))
    wrapped, whole = _alone(text, schema)
    staged = df.withColumn(out_col, F.from_json(wrapped, with_corrupt_field(whole), _PARSE_OPTIONS))
    parsed = F.col(out_col)
    struct = F.get(parsed["only"], F.lit(0))
    valid = (F.size(parsed["only"]) == 1) & (parsed["end"] == 1) & struct.isNotNull()
    clean = parsed[CORRUPT_FIELD].isNull()
    checked = staged.withColumn(out_col, F.when(valid & clean, struct).when(valid, _with_mixed_arrays(struct, text, schema)))
    others = [F.col(c) for c in checked.columns if c != out_col]
    return checked.select(*others, F.inline(F.array(F.struct(F.col(out_col).alias(out_col)))))
