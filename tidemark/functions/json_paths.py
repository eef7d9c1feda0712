"""JSON text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What the JSON standard does not allow and Spark's reader accepts by default.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: Everything up to the next number outside of strings (strings are passed as a whole), and that number.
NUMBER_TOKEN = r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'
NUMBER = r"^-?[0-9][0-9.eE+-]*$"


def _quoted(path: tuple[str, ...]) -> str:
    return "$" + "".join("['" + p.replace("'", "\\'") + "']" for p in path)


def json_path_string(json_text: Column, *path: str) -> Column:
    """Text at a nested object path: strings unquoted and unescaped, numbers and booleans exactly as
    written, objects and arrays as compact JSON; a missing path or JSON null is null.

    Keys are matched exactly. Key names are bracket-quoted so dots or spaces in them are safe.
    Spark's path reader respells numbers (10.10 as 10.1, long ones with fewer digits), so a number is
    read again from a text whose numbers are quoted.
    """
    found = F.get_json_object(json_text, _quoted(path))
    as_written = F.get_json_object(F.regexp_replace(json_text, F.lit(NUMBER_TOKEN), F.lit('$1"$2"')), _quoted(path))
    return F.when(found.rlike(NUMBER), as_written).otherwise(found)


def read_objects(json_text: Column, schema: T.StructType) -> Column:
    """The text's JSON objects of ``schema`` and an empty one; ``only_object`` takes the text's object from it.

    Spark's reader stops after the first value and ignores what follows, so the text is read as the first
    of two elements of an array: anything behind the object breaks the array or changes its length.
    """
    return F.from_json(F.when(F.is_valid_utf8(json_text), F.concat(F.lit("["), json_text, F.lit(",{}]"))), T.ArrayType(schema), STRICT)


def only_object(objects: Column) -> Column:
    """The object of a text; null unless the whole text is valid UTF-8 and one object.

    A field of another type than declared is null and leaves the rest as it is.
    """
    return F.when(F.size(objects) == 2, F.get(objects, F.lit(0)))


def is_json_number(json_text: Column, *path: str) -> Column:
    """Whether a number, not a text that looks like one, stands at a nested object path: it is gone when numbers are."""
    without_numbers = F.regexp_replace(json_text, F.lit(NUMBER_TOKEN), F.lit("$1null"))
    return F.get_json_object(json_text, _quoted(path)).isNotNull() & F.get_json_object(without_numbers, _quoted(path)).isNull()


def path_in_valid_json(json_text: Column, *path: str) -> Column:
    """``json_path_string`` for text that is one valid JSON object; null for any other.

    The path reader streams tokens and could return a value found before a truncation, so the
    whole document is validated first.
    """
    anything = T.StructType([T.StructField(path[0], T.StringType())])
    return F.when(only_object(read_objects(json_text, anything)).isNotNull(), json_path_string(json_text, *path))
