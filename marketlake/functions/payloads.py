"""Reading fields out of raw JSON payloads.

Payloads are kept as JSON text in the raw tables. Only the fields that are
asked for are read, so nothing odd elsewhere in a payload, such as a key that
occurs twice, hides them. A field read as text follows one rule everywhere: a
JSON string gives its text unchanged, a number or boolean its JSON text, and a
missing key, null, object or array gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Options that keep Spark's reader from taking text that is not JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json(text) -> Column:
    """True when the text is exactly one valid JSON value; false for NULL.

    Spark's readers stop after the first value, so the text is read as the
    first element of an array whose second one must still be found.
    """
    found = F.from_json(F.concat(F.lit("["), _col(text), F.lit(',"~end~"]')), "array<string>", STRICT)
    # Naming the parsed array once keeps Spark from parsing twice.
    return F.coalesce(F.slice(found, 2, 2) == F.array(F.lit("~end~")), F.lit(False))


def read_object(text, fields: str) -> Column:
    """The given fields (a schema) of JSON object text, tested and read in one pass.

    NULL unless the text is exactly one valid JSON object.
    """
    schema = f"array<struct<{fields}, `~end~`: string>>"
    found = F.from_json(F.concat(F.lit("["), _col(text), F.lit(',{"~end~":1}]')), schema, STRICT)
    whole = F.filter(F.array(found), lambda f: (F.size(f) == 2) & F.get(f, F.lit(1))["~end~"].isNotNull())
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def require_json(text) -> Column:
    """The text itself; fails the job when it is neither NULL nor one valid JSON value."""
    text = _col(text)
    message = F.concat(F.lit("not one valid JSON value: "), F.substring(text, 1, 200))
    return F.when(text.isNull() | is_json(text), text).otherwise(F.raise_error(message))


def _fields(keys, kind: str) -> str:
    return ", ".join(f"`{key}`: {kind}" for key in keys)


def _is_nested(value: Column) -> Column:
    """Whether a value read as text may have been an object or array."""
    return value.startswith("{") | value.startswith("[")


def _plain(text: Column, key: str, value: Column) -> Column:
    """``value``, which was read from ``text`` under ``key``, unless it is an object or array there."""
    # Text that only looks like one is rare, so its type is read just then.
    nested = [F.from_json(text, f"struct<{_fields([key], kind)}>")[key].isNotNull() for kind in ("map<string, string>", "array<string>")]
    return F.when(_is_nested(value), F.when(~(nested[0] | nested[1]), value)).otherwise(value)


def read_fields(text, *keys: str) -> Column:
    """The texts of top-level fields of a JSON object (see the module rule), as a struct.

    All are NULL unless the text is exactly one valid JSON object.
    """
    text = _col(text)
    found = F.array(read_object(text, _fields(keys, "string")))
    return F.get(F.transform(found, lambda o: F.struct(*[_plain(text, key, o[key]).alias(key) for key in keys])), F.lit(0))


def object_entries(text, key: str) -> Column:
    """The entries of the object under a top-level key, as a map to their texts (objects as compact JSON).

    NULL if the text is not valid JSON or the field is missing or no object.
    """
    return read_object(text, _fields([key], "map<string, string>"))[key]


def object_structs(text, key: str, fields: list[str], strict: bool = False) -> Column:
    """The entries of the object under a top-level key, as a map to structs of their ``fields`` (see the module rule).

    An entry that is no object has no fields. NULL as in ``object_entries``,
    but with ``strict``, text that is not valid JSON fails the job.
    """
    struct = f"struct<{_fields(fields, 'string')}>"
    typed = F.array(read_object(text, f"`{key}`: map<string, {struct}>")[key])

    def regular(entries: Column) -> Column:
        joined = F.transform(F.map_values(entries), lambda e: F.concat_ws("", *[e[field] for field in fields]))
        return entries.isNotNull() & ~F.exists(joined, lambda e: e.contains("{") | e.contains("["))

    def one_by_one(_, entry: Column) -> Column:
        return F.struct(*[_plain(entry, field, F.from_json(entry, struct)[field]).alias(field) for field in fields])

    # One entry that is no object, or a field that is one, would spoil the typed reading of all.
    return F.coalesce(F.get(F.filter(typed, regular), F.lit(0)), F.transform_values(object_entries(require_json(text) if strict else text, key), one_by_one))


def object_keys(text) -> Column:
    """Top-level keys of JSON object text; NULL for other or invalid text."""
    return F.json_object_keys(_col(text))


def has_key(text, key: str) -> Column:
    """True when JSON object text has the top-level key, whatever its value."""
    return F.coalesce(F.array_contains(object_keys(text), F.lit(key)), F.lit(False))
