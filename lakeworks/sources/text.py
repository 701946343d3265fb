"""Parsing landed text that arrives one physical line per row (``path, line_no, text``).

Everything here is a native Spark expression: CSV lines go through
``from_csv``, and runs of JSON objects are cut with an anchored regular
expression and then parsed with ``from_json``.  No row leaves the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

# A JSON string: quote, then any run of non-quote/non-backslash characters or
# backslash escapes, then quote.  Loops are possessive and unrolled so the
# regex engine never backtracks or recurses per character.
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# How deep objects may be nested inside an object of a landed line.
NESTED_LEVELS = 16


def _object_pattern(levels: int) -> str:
    """A JSON object: braces around anything but braces and quotes, strings, or objects one level less deep."""
    pattern = r'\{[^{}"]*+(?:' + JSON_STRING + r'[^{}"]*+)*+\}'
    for _ in range(levels):
        pattern = r'\{[^{}"]*+(?:(?:' + JSON_STRING + "|" + pattern + r')[^{}"]*+)*+\}'
    return pattern


JSON_OBJECT = _object_pattern(NESTED_LEVELS)


def files_under(lines: DataFrame, prefix: str) -> DataFrame:
    """Rows of landed files whose path starts with ``prefix``."""
    return lines.filter(F.col("path").startswith(prefix))


def strip_line_end(text: str | Column) -> Column:
    """Drop one trailing carriage return (files written with CRLF line ends)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, "\r$", "")


def csv_fields(text: Column, names: Sequence[str]) -> Column:
    """Parse one CSV line into a struct of string fields named ``names``.

    Comma separated; double-quoted fields may hold commas; a doubled quote
    inside quotes is one quote; empty fields become NULL; blanks are kept.
    """
    schema = ", ".join(f"`{n}` string" for n in names)
    return F.from_csv(text, schema, {"escape": '"', "mode": "PERMISSIVE"})


def csv_field_count(text: Column) -> Column:
    """Number of fields on a CSV line, counting commas outside quoted fields.

    A quoted field is matched as a run of non-quotes broken only by doubled
    quotes, so even a very long field is matched without deep regex recursion.
    """
    unquoted = F.regexp_replace(text, r'"[^"]*+(?:""[^"]*+)*+"', "Q")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1).cast("int")


def json_object_runs(text: Column) -> Column:
    """The complete objects at the start of a line, each with the blanks before it, in order.

    Objects are written back to back: each match must start where the
    previous one ended (``\\G``), so a cut-off object stops the run and nothing
    inside it is mistaken for a later object, even when a string holds '}{'.
    """
    return F.regexp_extract_all(text, F.lit(r'(\G\s*+' + JSON_OBJECT + r')'), 1)


def json_objects(text: Column) -> Column:
    """Array of the complete JSON objects at the start of a line, in order."""
    return F.transform(json_object_runs(text), lambda m: F.trim(m))


def leftover_after(text: Column, runs: Column) -> Column:
    """What remains of a line after ``runs`` (from :func:`json_object_runs`), without white space around it."""
    used = F.aggregate(F.transform(runs, lambda m: F.length(m)), F.lit(0), lambda a, b: a + b)
    return F.regexp_replace(F.substring(text, used + 1, 1 << 30), r"^\s++|\s++$", "")


def json_leftover(text: Column) -> Column:
    """What remains of a line after its run of complete objects (a cut-off tail), trimmed."""
    return leftover_after(text, json_object_runs(text))


def explode_json_objects(lines: DataFrame) -> DataFrame:
    """One row per complete object: ``path, line_no, obj_no, obj``."""
    return lines.select("path", "line_no",
                        F.posexplode(json_objects(F.col("text"))).alias("obj_no", "obj"))


def json_value_map(obj: Column) -> Column:
    """Parse a flat object to ``map<string,string>``; numbers keep their text, NULL on bad JSON."""
    return F.from_json(obj, "map<string,string>", {"mode": "PERMISSIVE"})


def keys_and_values(obj: Column) -> Column:
    """Struct of a flat object's lower-cased keys ``k`` and values ``v`` (NULL arrays on bad JSON)."""
    m = json_value_map(obj)
    return F.struct(F.transform(F.map_keys(m), lambda k: F.lower(k)).alias("k"), F.map_values(m).alias("v"))


def value_ignoring_case(kv: Column, name: str) -> Column:
    """Value of the first key equal to ``name`` ignoring case, from :func:`keys_and_values`."""
    pos = F.array_position(kv["k"], F.lit(name.lower())).cast("int")
    return F.when(pos > 0, F.element_at(kv["v"], pos))


def path_steps(path: str) -> list[str | int]:
    """Keys and array positions of a JSON path such as ``$.user.phones[0]`` or ``$['user']``."""
    steps = re.findall(r"\.([^.\[\]]+)|\['([^']*)'\]|\[(\d+)\]", path)
    if not path.startswith("$") or "$" + "".join(f".{a}" if a else f"[{c}]" if c else f"['{b}']" for a, b, c in steps) != path or not steps:
        raise ValueError(f"not a JSON path: {path!r}")
    return [int(position) if position else key or quoted for key, quoted, position in steps]


def _paths_type(paths: list[list[str | int]]) -> DataType:
    """The type that holds the values at ``paths`` and nothing else."""
    if all(not steps for steps in paths):
        return StringType()
    if any(not steps for steps in paths) or len({type(steps[0]) for steps in paths}) > 1:
        raise ValueError("a JSON value cannot be read both as a whole and in parts")
    if isinstance(paths[0][0], int):
        return ArrayType(_paths_type([steps[1:] for steps in paths]))
    keys = dict.fromkeys(steps[0] for steps in paths)
    return StructType([StructField(k, _paths_type([steps[1:] for steps in paths if steps[0] == k])) for k in keys])


def values_at_paths(obj: Column, paths: Sequence[str]) -> tuple[Column, list]:
    """An object parsed once for all ``paths``, and per path a function from that column to the value's text.

    Keys match exactly.  A missing key or position and a JSON null give NULL.
    """
    steps = [path_steps(path) for path in paths]

    def reader(way: list[str | int]):
        def value(parsed: Column) -> Column:
            for step in way:
                parsed = F.get(parsed, F.lit(step)) if isinstance(step, int) else parsed.getField(step)
            return parsed
        return value

    return F.from_json(obj, _paths_type(steps), {"mode": "PERMISSIVE"}), [reader(way) for way in steps]
