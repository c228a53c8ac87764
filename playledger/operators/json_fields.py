"""Infer field paths and types from JSON documents with an unknown schema."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    inline_outer,
    isnotnull,
    lit,
    ltrim,
    map_entries,
    nvl2,
    raise_error,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from playledger.functions.columns import with_computed_columns
from playledger.functions.strict_json import (
    STRING_MARKER,
    is_object,
    mark_strings,
    parse_top_level,
)
from playledger.workspace import materialize_with_metrics

_LEVELS_PER_PASS = 6

# Maps a value's first character to its JSON type. Any other character indicates a number.
_JSON_TYPES = {
    "{": "object",
    "[": "list",
    STRING_MARKER: "string",
    "t": "boolean",
    "f": "boolean",
}


def _value_struct(path: Column, text: Column) -> Column:
    return struct(path.alias("path"), text.alias("text"))


def _members(value: Column) -> Column:
    """Return the direct children of a JSON object or array as ``(path, text)`` structs."""
    path, text = value["path"], value["text"]
    object_members = transform(
        map_entries(parse_top_level(text, "map<string, string>")),
        lambda entry: _value_struct(
            concat_ws(".", path, substr(entry["key"], lit(2))), entry["value"]
        ),
    )
    array_elements = transform(
        parse_top_level(text, "array<string>"),
        lambda x: _value_struct(concat(path, lit("[]")), x),
    )
    depth_error = raise_error(
        "a well-formed document is nested more than 1000 deep, which Spark cannot take apart"
    )
    return coalesce(
        when(text.startswith("{"), object_members).otherwise(array_elements),
        depth_error,
    )


def _encode_field(value: Column) -> Column:
    """Encode a value's JSON type and path as a ``type:path`` string."""
    first_char = substring(value["text"], 1, 1)
    cases = [
        when(first_char == char, json_type) for char, json_type in _JSON_TYPES.items()
    ]
    return concat_ws(
        ":",
        coalesce(*cases, nvl2(first_char, lit("number"), lit("null"))),
        value["path"],
    )


def _expand_nested_values(documents: DataFrame) -> DataFrame:
    """Expand one nesting level: append the children to ``fields`` and keep only objects and arrays in ``nested``."""
    expanded = with_computed_columns(
        documents, nested=flatten(transform("nested", _members))
    )
    return expanded.withColumns(
        {
            "fields": concat("fields", transform("nested", _encode_field)),
            "nested": F.filter(
                "nested", lambda value: substring(value["text"], 1, 1).isin("{", "[")
            ),
        }
    )


def _count_fields(documents: DataFrame) -> DataFrame:
    """Count each ``field`` in fully expanded documents, and the copies of each distinct ``unfinished`` document."""

    def tag_fields(fields: Column, per_document: bool) -> Column:
        return transform(
            fields,
            lambda field: struct(field.alias("field"), lit(per_document).alias("once")),
        )

    is_finished = size("nested") == 0
    tagged_fields = concat(
        tag_fields(col("fields"), False), tag_fields(array_distinct("fields"), True)
    )
    unfinished = when(~is_finished, struct("fields", "nested")).alias("unfinished")
    return (
        documents.select(
            "source",
            "copies",
            unfinished,
            when(is_finished, tagged_fields).alias("mentions"),
        )
        .select("source", "copies", "unfinished", inline_outer("mentions"))
        .groupBy("source", "field", "unfinished")
        .agg(
            F.sum(when(~col("once").eqNullSafe(True), col("copies"))).alias(
                "occurrences"
            ),
            F.sum(when(col("once"), col("copies"))).alias("documents"),
        )
    )


def infer_fields(documents: DataFrame) -> DataFrame:
    """Count each field path and JSON type per ``source``, over rows whose ``text`` is a single JSON object.

    Each pass expands several nesting levels within the row, and only deeper documents need another pass. Documents
    are never skipped for their depth: exceeding the nesting limit of Spark's JSON writer raises an error.
    """
    root = _value_struct(
        lit(None).cast("string"), mark_strings(ltrim("text", lit(" \t\r\n")))
    )
    initial_cols = {
        "copies": lit(1),
        "fields": array().cast("array<string>"),
        "nested": array(root),
    }
    pending = (
        documents.filter(is_object(col("text")))
        .withColumns(initial_cols)
        .select("source", *initial_cols)
    )
    partial_counts, unfinished = [], True
    while unfinished:
        for _ in range(_LEVELS_PER_PASS):
            pending = _expand_nested_values(pending)
        counts, metrics = materialize_with_metrics(
            _count_fields(pending), unfinished=count("unfinished")
        )
        partial_counts.append(counts.filter(isnotnull("field")))
        pending = counts.filter(isnotnull("unfinished")).selectExpr(
            "source", "occurrences AS copies", "unfinished.*"
        )
        unfinished = metrics["unfinished"]

    json_type, path = (
        split("field", ":", 2)[index].alias(name)
        for index, name in enumerate(["kind", "path"])
    )
    totals = [F.sum(name).alias(name) for name in ("occurrences", "documents")]
    return (
        reduce(DataFrame.union, partial_counts)
        .groupBy("source", path, json_type)
        .agg(*totals)
    )
