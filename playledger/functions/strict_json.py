"""Strict parsing of strings that must contain exactly one standard JSON object.

``from_json`` alone is not sufficient: it ignores trailing content after the first value, and it does not
distinguish field type mismatches from syntax errors.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    transform,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from playledger.functions.columns import let
from playledger.functions.figures import to_integer

STRING_MARKER = "s"

_UNLIMITED_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
    **_UNLIMITED_OPTIONS,
}
_SENTINEL_FIELD = "__fence"
_REST_OF_STRING = r'((?:[^"\\]++|\\.)*+"?)'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"


def to_untyped_schema(datatype: DataType) -> DataType:
    """Replace the leaf types of ``datatype`` with variants, which accept any JSON value. Nesting is preserved."""
    if isinstance(datatype, StructType):
        return StructType(
            [
                StructField(field.name, to_untyped_schema(field.dataType))
                for field in datatype
            ]
        )
    if isinstance(datatype, ArrayType):
        return ArrayType(to_untyped_schema(datatype.elementType))
    return VariantType()


def mark_strings(text: Column) -> Column:
    """Prefix every JSON key and string value with ``STRING_MARKER``.

    Parsing values as strings never fails on a type mismatch or duplicate key, but it drops the quotes. With the
    marker, the first character of a parsed value still identifies its JSON type.
    """
    return regexp_replace(text, f'"{_REST_OF_STRING}', f'"{STRING_MARKER}$1')


def parse_top_level(marked: Column, schema: DataType | str) -> Column:
    """Parse the top-level members of a marked JSON object or array as strings, using ``schema``."""
    return from_json(marked, schema, _STRICT_OPTIONS)


def _parse_as_type(marked: Column, datatype: DataType) -> Column:
    """Recursively parse a marked value as ``datatype``, returning null for any part with a type mismatch."""
    if isinstance(datatype, StructType):
        marked_schema = StructType(
            [StructField(STRING_MARKER + name, StringType()) for name in datatype.names]
        )

        def parse_fields(members: Column) -> Column:
            typed_fields = {
                field.name: _parse_as_type(
                    members[STRING_MARKER + field.name], field.dataType
                )
                for field in datatype
            }
            return struct(*[value.alias(name) for name, value in typed_fields.items()])

        return when(
            marked.startswith("{"),
            let(parse_top_level(marked, marked_schema), parse_fields),
        )
    if isinstance(datatype, ArrayType):
        elements = transform(
            parse_top_level(marked, "array<string>"),
            lambda x: _parse_as_type(x, datatype.elementType),
        )
        return when(marked.startswith("["), elements)

    is_string = marked.startswith(STRING_MARKER)
    content = substr(marked, lit(2))
    if isinstance(datatype, StringType):
        return when(is_string, content).otherwise(
            regexp_replace(marked, f'"{STRING_MARKER}{_REST_OF_STRING}', '"$1')
        )
    if isinstance(datatype, VariantType):
        return when(is_string, content.cast(datatype)).when(
            ~marked.rlike(r"^[\[{]"), try_parse_json(marked)
        )
    return when(
        marked.isin("true", "false") == isinstance(datatype, BooleanType),
        marked.try_cast(datatype),
    )


def _parse_with_sentinels(text: Column, schema: StructType) -> Column:
    """Parse ``text`` between two sentinels in a three-element array to verify that it is exactly one JSON value.

    The sentinels contain the input's hash, so the input cannot close the array early and spoof them.
    """
    text_hash = xxhash64(text)
    sentinel = concat(
        lit(f'{{"{_SENTINEL_FIELD}":'), text_hash.cast("string"), lit("}")
    )
    wrapped_json = concat(
        lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    items_type = ArrayType(
        StructType([*schema, StructField(_SENTINEL_FIELD, LongType())])
    )
    first_pass = from_json(
        wrapped_json,
        StructType().add("items", items_type).add("unread", StringType()),
        _STRICT_OPTIONS,
    )

    def cast_items(reparsed: Column) -> Column:
        items = transform(
            reparsed[f"{STRING_MARKER}items"],
            lambda item: _parse_as_type(item, items_type.elementType),
        )
        return when(reparsed["unread"].isNull(), items)

    def extract_items(parsed: Column) -> Column:
        # Reparse only corrupt records, reading values as strings so that only syntax errors can fail.
        reparsed = parse_top_level(
            mark_strings(parsed["unread"]),
            f"{STRING_MARKER}items array<string>, unread string",
        )
        return when(parsed["unread"].isNull(), parsed["items"]).otherwise(
            let(reparsed, cast_items)
        )

    def extract_payload(items: Column) -> Column:
        is_valid = (
            (size(items) == 3)
            & (get(items, 0)[_SENTINEL_FIELD] == text_hash)
            & (get(items, 2)[_SENTINEL_FIELD] == text_hash)
        )
        return when(is_valid, get(items, 1))

    return let(let(first_pass, extract_items), extract_payload)


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` using ``schema``. Return null unless it is exactly one well-formed JSON object.

    String fields accept any value as its string representation. Other fields are null on a type mismatch.
    """
    return let(
        let(text, lambda bound: _parse_with_sentinels(bound, schema)),
        lambda parsed: parsed.dropFields(_SENTINEL_FIELD),
    )


def is_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one well-formed JSON object. The result is never null."""
    return _parse_with_sentinels(text, StructType()).isNotNull()


def cast_to_schema(value: Column, datatype: DataType) -> Column:
    """Cast a value parsed with ``to_untyped_schema(datatype)`` to ``datatype``.

    Quoted integers are accepted; other type mismatches become null.
    """
    if isinstance(datatype, StructType):
        fields = [
            cast_to_schema(value[field.name], field.dataType).alias(field.name)
            for field in datatype
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(datatype, ArrayType):
        return transform(
            value, lambda element: cast_to_schema(element, datatype.elementType)
        )
    if isinstance(datatype, IntegralType):
        return to_integer(value.try_cast("string"), datatype.simpleString())
    return when(
        schema_of_variant(value) == datatype.simpleString().upper(),
        value.try_cast(datatype),
    )


def quote_numbers(text: Column, keys: Iterable[str]) -> Column:
    """Quote the numeric values of ``keys`` to preserve their formatting, so ``12.50`` is not read as ``12.5``."""
    quoted = regexp_replace(
        text, rf'("(?:{"|".join(keys)})"\s*:\s*)({_NUMBER})', '$1"$2"'
    )
    return when(text.rlike(r":\s*+[-0-9]"), quoted).otherwise(text)
