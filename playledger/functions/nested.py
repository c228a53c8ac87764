"""Flatten nested structs and arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    flatten,
    lit,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, DataType, StructType


def flatten_scalars(value: Column, datatype: DataType, path: Column) -> Column:
    """Every scalar in ``value`` as its ``path``, such as ``friends[1].url``, and its ``value`` as text or null."""
    if isinstance(datatype, StructType):
        paths = {field.name: concat(path, lit(f".{field.name}")) for field in datatype}
        return concat(
            *[
                flatten_scalars(value[field.name], field.dataType, paths[field.name])
                for field in datatype
            ]
        )
    if isinstance(datatype, ArrayType):

        def flatten_element(element: Column, index: Column) -> Column:
            element_path = concat(path, lit("["), (index + 1).cast("string"), lit("]"))
            return flatten_scalars(element, datatype.elementType, element_path)

        return coalesce(flatten(transform(value, flatten_element)), array())
    return array(struct(path.alias("path"), value.cast("string").alias("value")))
