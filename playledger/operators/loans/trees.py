"""Score a decision tree ensemble stored as a table of nodes.

A typical model compiles to a single Spark expression, with splits on defaulted features constant-folded. A model too
large for code generation is broadcast as arrays and scored in batches by a vectorized UDF.
"""

import math
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, lit, nanvl

from playledger.functions.columns import with_computed_columns
from playledger.operators.loans.features import (
    Features,
    sql_double,
    get_template_defaults,
)

MAX_NODES = 1_000_000
MAX_EXPRESSION_NODES = 4_000

_MAX_EXPRESSION_DEPTH = 16

# A lambda excludes its projection from whole-stage codegen, which would put all trees into one method too large for
# the JVM to compile. Generated separately, the projection is split into small methods and runs ten times faster.
_ZERO_BY_LAMBDA = "aggregate(array(_input0), 0D, (total, value) -> total)"

T = TypeVar("T")


class Node(NamedTuple):
    """A split on ``feature``, or a leaf with a ``leaf_value``."""

    is_leaf: bool
    feature: str
    threshold: float
    yes_id: int
    no_id: int
    missing_id: int
    leaf_value: float

    def child(self, value: float | None) -> int:
        """Return the ID of the child node to follow for ``value``."""
        if value is None or math.isnan(value):
            return self.missing_id
        return self.yes_id if value < self.threshold else self.no_id


class TreeArrays(NamedTuple):
    """Trees as parallel arrays indexed by node. Leaves have input index -1; children are ordered no, yes, missing."""

    roots: Sequence[int]
    inputs: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    leaf_values: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Score each sample in a matrix of shape ``(n_features, n_samples)``, treating NaN as missing."""
        return _sum_of_trees(
            self.roots,
            partial(self._leaves, features),
            np.zeros(features.shape[1]),
            np.add,
        )

    def _leaves(self, features: np.ndarray, root: int) -> np.ndarray:
        node_indices = np.full(features.shape[1], root)
        while len(active := np.flatnonzero(self.inputs[node_indices] >= 0)):
            nodes = node_indices[active]
            values = features[self.inputs[nodes], active]
            node_indices[active] = self.children[
                nodes, np.where(np.isnan(values), 2, values < self.thresholds[nodes])
            ]
        return self.leaf_values[node_indices]


def _sum_of_trees(
    roots: Sequence[int],
    score_tree: Callable[[int], T],
    zero: T,
    add: Callable[[T, T], T],
) -> T:
    """Sum tree outputs in a fixed order so all scorers round identically. Pairwise summation keeps nesting shallow."""

    def pairwise_sum(terms: Sequence[int | None]) -> T:
        if mid := len(terms) // 2:
            return add(pairwise_sum(terms[:mid]), pairwise_sum(terms[mid:]))
        return zero if terms[0] is None else score_tree(terms[0])

    return pairwise_sum([None, *roots])


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble, with template defaults for any feature the caller does not provide."""

    nodes: Mapping[int, Node]
    roots: Sequence[int]
    defaults: Mapping[str, float | None]
    max_expression_nodes: int = MAX_EXPRESSION_NODES

    @classmethod
    def from_tables(cls, template_df: DataFrame, nodes_df: DataFrame) -> "TreeModel":
        """Load a model of at most ``MAX_NODES`` nodes."""
        rows = nodes_df.select("node_id", "root_id", *Node._fields).take(MAX_NODES + 1)
        if len(rows) > MAX_NODES:
            raise ValueError(f"a model may have at most {MAX_NODES} nodes")
        roots = sorted({row.root_id for row in rows})
        return cls(
            {row.node_id: Node(*row[2:]) for row in rows},
            roots,
            get_template_defaults(template_df),
        )

    @property
    def features(self) -> set[str]:
        """The names of all features used in splits."""
        return {node.feature for node in self.nodes.values() if not node.is_leaf}

    def as_arrays(self, feature_names: Sequence[str]) -> TreeArrays:
        """Convert the trees to arrays with ``feature_names`` as ordered inputs. Other features use their defaults."""
        node_indices = {node_id: index for index, node_id in enumerate(self.nodes)}
        input_indices = {name: index for index, name in enumerate(feature_names)}
        nodes = self.nodes.values()
        resolved = {
            node_id: node_indices[self._skip_defaults(node_id, input_indices)]
            for node_id in self.nodes
        }
        return TreeArrays(
            [resolved[root] for root in self.roots],
            np.array(
                [
                    -1 if node.is_leaf else input_indices.get(node.feature, -1)
                    for node in nodes
                ]
            ),
            np.array([node.threshold for node in nodes]),
            np.array(
                [
                    [
                        resolved[node.no_id],
                        resolved[node.yes_id],
                        resolved[node.missing_id],
                    ]
                    for node in nodes
                ]
            ),
            np.array([node.leaf_value for node in nodes]),
        )

    def with_outputs(self, rows: DataFrame, **outputs: Features) -> DataFrame:
        """Add one unrounded prediction column per keyword argument, scored with that argument's features."""
        used = self.features
        values = {
            id(value): value
            for features in outputs.values()
            for name, value in features.items()
            if name in used
        }
        aliases = {key: f"_input{index}" for index, key in enumerate(values)}
        missing = lit(None).cast("double")
        inputs = {
            aliases[key]: nanvl(value, missing) for key, value in values.items()
        } or {"_input0": missing}

        use_expression = (
            self._depth() <= _MAX_EXPRESSION_DEPTH
            and len(self.nodes) <= self.max_expression_nodes
        )
        predictions = {}
        for output_col, features in outputs.items():
            columns = {
                name: aliases[id(value)]
                for name, value in features.items()
                if name in used
            }
            predictions[output_col] = (
                self._expression(columns)
                if use_expression or not columns
                else self._walk(rows.sparkSession, columns)
            )
        return with_computed_columns(
            with_computed_columns(rows, **inputs), **predictions
        ).drop(*inputs)

    def _depth(self) -> int:
        """Return the maximum number of splits on any root-to-leaf path."""
        level, depth = set(self.roots), 0
        while splits := [
            node for node in map(self.nodes.get, level) if not node.is_leaf
        ]:
            level, depth = {
                child
                for node in splits
                for child in (node.yes_id, node.no_id, node.missing_id)
            }, depth + 1
            if depth > len(self.nodes):
                raise ValueError("the model has a path that never reaches a leaf")
        return depth

    def _skip_defaults(self, node_id: int, feature_names: Container[str]) -> int:
        """Follow default values from ``node_id`` to the first leaf or split on one of ``feature_names``."""
        while (
            not (node := self.nodes[node_id]).is_leaf
            and node.feature not in feature_names
        ):
            node_id = node.child(self.defaults.get(node.feature))
        return node_id

    def _expression(self, columns: Mapping[str, str]) -> Column:
        def to_sql(node_id: int) -> str:
            node = self.nodes[self._skip_defaults(node_id, columns)]
            if node.is_leaf:
                return sql_double(node.leaf_value)
            column = columns[node.feature]
            threshold = sql_double(node.threshold)
            if node.missing_id == node.yes_id:
                return f"if({column} >= {threshold}, {to_sql(node.no_id)}, {to_sql(node.yes_id)})"
            sql = f"if({column} < {threshold}, {to_sql(node.yes_id)}, {to_sql(node.no_id)})"
            return (
                sql
                if node.missing_id == node.no_id
                else f"if({column} IS NULL, {to_sql(node.missing_id)}, {sql})"
            )

        return expr(
            _sum_of_trees(self.roots, to_sql, _ZERO_BY_LAMBDA, "({} + {})".format)
        )

    def _walk(self, spark: SparkSession, columns: Mapping[str, str]) -> Column:
        broadcast_trees = spark.sparkContext.broadcast(
            tuple(self.as_arrays(list(columns)))
        )

        @arrow_udf("double")
        def walk_trees(*features: pa.Array) -> pa.Array:
            matrix = np.stack(
                [feature.to_numpy(zero_copy_only=False) for feature in features]
            )
            return pa.array(TreeArrays(*broadcast_trees.value).predict(matrix))

        return walk_trees(*columns.values())
