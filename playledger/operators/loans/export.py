"""Export the trained return model as a feature template and a node table for the tree scorer."""

import logging
import math

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    map_from_arrays,
    sort_array,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from playledger.operators.loans import training
from playledger.operators.loans.features import scorer_features
from playledger.operators.loans.training import (
    TARGET_ENCODING_SCHEMA,
    FEATURE_FIELDS,
    ReturnModel,
)
from playledger.operators.loans.trees import Node, TreeModel
from playledger.operators.skew import join_dimension, materialize_with_size
from playledger.schemas import INPUT_SCHEMAS, struct_of
from playledger.sources import files
from playledger.sources.inputs import read_inputs

log = logging.getLogger(__name__)

TOLERANCE = 1e-6


def _build_feature_template(model: ReturnModel) -> list[dict]:
    """Build the template rows: model inputs with their fill values as defaults, then the remaining scorer features."""
    defaults = {
        feature: model.fills[field] for feature, field in FEATURE_FIELDS.items()
    }
    features = dict.fromkeys([*defaults, *scorer_features()])
    return [
        {"slot": slot, "feature": name, "default_value": defaults.get(name)}
        for slot, name in enumerate(features)
    ]


def _convert_tree_nodes(model: ReturnModel, mllib_nodes: list[Row]) -> list[dict]:
    gbt_model = model.pipeline.stages[-1]
    features = list(FEATURE_FIELDS)
    weights = gbt_model.treeWeights
    ids_per_tree = 2 ** (gbt_model.getMaxDepth() + 1)

    def convert_node(row: Row, root: int) -> Node:
        if row.leftChild < 0:
            return Node(
                True, "", 0.0, *[root + row.id] * 3, weights[row.tree] * row.prediction
            )
        feature, (threshold,) = (
            features[row.split.featureIndex],
            row.split.leftCategoriesOrThreshold,
        )
        yes_id = root + row.leftChild
        no_id = root + row.rightChild
        missing_id = (
            yes_id if model.fills[FEATURE_FIELDS[feature]] <= threshold else no_id
        )
        # MLlib splits on value <= threshold and the scorer on value < threshold, so use the next larger float.
        return Node(
            False,
            feature,
            math.nextafter(threshold, math.inf),
            yes_id,
            no_id,
            missing_id,
            0.0,
        )

    nodes = [(row, row.tree * ids_per_tree) for row in mllib_nodes]
    return [
        {"node_id": root + row.id, "root_id": root, **convert_node(row, root)._asdict()}
        for row, root in nodes
    ]


def _codes(spark: SparkSession, export: str) -> DataFrame:
    return spark.read.schema(TARGET_ENCODING_SCHEMA).parquet(
        f"{export}/category_codes.parquet"
    )


def score_with_export(applications: DataFrame, export: str) -> DataFrame:
    """Score each application's raw field values with an exported model, adding the unrounded ``output``."""
    spark = applications.sparkSession
    model = TreeModel.from_tables(
        *read_inputs(spark, export, "feature_template", "model_nodes")
    )
    encoded = training.with_model_inputs(
        applications, *materialize_with_size(_codes(spark, export))
    )
    features = {
        feature: col(f"{field}_input") for feature, field in FEATURE_FIELDS.items()
    }
    return model.with_outputs(encoded, output=features).select(
        *applications.columns, "output"
    )


def export_return_model(model_folder: str, folder: str, applications: DataFrame) -> str:
    """Export the latest saved model as a new version in ``folder``, and return that version's path.

    The export contains ``feature_template``, ``model_nodes`` and ``category_codes``. It supersedes the previous one
    only after the tree scorer has reloaded it and matched the saved model's predictions on all ``applications``.
    """
    spark = applications.sparkSession
    model = training.load_return_model(spark, model_folder)
    export = files.next_folder(spark, folder)
    nodes = _convert_tree_nodes(
        model, training.load_tree_nodes(spark, model_folder).collect()
    )
    for name, rows in {
        "feature_template": _build_feature_template(model),
        "model_nodes": nodes,
    }.items():
        table = pa.Table.from_pylist(
            rows, to_arrow_schema(struct_of(INPUT_SCHEMAS[name]))
        )
        spark.createDataFrame(table).coalesce(1).write.parquet(
            f"{export}/{name}.parquet"
        )
    model.codes.write.parquet(f"{export}/category_codes.parquet")

    scored = score_with_export(
        training.predict_returns(applications.select(*training.MODEL_FIELDS), model),
        export,
    )
    count, max_diff = scored.agg(
        F.count("*"), zeroifnull(F.max(F.abs(col("output") - col("predicted_roi"))))
    ).first()
    if not max_diff <= TOLERANCE:
        raise RuntimeError(
            f"the export in {export} differs from the saved model by up to {max_diff}"
        )
    log.info(
        "the export in %s matches the saved model on %d applications to within %g",
        export,
        count,
        max_diff,
    )
    files.mark_complete(spark, export)
    return export


def describe_export(spark: SparkSession, export: str) -> DataFrame:
    """List each node with its feature's ``slot`` and ``field`` and, for categorical splits, the values per branch."""
    template, nodes = read_inputs(spark, export, "feature_template", "model_nodes")
    feature_to_field = map_from_arrays(
        lit(list(FEATURE_FIELDS)), lit(list(FEATURE_FIELDS.values()))
    )
    slots = template.select(
        "feature", "slot", try_element_at(feature_to_field, "feature").alias("field")
    )
    enriched = nodes.join(slots, "feature", "left")

    below_threshold = col("code") < col("threshold")
    splits = enriched.select("node_id", "field", "threshold")
    branches = {"yes_values": below_threshold, "no_values": ~below_threshold}
    aggs = [
        sort_array(collect_list(when(cond, col("value")))).alias(name)
        for name, cond in branches.items()
    ]
    categories = (
        join_dimension(_codes(spark, export), splits, "field")
        .groupBy("node_id")
        .agg(*aggs)
    )
    return enriched.join(categories, "node_id", "left").select(
        *nodes.columns, "slot", "field", *branches
    )
