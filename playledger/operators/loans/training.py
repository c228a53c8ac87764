"""Train a gradient-boosted return model and save it with its target encodings for batch and streaming inference."""

import json
import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, sinh, sqrt, when, zeroifnull

from playledger.functions import figures
from playledger.functions.figures import is_finite
from playledger.operators.loans.features import TERM_FEATURES, sql_double
from playledger.operators.skew import broadcast_or_salted_join, materialize_with_size
from playledger.sources import files
from playledger.workspace import materialize

log = logging.getLogger(__name__)

NUMBERS = tuple(
    """int_rate term annual_inc dti bc_util loan_amnt bc_open_to_buy total_il_high_credit_limit revol_util open_acc
    delinq_2yrs""".split()
)
CATEGORICAL_FIELDS = ("purpose", "home_ownership", "grade")
MODEL_FIELDS = NUMBERS + CATEGORICAL_FIELDS

# Maps each model feature, in input order, to its source field. Names and units match the tree scorer.
_FEATURE_NAME_OVERRIDES = {"term": TERM_FEATURES[0]} | {
    field: f"mean_roi_by_{field}" for field in CATEGORICAL_FIELDS
}
FEATURE_FIELDS = {
    _FEATURE_NAME_OVERRIDES.get(field, field): field for field in MODEL_FIELDS
}

GBT_PARAMS = {
    "maxIter": 10,
    "maxDepth": 3,
    "stepSize": 0.35,
    "minInstancesPerNode": 20,
    "seed": 42,
}
TARGET_ENCODING_SCHEMA = "field STRING, value STRING, code DOUBLE"

# Target encoding smooths each category's mean return towards the global mean, weighted as this many extra loans.
_SMOOTHING_WEIGHT = 20
# Round the means so that task completion order cannot change a tree split.
_DECIMALS = 9


@dataclass(frozen=True)
class ReturnModel:
    """A fitted ``pipeline`` with the target encodings (``codes``) applied before it and their ``size`` in bytes.

    ``fills`` maps each field to the value that the pipeline imputes for missing inputs.
    """

    codes: DataFrame
    size: int
    fills: dict[str, float]
    pipeline: PipelineModel


def _parse_numeric_field(field: str) -> Column:
    if field == "term":
        return figures.term_indicators(figures.parse_term(col(field)))[0]
    number = figures.parse_percent(col(field))
    return when(
        is_finite(number),
        figures.percent_to_fraction(number) if field == "int_rate" else number,
    )


def _with_numeric_inputs(applications: DataFrame) -> DataFrame:
    return applications.withColumns(
        {f"{field}_input": _parse_numeric_field(field) for field in NUMBERS}
    )


def _fit_target_encoding(df: DataFrame, global_mean: float) -> DataFrame:
    smoothed_mean = (F.sum("roi") + _SMOOTHING_WEIGHT * global_mean) / (
        F.count("*") + _SMOOTHING_WEIGHT
    )
    categories = df.unpivot("roi", CATEGORICAL_FIELDS, "field", "value").dropna()
    return categories.groupBy("field", "value").agg(
        F.round(smoothed_mean, _DECIMALS).alias("code")
    )


def _apply_target_encoding(
    df: DataFrame, encodings: DataFrame, size_bytes: int
) -> DataFrame:
    for field in CATEGORICAL_FIELDS:
        field_encodings = (
            encodings.filter(col("field") == field)
            .drop("field")
            .toDF(field, f"{field}_input")
        )
        df = broadcast_or_salted_join(df, field_encodings, size_bytes, field, "left")
    return df


def with_model_inputs(
    applications: DataFrame, encodings: DataFrame, size_bytes: int
) -> DataFrame:
    """Add each model input as ``FIELD_input``. Unparseable numbers and null or unseen categories become null."""
    return _apply_target_encoding(
        _with_numeric_inputs(applications), encodings, size_bytes
    )


def _log_scale_mean(col_name: str) -> Column:
    """Compute an outlier-resistant mean on the asinh scale. The decimal cast makes it independent of row order."""
    return zeroifnull(sinh(avg(asinh(col_name).cast("decimal(12, 8)"))))


def _build_imputer(fill_values: dict[str, float]) -> SQLTransformer:
    exprs = [
        f"coalesce({field}_input, {sql_double(value)}) AS {field}_filled"
        for field, value in fill_values.items()
    ]
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def train_return_model(applications: DataFrame) -> ReturnModel:
    """Train on all applications with a finite ``roi``. Encodings and fill values are also fitted on only these rows."""
    settled = _with_numeric_inputs(applications.filter(is_finite(col("roi"))))
    train_df = materialize(
        settled.select(
            "roi", *CATEGORICAL_FIELDS, *[f"{field}_input" for field in NUMBERS]
        )
    )
    input_means = [_log_scale_mean(f"{field}_input") for field in NUMBERS]
    count, mean_roi, *input_means = train_df.agg(
        F.count("*"), F.round(avg("roi"), _DECIMALS), *input_means
    ).first()
    if not count:
        raise ValueError("there is no settled loan to train on")
    log.info("training on %d settled loans", count)
    encodings, size_bytes = materialize_with_size(
        _fit_target_encoding(train_df, mean_roi)
    )
    fill_values = dict(zip(NUMBERS, input_means)) | dict.fromkeys(
        CATEGORICAL_FIELDS, mean_roi
    )
    stages = [
        _build_imputer(fill_values),
        VectorAssembler(
            inputCols=[f"{field}_filled" for field in MODEL_FIELDS],
            outputCol="features",
        ),
        GBTRegressor(labelCol="roi", predictionCol="predicted_roi", **GBT_PARAMS),
    ]
    return ReturnModel(
        encodings,
        size_bytes,
        fill_values,
        Pipeline(stages=stages).fit(
            _apply_target_encoding(train_df, encodings, size_bytes)
        ),
    )


def save_return_model(spark: SparkSession, model: ReturnModel, folder: str) -> None:
    """Save the model as a new version in ``folder``."""
    version_path = files.next_folder(spark, folder)
    model.codes.write.parquet(f"{version_path}/codes")
    files.write_text(spark, f"{version_path}/fills.json", json.dumps(model.fills))
    model.pipeline.save(f"{version_path}/pipeline")
    files.mark_complete(spark, version_path)


def load_return_model(spark: SparkSession, folder: str) -> ReturnModel:
    """Load the latest model version from ``folder``."""
    version_path = files.require_latest_version(spark, folder)
    encodings = spark.read.schema(TARGET_ENCODING_SCHEMA).parquet(
        f"{version_path}/codes"
    )
    fill_values = json.loads(files.read_text(spark, f"{version_path}/fills.json"))
    return ReturnModel(
        *materialize_with_size(encodings),
        fill_values,
        PipelineModel.load(f"{version_path}/pipeline"),
    )


def load_tree_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Load the nodes of the latest model in ``folder`` in MLlib's storage format, with the tree ID as ``tree``."""
    nodes = spark.read.parquet(
        f"{files.require_latest_version(spark, folder)}/pipeline/stages/*_GBTRegressor_*/data"
    )
    return nodes.select(col("treeID").alias("tree"), "nodeData.*")


def predict_returns(applications: DataFrame, model: ReturnModel) -> DataFrame:
    """Add ``predicted_roi``. Rows with unparseable values or unseen categories are never dropped."""
    encoded = with_model_inputs(applications, model.codes, model.size)
    return model.pipeline.transform(encoded).select(
        *applications.columns, "predicted_roi"
    )


def prediction_rmse() -> Column:
    """The root mean squared error of ``predicted_roi`` over the rows with a finite ``roi``."""
    return sqrt(
        avg(when(is_finite(col("roi")), (col("roi") - col("predicted_roi")) ** 2))
    )
