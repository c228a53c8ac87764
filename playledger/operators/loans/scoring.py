"""Predicted returns, from the tree model or from a scoring service. Rows that carry an ``error`` pass through."""

import json
from collections.abc import Container, Sequence
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    floor,
    isnull,
    lit,
    when,
)

from playledger.functions.columns import with_computed_columns
from playledger.functions.figures import round_score
from playledger.functions.payloads import decode_response, encode_request
from playledger.operators.loans.cleaning import (
    RULE_SETS,
    TEXT_RULES,
    has_invalid_field,
    apply_rules,
)
from playledger.operators.loans.features import (
    COPIED_FIELDS,
    FREQUENCY_FIELDS,
    TERM_FEATURES,
    raw_field_features,
    scorer_features,
    with_frequencies,
)
from playledger.operators.loans.feed import SCORER_FIELDS
from playledger.operators.loans.trees import TreeModel
from playledger.schemas import struct_of
from playledger.sources.remote import Service, call_service

PREDICTION_SCHEMA = (
    "member_id INT, annual_inc INT, funded_amnt INT, data FLOAT, status STRING"
)
REQUEST_FIELDS = tuple(field for field in SCORER_FIELDS if field != "member_id")

# The features that can be named as the reason for a score. Of equal effects, the first is named.
REASON_FEATURES = tuple(
    "annual_inc bc_open_to_buy bc_util funded_amnt int_rate loan_amnt total_il_high_credit_limit".split()
)

_THOUSANDTH = Decimal("0.001")


def score_with_model(cleaned: DataFrame, model: TreeModel) -> DataFrame:
    """Add each application's ``score`` and ``status``."""
    scored = model.with_outputs(cleaned, score=scorer_features())
    return scored.withColumns(
        {"score": round_score(col("score")), "status": lit("success")}
    )


def score_with_service(
    cleaned: DataFrame, service: Service, fields: Sequence[str] = REQUEST_FIELDS
) -> DataFrame:
    """Put the ``fields`` into one JSON ``request``, and add what :func:`send_requests` adds."""
    return send_requests(
        cleaned.withColumn("request", when(isnull("error"), encode_request(*fields))),
        service,
    )


def send_requests(requests: DataFrame, service: Service) -> DataFrame:
    """Send each row's ``request``, unless it is null, and add the reply's ``score`` and ``status``.

    A call that fails or gets an unreadable reply gives only its own row an ``error``. Every action on the result calls
    the service anew.
    """
    answered = with_computed_columns(
        call_service(requests, service), answer=decode_response(col("reply"))
    )
    unreadable = when(
        col("answer").isNull(), concat_ws(": ", lit("unreadable reply"), "reply")
    )
    outcome = {
        "score": col("answer.data"),
        "status": col("answer.status"),
        "error": coalesce("error", concat(lit("call failed: "), "failure"), unreadable),
    }
    return answered.withColumns(outcome).drop("reply", "failure", "answer")


def in_process_service(
    model: TreeModel, terms: Container[int] | None = None
) -> Service:
    """A service that answers from ``model`` inside the calling task. Given ``terms``, it refuses all others."""
    trees = model.as_arrays([*COPIED_FIELDS, "int_rate", "funded_amnt", *TERM_FEATURES])

    def reply(output: float, term: float) -> str:
        if terms is not None and term not in terms:
            return f"no model for a term of {term:g} months"
        score = Decimal(repr(output)).quantize(_THOUSANDTH, ROUND_HALF_UP)
        return f'{{"data": "{score}", "status": "success"}}'

    def answer(requests: Sequence[str]) -> list[str]:
        loans = pd.DataFrame(
            json.loads(f"[{','.join(requests)}]"), columns=REQUEST_FIELDS
        ).astype(float)
        derived = [
            loans.int_rate / 100,
            loans.fund_rate / 100 * loans.loan_amnt,
            loans.term == 36,
            loans.term != 36,
        ]
        outputs = trees.predict(
            np.array([*(loans[field] for field in COPIED_FIELDS), *derived], np.float64)
        )
        return list(map(reply, outputs.tolist(), loans.term.tolist()))

    return lambda: answer


def to_prediction_records(scored: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns, the five that are stored of a prediction, and the ``error``."""
    record = [
        col(field.name).try_cast(field.dataType)
        for field in struct_of(PREDICTION_SCHEMA)
    ]
    return scored.withColumnRenamed("score", "data").select(*keep, *record, "error")


def explain_scores(cleaned: DataFrame, model: TreeModel) -> DataFrame:
    """Each application's ``raw_score``, and the ``feature`` whose return to its default would change it most."""
    given = scorer_features()
    without = {
        f"without_{reason}": {name: given[name] for name in given if name != reason}
        for reason in REASON_FEATURES
    }
    scored = model.with_outputs(cleaned, raw_score=given, **without)
    effects = [col("raw_score") - col(name) for name in without]
    sizes = array(*[floor(F.abs(effect) * 1e12 + 0.5) for effect in effects])
    largest = array_position(sizes, array_max(sizes)).cast("int")
    return scored.select(
        "application_id",
        "raw_score",
        element_at(lit(list(REASON_FEATURES)), largest).alias("feature"),
        element_at(array(*effects), largest).alias("effect"),
    )


def compare_rule_sets(applications: DataFrame, model: TreeModel) -> DataFrame:
    """The applications that only one rule set accepts, or that the two score differently. Needs no shuffle."""
    for name, rules in RULE_SETS.items():
        applications = apply_rules(applications, rules, f"{name}_")
    outputs = model.with_outputs(
        applications, **{name: scorer_features(f"{name}_") for name in RULE_SETS}
    )
    scores = {
        f"{name}_score": when(
            ~has_invalid_field(rules, f"{name}_"), round_score(col(name))
        )
        for name, rules in RULE_SETS.items()
    }
    by_integer = col("integer_score")
    by_text = col("text_score")
    kind = (
        when(by_text.isNull(), "integer_only")
        .when(by_integer.isNull(), "text_only")
        .otherwise("score")
    )
    differing = with_computed_columns(outputs, **scores).where(
        ~by_integer.eqNullSafe(by_text)
    )
    return differing.select("application_id", kind.alias("kind"), by_integer, by_text)


def score_with_all_features(applications: DataFrame, model: TreeModel) -> DataFrame:
    """Each accepted application's usual ``base_score``, and its ``full_score`` from all the fields that it has."""
    counted = [field for field in FREQUENCY_FIELDS if f"{field}_freq" in model.features]
    checked = apply_rules(with_frequencies(applications, counted), TEXT_RULES, "_")
    base = scorer_features("_")
    outputs = {
        "base_score": base,
        "full_score": base | raw_field_features(model.features),
    }
    scored = model.with_outputs(
        checked.where(~has_invalid_field(TEXT_RULES, "_")), **outputs
    )
    return scored.select(
        "application_id", *[round_score(col(name)).alias(name) for name in outputs]
    )
