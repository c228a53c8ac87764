"""Job registry. A job is a public function in ``_MODULES`` that requires ``(spark, data_dir)`` and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from playledger.plans import crawl, loans, model, recommend, social, streams, warehouse

Job = Callable[..., DataFrame]

_MODULES = (crawl, warehouse, recommend, model, social, loans, streams)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if _is_job(member)
    }
