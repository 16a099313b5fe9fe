"""Query registry by name. Each takes a SparkSession and a directory of Parquet source tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cartilha.analytics import queries as analytics
from cartilha.history import queries as history
from cartilha.models import queries as models
from cartilha.plans import queries as plans
from cartilha.plans import steps
from cartilha.quality import queries as quality
from cartilha.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, quality, history, analytics, models, streaming, steps)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
}
