"""Registry of queries by name. Each query takes a session and a directory of source exports."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import queries as analytics
from ordermill.graph import queries as graph
from ordermill.incremental import queries as incremental
from ordermill.ml import queries as ml
from ordermill.plans import queries as plans
from ordermill.plans import steps
from ordermill.quality import queries as quality
from ordermill.sketches import queries as sketches

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (plans, steps, quality, incremental, analytics, sketches, graph, ml)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
