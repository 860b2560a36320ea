"""Registry of the built-in queries from all domains, and a helper to publish their results."""

from __future__ import annotations

import inspect

from pyspark.sql import SparkSession

from martwright.estate import queries as estate
from martwright.portal import queries as portal
from martwright.skills import queries as skills
from martwright.sources.warehouse import publishing
from martwright.synthetic import queries as synthetic

QUERIES = {
    name: function
    for module in (portal, estate, skills, synthetic)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def publish_query(
    spark: SparkSession, query: str, source: str, target: str
) -> dict[str, int]:
    """Run a built-in query and publish its result as a table of the same name."""
    with publishing(spark, target) as release:
        release.replace(query, QUERIES[query](spark, source))
    return release.written
