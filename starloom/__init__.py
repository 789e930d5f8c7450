"""starloom: marketplace extracts to a star schema and its reports, on Spark.

Subpackages: ``functions`` (text parsers), ``operators`` (key hygiene,
rollups, joins, estimates, graph components), ``plans`` (star builds,
reports, analyses, models), ``sources`` (extracts, warehouse, JDBC),
``streaming`` (live jobs) and ``jobs`` (runnable entry points).
"""

__version__ = "0.1.0"
