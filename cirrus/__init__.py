"""cirrus: Spark DataFrame operators for station readings, text corpora and web link graphs.

Subpackages:

- ``functions``: column expressions shared by the operators (trimming, number text, URL decoding).
- ``sources``: readers for raw tables and files, text report writers and the graph table store.
- ``operators``: DataFrame-to-DataFrame operators (weather, text, pages, graph, matrix, ranking).
- ``plans``: named queries over a folder of tables, and whole jobs from input paths to output paths.
- ``streaming``: Structured Streaming versions of the aggregations.
"""

from pyspark import cloudpickle as _cloudpickle

# Python workers get the operators' helper functions by value, so executors need no installed copy
# of this package.
_cloudpickle.register_pickle_by_value(__import__(__name__))

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
