"""A folder of named graph tables, one Parquet dataset per name, so later jobs skip parsing.

Layout: ``<path>/<name>`` for each table. Writing fails when the folder exists unless overwrite is
asked; loading gives back the rows and column types that were stored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.sources import storage

GRAPH_TABLES = ("vertices", "edges", "adjacency", "ids", "matrix", "dangling", "ranks")


def save(spark: SparkSession, graph: Mapping[str, DataFrame], path: str, overwrite: bool = False) -> None:
    """Write each table of `graph` under its name."""
    root = path.rstrip("/")
    if storage.exists(spark, root) and not overwrite:
        raise FileExistsError(f"graph tables already exist at {root}; pass overwrite=True to replace them")
    for name, table in graph.items():
        table.write.mode("overwrite").parquet(f"{root}/{name}")


def load(spark: SparkSession, path: str, names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """The stored tables, by name; `names` defaults to every stored table."""
    root = path.rstrip("/")
    present = [n for n in storage.list_names(spark, root) if not n.startswith(("_", "."))]
    wanted = names if names is not None else tuple(n for n in GRAPH_TABLES if n in present) + tuple(
        n for n in present if n not in GRAPH_TABLES
    )
    return {name: spark.read.parquet(f"{root}/{name}") for name in wanted}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(name, rows) for each table."""
    counted = [t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("name"), "rows") for n, t in tables.items()]
    result = counted[0]
    for other in counted[1:]:
        result = result.unionByName(other)
    return result
