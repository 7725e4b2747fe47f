"""Whole link-graph jobs: compressed page dumps in, stored graph tables and ranked lists out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.operators import graph as G
from cirrus.operators import matrix as M
from cirrus.operators import pages as P
from cirrus.operators import ranking as R
from cirrus.sources import files, graph_store, reports, storage


def _refuse_existing(spark: SparkSession, path: str, overwrite: bool) -> None:
    if not overwrite and storage.exists(spark, path):
        raise FileExistsError(f"output folder {path} exists; pass overwrite=True to replace it")


def link_graph_job(
    spark: SparkSession,
    dump_paths: str | Sequence[str],
    output_path: str,
    overwrite: bool = False,
    glob: str = "*.bz2",
) -> DataFrame:
    """Parse compressed dump files once and store ``pages``, ``vertices``, ``edges`` and ``adjacency``.

    The accepted pages with their harvested links are written first; everything else is derived from
    that stored table, so the XML parser runs once per line. Returns the stored adjacency.
    """
    root = output_path.rstrip("/")
    _refuse_existing(spark, root, overwrite)
    dump = files.read_page_dump_files(spark, dump_paths, glob)
    P.accepted_pages(P.classify_records(dump)).write.mode("overwrite").parquet(f"{root}/pages")
    accepted = spark.read.parquet(f"{root}/pages")
    P.resolve_links(accepted).select("src", "dst").write.mode("overwrite").parquet(f"{root}/edges")
    edges = spark.read.parquet(f"{root}/edges")
    G.vertex_set(accepted, edges).write.mode("overwrite").parquet(f"{root}/vertices")
    vertices = spark.read.parquet(f"{root}/vertices")
    G.adjacency_lists(vertices, edges).write.mode("overwrite").parquet(f"{root}/adjacency")
    return spark.read.parquet(f"{root}/adjacency")


def write_ranking(top: DataFrame, output_path: str, layout: str = "tuple", overwrite: bool = False) -> None:
    """Write a ranked list as one ordered text file (layouts in :data:`cirrus.operators.ranking.RANKING_LAYOUTS`)."""
    lines = R.ranking_lines(top, layout)
    reports.write_lines(lines, output_path, overwrite=overwrite, sort_col="position", single_file=True)


def top_pages_job(
    spark: SparkSession,
    dump_paths: str | Sequence[str],
    output_path: str,
    overwrite: bool = False,
    k: int = R.TOP_K,
    graph_path: str | None = None,
) -> DataFrame:
    """Page dump to the k highest-ranked pages after ten rounds, written as ``(rank,page)`` lines.

    The graph is built once and stored (`graph_path`, default a fresh folder under the checkpoint
    folder); the rounds read it from there. One ordered text file holds the k lines.
    """
    _refuse_existing(spark, output_path, overwrite)
    graph_root = graph_path or storage.shared_work_dir(spark, "link-graph")
    link_graph_job(spark, dump_paths, graph_root, overwrite=overwrite or graph_path is None)
    vertices = spark.read.parquet(f"{graph_root}/vertices")
    edges = spark.read.parquet(f"{graph_root}/edges")
    top = R.top_k(G.pagerank(vertices, edges), k).checkpoint(eager=True)
    write_ranking(top, output_path, "tuple", overwrite)
    return top


def _matrix_top_pages(
    spark: SparkSession,
    dump_paths: str | Sequence[str],
    output_path: str,
    layout: str,
    overwrite: bool,
    k: int,
    tables_path: str | None,
) -> DataFrame:
    _refuse_existing(spark, output_path, overwrite)
    root = (tables_path or storage.shared_work_dir(spark, f"matrix-{layout}")).rstrip("/")
    own = overwrite or tables_path is None
    mode = "overwrite" if own else "errorifexists"
    link_graph_job(spark, dump_paths, f"{root}/graph", overwrite=own)
    vertices = spark.read.parquet(f"{root}/graph/vertices")
    edges = spark.read.parquet(f"{root}/graph/edges")
    M.dense_ids(vertices).write.mode(mode).parquet(f"{root}/ids")
    ids = spark.read.parquet(f"{root}/ids")
    M.transition_matrix(M.encode_edges(edges, ids)).write.mode(mode).parquet(f"{root}/matrix")
    matrix = spark.read.parquet(f"{root}/matrix")
    M.dangling_ids(ids, matrix).write.mode(mode).parquet(f"{root}/dangling")
    ranks = M.pagerank_by_matrix(ids, matrix, layout=layout)
    top = R.top_k(M.decode_ids(ranks, ids), k).checkpoint(eager=True)
    write_ranking(top, output_path, "space", overwrite)
    return top


def top_pages_by_row_job(
    spark: SparkSession,
    dump_paths: str | Sequence[str],
    output_path: str,
    overwrite: bool = False,
    k: int = R.TOP_K,
    tables_path: str | None = None,
) -> DataFrame:
    """Page dump to the top k through dense ids and row-wise products; ``rank page`` lines.

    Stores ``ids``, ``matrix`` and ``dangling`` under `tables_path`.
    """
    return _matrix_top_pages(spark, dump_paths, output_path, "row", overwrite, k, tables_path)


def top_pages_by_column_job(
    spark: SparkSession,
    dump_paths: str | Sequence[str],
    output_path: str,
    overwrite: bool = False,
    k: int = R.TOP_K,
    tables_path: str | None = None,
) -> DataFrame:
    """Page dump to the top k through dense ids and column-wise products; ``rank page`` lines."""
    return _matrix_top_pages(spark, dump_paths, output_path, "column", overwrite, k, tables_path)


def graph_tables(vertices: DataFrame, edges: DataFrame) -> dict[str, DataFrame]:
    """The seven derived tables of a graph, materialized in dependency order."""
    ids = M.dense_ids(vertices).checkpoint(eager=True)
    matrix = M.transition_matrix(M.encode_edges(edges, ids)).checkpoint(eager=True)
    return {
        "vertices": vertices,
        "edges": edges.select("src", "dst"),
        "adjacency": G.adjacency_lists(vertices, edges),
        "ids": ids,
        "matrix": matrix,
        "dangling": G.dangling_pages(vertices, edges),
        "ranks": G.pagerank(vertices, edges),
    }


def save_graph_tables_job(
    spark: SparkSession, vertices: DataFrame, edges: DataFrame, path: str, overwrite: bool = False
) -> DataFrame:
    """Store the seven graph tables under their names, load them back and count each one."""
    graph_store.save(spark, graph_tables(vertices, edges), path, overwrite=overwrite)
    return graph_store.row_counts(graph_store.load(spark, path))


def _finished_rounds(spark: SparkSession, rounds_root: str) -> list[int]:
    done = []
    for name in storage.list_names(spark, rounds_root):
        if name.startswith("round=") and storage.exists(spark, f"{rounds_root}/{name}/_SUCCESS"):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def _graph_identity(vertices: DataFrame, edges: DataFrame, alpha: float) -> str:
    """Text that differs between graphs, and between values of alpha."""
    parts = []
    for table in (vertices.select("page"), edges.select("src", "dst")):
        parts += table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()
    return ":".join(map(str, [*parts, alpha]))


def pagerank_restartable_job(
    spark: SparkSession,
    graph_path: str,
    output_path: str,
    rounds: int = G.ROUNDS,
    alpha: float = G.ALPHA,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Ten-round PageRank over a stored graph that resumes from its last finished round.

    Each finished round k is stored as ``<output>/rounds/round=<k>``; Spark's ``_SUCCESS`` file marks it
    complete, so a round cut short is computed again and no round is applied twice. The final ranks
    go to ``<output>/ranks``. `stop_after` ends this run after that many new rounds (a planned stop);
    the function then returns None. Rounds belong to one graph and one alpha: with others, the job
    refuses an output that already holds rounds.
    """
    root = output_path.rstrip("/")
    rounds_root = f"{root}/rounds"
    vertices = spark.read.parquet(f"{graph_path.rstrip('/')}/vertices")
    edges = spark.read.parquet(f"{graph_path.rstrip('/')}/edges").select("src", "dst")
    identity, marker = _graph_identity(vertices, edges, alpha), f"{root}/_graph"
    if not storage.exists(spark, marker):
        if storage.exists(spark, rounds_root):
            raise ValueError(f"{rounds_root} holds rounds of an unknown graph")
        storage.write_marker(spark, marker, identity)
    elif storage.read_marker(spark, marker) != identity:
        raise ValueError(f"{rounds_root} holds rounds of another graph or alpha")
    graph = G.RankGraph(vertices, edges)
    finished = [k for k in _finished_rounds(spark, rounds_root) if k <= rounds]
    last = finished[-1] if finished else 0
    if last:
        ranks = spark.read.parquet(f"{rounds_root}/round={last}")
        mass = G.held_mass(ranks)
    else:
        ranks, mass = graph.uniform(), graph.start_mass
    final = rounds if stop_after is None else min(rounds, last + stop_after)

    def store(k: int, new: DataFrame) -> DataFrame:
        new.write.mode("overwrite").parquet(f"{rounds_root}/round={k}")
        return spark.read.parquet(f"{rounds_root}/round={k}")

    ranks = G.iterate(graph, ranks, mass, final, alpha, first_round=last + 1, store=store)
    if final < rounds:
        graph.release()
        return None
    ranks.select("page", "rank").write.mode("overwrite").parquet(f"{root}/ranks")
    graph.release()
    return spark.read.parquet(f"{root}/ranks")
