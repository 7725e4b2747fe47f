"""Link-graph and ranking queries over the ``page_dump`` table.

Each query that needs the graph parses the dump once: the classified lines (status and harvested
links per line) and the resolved links are stored as Parquet in the shared checkpoint folder, and
everything else reads the columns it needs from there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.operators import graph as G
from cirrus.operators import matrix as M
from cirrus.operators import pages as P
from cirrus.operators import ranking as R
from cirrus.sources import storage, tables

# DuckDB: records split at the first colon.
SCAN_PAGE_DUMP_SQL = """
SELECT dump_file, line_no, substr(record, 1, strpos(record, ':') - 1) AS page,
       substr(record, strpos(record, ':') + 1) AS html
FROM page_dump WHERE strpos(record, ':') > 0
"""

# DuckDB: records with a usable page name.
FILTER_PAGE_NAMES_SQL = (
    "SELECT * FROM (" + SCAN_PAGE_DUMP_SQL + ") s WHERE page <> '' AND NOT regexp_matches(page, '[~|?]')"
)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class LinkGraph:
    """A parsed dump: every line classified, the accepted pages, the edges and the vertices."""

    classified: DataFrame
    accepted: DataFrame
    links: DataFrame
    edges: DataFrame
    vertices: DataFrame

    @classmethod
    def from_dump(cls, dump: DataFrame, strict_targets: bool = False) -> "LinkGraph":
        root = storage.shared_work_dir(dump.sparkSession, "parsed-dump")
        classified = _stored(P.classify_records(dump), f"{root}/lines")
        accepted = P.accepted_pages(classified)
        links = _stored(P.resolve_links(accepted, strict_targets=strict_targets), f"{root}/links")
        edges = links.select("src", "dst")
        vertices = G.vertex_set(accepted, edges)
        return cls(classified, accepted, links, edges, vertices)

    def vertex_count(self) -> int:
        return self.vertices.count()


def _dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.page_dump(spark, tables_dir)


def link_graph(spark: SparkSession, tables_dir: str) -> LinkGraph:
    """The link graph of the ``page_dump`` table."""
    return LinkGraph.from_dump(_dump(spark, tables_dir))


def scan_page_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dump line split into page name and XHTML at its first colon."""
    return P.scan_page_dump(_dump(spark, tables_dir))


def filter_page_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump records with a non-empty name free of '~', '|' and '?'."""
    return P.filter_page_names(P.scan_page_dump(_dump(spark, tables_dir)))


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formedness and content-div hrefs of every named page."""
    return P.extract_links(P.filter_page_names(P.scan_page_dump(_dump(spark, tables_dir))))


def drop_malformed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed pages with their hrefs."""
    return P.drop_malformed_pages(extract_links(spark, tables_dir))


def resolve_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-to-page edges from relative article links."""
    return P.resolve_links(drop_malformed_pages(spark, tables_dir))


def resolve_links_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges as :func:`resolve_links`, also rejecting targets with '|' or '?'."""
    return P.resolve_links(drop_malformed_pages(spark, tables_dir), strict_targets=True)


def page_rejects(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write every dump line that is not an accepted page, with its reason, to a quarantine table."""
    path = quarantine_path or storage.shared_work_dir(spark, "page-rejects")
    P.page_rejects(P.classify_records(_dump(spark, tables_dir))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def vertex_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted pages plus every link target."""
    return link_graph(spark, tables_dir).vertices


def vertex_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact number of vertices."""
    return G.vertex_count(link_graph(spark, tables_dir).vertices)


def adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex with its sorted out-links."""
    g = link_graph(spark, tables_dir)
    return G.adjacency_lists(g.vertices, g.edges)


def dangling_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices with no out-links."""
    g = link_graph(spark, tables_dir)
    return G.dangling_pages(g.vertices, g.edges)


def attach_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency lists with the uniform start rank 1/N."""
    g = link_graph(spark, tables_dir)
    return G.attach_ranks(G.adjacency_lists(g.vertices, g.edges), g.vertex_count())


def rank_inflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-round inflow of every page that some edge points to."""
    g = link_graph(spark, tables_dir)
    n = g.vertex_count()
    start = g.vertices.select("page", F.lit(1.0 / n).alias("rank"))
    return G.rank_inflow(start, G.weighted_edges(g.edges))


def dangling_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total start rank held by dangling pages: their number divided by N, since the start is uniform."""
    g = link_graph(spark, tables_dir)
    n = g.vertex_count()
    dangling = G.dangling_pages(g.vertices, g.edges)
    return dangling.agg((F.count(F.lit(1)) / F.lit(float(n))).alias("mass"))


def pagerank_one_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after one round from the uniform start."""
    g = link_graph(spark, tables_dir)
    return G.pagerank(g.vertices, g.edges, rounds=1)


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after exactly ten rounds."""
    g = link_graph(spark, tables_dir)
    return G.pagerank(g.vertices, g.edges)


def total_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of all ranks after ten rounds."""
    return G.total_rank(pagerank(spark, tables_dir))


def top_k(spark: SparkSession, tables_dir: str, k: int = R.TOP_K) -> DataFrame:
    """The k highest-ranked pages after ten rounds."""
    return R.top_k(pagerank(spark, tables_dir), k)


def pagerank_until_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks at the fixed point, with the number of rounds run."""
    g = link_graph(spark, tables_dir)
    return G.pagerank_until_converged(g.vertices, g.edges)


@dataclass
class IdGraph:
    """The id dictionary and the transition matrix of a link graph."""

    ids: DataFrame
    encoded: DataFrame
    matrix: DataFrame

    @classmethod
    def from_graph(cls, g: LinkGraph) -> "IdGraph":
        ids = M.dense_ids(g.vertices).checkpoint(eager=True)
        encoded = M.encode_edges(g.edges, ids)
        matrix = M.transition_matrix(encoded).checkpoint(eager=True)
        return cls(ids, encoded, matrix)


def _id_graph(spark: SparkSession, tables_dir: str) -> IdGraph:
    return IdGraph.from_graph(link_graph(spark, tables_dir))


def dense_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages numbered 0..N-1 in name order."""
    return M.dense_ids(link_graph(spark, tables_dir).vertices)


def encode_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge as (src_id, dst_id)."""
    g = link_graph(spark, tables_dir)
    return M.encode_edges(g.edges, M.dense_ids(g.vertices))


def transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column-stochastic link matrix (i, j, w)."""
    return _id_graph(spark, tables_dir).matrix


def matrix_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix packed by row."""
    return M.matrix_rows(_id_graph(spark, tables_dir).matrix)


def matrix_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix packed by column."""
    return M.matrix_columns(_id_graph(spark, tables_dir).matrix)


def _uniform_vector(ids: DataFrame, n: int) -> DataFrame:
    return ids.select("id", F.lit(1.0 / n).alias("x"))


def matvec_by_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix times the uniform vector, one dot product per row."""
    ig = _id_graph(spark, tables_dir)
    n = ig.ids.count()
    return M.matvec_by_row(ig.matrix, _uniform_vector(ig.ids, n))


def matvec_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix times the uniform vector, as a sum of scaled columns."""
    ig = _id_graph(spark, tables_dir)
    n = ig.ids.count()
    return M.matvec_by_column(ig.matrix, _uniform_vector(ig.ids, n))


def pagerank_by_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-round ranks per id through row-wise products."""
    ig = _id_graph(spark, tables_dir)
    return M.pagerank_by_matrix(ig.ids, ig.matrix, layout="row")


def pagerank_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-round ranks per id through column-wise products."""
    ig = _id_graph(spark, tables_dir)
    return M.pagerank_by_matrix(ig.ids, ig.matrix, layout="column")


def decode_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-wise ranks with page names restored."""
    ig = _id_graph(spark, tables_dir)
    return M.decode_ids(M.pagerank_by_matrix(ig.ids, ig.matrix, layout="row"), ig.ids)


def graph_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the graph: sizes, dangling, link-only, no-in-link and isolated pages,
    repeated edges and self-links."""
    g = link_graph(spark, tables_dir)
    return graph_profile(g)


def graph_profile(g: LinkGraph) -> DataFrame:
    """The one-row profile of a parsed graph, as two aggregates merged without a join."""
    out_set = g.edges.select(F.col("src").alias("page")).distinct().withColumn("has_out", F.lit(True))
    in_set = g.edges.select(F.col("dst").alias("page")).distinct().withColumn("has_in", F.lit(True))
    parsed = g.accepted.select("page").distinct().withColumn("parsed", F.lit(True))
    flags = g.vertices.join(out_set, "page", "left").join(in_set, "page", "left").join(parsed, "page", "left")
    has_out = F.coalesce(F.col("has_out"), F.lit(False))
    has_in = F.coalesce(F.col("has_in"), F.lit(False))
    is_parsed = F.coalesce(F.col("parsed"), F.lit(False))
    vertex_stats = flags.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count(F.when(~has_out, F.lit(1))).alias("dangling"),
        F.count(F.when(~is_parsed, F.lit(1))).alias("link_only"),
        F.count(F.when(~has_in, F.lit(1))).alias("no_in_links"),
        F.count(F.when(~has_in & ~has_out, F.lit(1))).alias("isolated"),
    )
    pair_stats = g.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("c")).agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("edges"),
        (F.coalesce(F.sum("c"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeated_edges"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("c"))), F.lit(0)).cast("bigint").alias("self_links"),
    )
    merged = vertex_stats.unionByName(pair_stats, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("vertices", "edges", "dangling", "link_only", "no_in_links", "isolated", "repeated_edges", "self_links")]
    )
    return merged


def page_dump_audit(spark: SparkSession, tables_dir: str, audit_path: str | None = None) -> DataFrame:
    """Per dump chunk: lines, accepted pages, each kind of reject, resolved links and repeated lines,
    stored as a table."""
    path = audit_path or storage.shared_work_dir(spark, "page-audit")
    dump = _dump(spark, tables_dir)
    dump_audit(dump, LinkGraph.from_dump(dump)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dump_audit(dump: DataFrame, g: LinkGraph) -> DataFrame:
    """The per-chunk audit of a dump and its parsed graph."""
    status = F.col("status")
    # Distinct records are counted by SHA-256 digest: 64 characters move through the shuffle
    # instead of page texts up to hundreds of kilobytes long.
    raw = dump.groupBy("dump_file").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct(F.sha2(F.col("record"), 256)).alias("distinct_records")
    )
    kinds = g.classified.groupBy("dump_file").agg(
        *[F.count(F.when(status == F.lit(s), F.lit(1))).alias(s) for s in ("accepted", "no_separator", "bad_name", "malformed")]
    )
    links = g.links.groupBy("dump_file").agg(F.count(F.lit(1)).alias("links"))
    return (
        raw.join(kinds, "dump_file", "left")
        .join(links, "dump_file", "left")
        .select(
            "dump_file",
            "lines",
            *[F.coalesce(F.col(s), F.lit(0)).alias(s) for s in ("accepted", "no_separator", "bad_name", "malformed", "links")],
            (F.col("lines") - F.col("distinct_records")).alias("repeated_lines"),
        )
    )


def approx_vertex_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct pages (1% relative standard deviation) and the exact edge count."""
    g = LinkGraph.from_dump(_dump(spark, tables_dir))
    names = g.accepted.select("page").unionByName(g.links.select(F.col("dst").alias("page")))
    estimate = names.agg(F.approx_count_distinct("page", rsd=0.01).cast("bigint").alias("pages_estimate"))
    edge_count = g.links.agg(F.count(F.lit(1)).alias("edges"))
    return estimate.unionByName(edge_count, allowMissingColumns=True).agg(
        F.max("pages_estimate").alias("pages_estimate"), F.max("edges").alias("edges")
    )


def save_graph_tables(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store vertices, edges, adjacency, ids, matrix, dangling and ranks; count each loaded table."""
    from cirrus.plans.graph_jobs import save_graph_tables_job

    g = link_graph(spark, tables_dir)
    target = path or storage.shared_work_dir(spark, "graph-tables")
    return save_graph_tables_job(spark, g.vertices, g.edges, target)


def pagerank_round_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round of the ten: the L1 change of the rank vector, the dangling mass and the total."""
    g = link_graph(spark, tables_dir)
    return G.round_profile(g.vertices, g.edges)


def link_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump chunk and outcome, the number of harvested hrefs of accepted pages: which link
    rules dropped how many links, with ``resolved`` for those that became edges."""
    accepted = P.accepted_pages(P.classify_records(_dump(spark, tables_dir)))
    return (
        P.link_outcomes(accepted)
        .groupBy("dump_file", "outcome")
        .agg(F.count(F.lit(1)).alias("hrefs"))
    )
