"""Page dumps to link edges.

A dump line is ``name:xhtml``. The steps are cheap JVM-side tests first (separator, page name),
then one Python pass that judges well-formedness and harvests content links, then JVM-side URL
decoding and target extraction. Only the page text enters the Python workers, a few pages at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.functions.urls import decode_or_keep
from cirrus.functions.xhtml import CONTAINER_ID, harvest_links

# Characters that mark namespace and query pages.
BAD_NAME_CHARS = "[~|?]"

# A resolvable link: relative (starts with '.'), ends in /NAME.html, NAME non-empty without '~'.
LINK_TARGET_PATTERN = r"(?s)^\..*/([^/~]+)\.html\z"

# Extra characters a target may not hold under the stricter rule.
STRICT_TARGET_CHARS = "[|?]"


def _carried(df: DataFrame, drop: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in drop]


def _separator_pos(record: Column) -> Column:
    return F.instr(record, ":")


def scan_page_dump(dump: DataFrame, record_col: str = "record") -> DataFrame:
    """Split each record at its first colon into page and html; records without a colon drop out."""
    record = F.col(record_col)
    pos = _separator_pos(record)
    return dump.filter(pos > 0).select(
        *_carried(dump, [record_col]),
        F.substring_index(record, ":", 1).alias("page"),
        record.substr(pos + 1, F.length(record)).alias("html"),
    )


def good_page_name(page: Column) -> Column:
    """True for a non-empty name with none of '~', '|' and '?'."""
    return (page != F.lit("")) & ~page.rlike(BAD_NAME_CHARS)


def filter_page_names(pages: DataFrame) -> DataFrame:
    """Drop pages whose name is empty or contains '~', '|' or '?'."""
    return pages.filter(good_page_name(F.col("page")))


#: What :func:`harvest_links` returns.
_HARVEST = T.StructType([T.StructField("well_formed", T.BooleanType()), T.StructField("hrefs", T.ArrayType(T.StringType()))])


def on_each_page(function: Callable[[str | None], object], result: T.DataType | str, html: str = "html") -> Column:
    """`function` of every page's text, in Python.

    Pages vary from a line to megabytes. A plain UDF takes them a hundred at a time, where an Arrow batch would
    hold ten thousand in each worker. It is marked as not deterministic, so that a filter on the result does
    not make Spark parse each page twice.
    """
    return F.udf(function, result, useArrow=False).asNondeterministic()(F.col(html))


def spread_for_parsing(pages: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the pages over at least `min_partitions` tasks (default: the cluster's cores)
    when the input has fewer partitions.

    XML parsing costs far more CPU per byte than scanning. A small input read as one or two splits
    would otherwise parse on one or two cores; a large input already has many balanced splits and
    is left as it is.
    """
    wanted = min_partitions or pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < wanted:
        return pages.repartition(wanted)
    return pages


def extract_links(pages: DataFrame, container_id: str = CONTAINER_ID) -> DataFrame:
    """Add well_formed and hrefs (NULL when not well-formed) to (..., page, html); html is dropped.

    Runs expat on one page after the other, so a worker's memory doesn't grow with the number of pages.
    """
    pages = spread_for_parsing(pages)
    carried = _carried(pages, ["html"])
    harvest = on_each_page(lambda html: harvest_links(html, container_id), _HARVEST)
    return pages.select(*carried, harvest.alias("_harvest")).select(*carried, "_harvest.well_formed", "_harvest.hrefs")


def drop_malformed_pages(parsed: DataFrame) -> DataFrame:
    """Keep well-formed pages only, without the well_formed flag."""
    return parsed.filter(F.col("well_formed")).drop("well_formed")


def resolve_links(accepted: DataFrame, strict_targets: bool = False) -> DataFrame:
    """One row per resolving href: the carried columns, pos (position in hrefs), src (page) and dst.

    Each href is URL-decoded (kept as written if an escape is malformed); it resolves when the decoded
    text matches :data:`LINK_TARGET_PATTERN`. `strict_targets` also drops targets holding '|' or '?'.
    """
    carried = _carried(accepted, ["page", "hrefs"])
    exploded = accepted.select(*carried, F.col("page").alias("src"), F.posexplode("hrefs").alias("pos", "href"))
    target = F.regexp_extract(decode_or_keep(F.col("href")), LINK_TARGET_PATTERN, 1)
    edges = exploded.select(*carried, F.col("pos").cast("int").alias("pos"), "src", target.alias("dst")).filter(
        F.col("dst") != F.lit("")
    )
    if strict_targets:
        edges = edges.filter(~F.col("dst").rlike(STRICT_TARGET_CHARS))
    return edges


def classify_records(dump: DataFrame, record_col: str = "record", container_id: str = CONTAINER_ID) -> DataFrame:
    """Every dump line once, with page (NULL without a colon), status and hrefs.

    status is ``accepted``, ``no_separator``, ``bad_name`` or ``malformed``. Only lines with a good
    name reach the XML parser.
    """
    carried = _carried(dump, [record_col])
    record = F.col(record_col)
    pos = _separator_pos(record)
    split = dump.select(
        *carried,
        F.when(pos > 0, F.substring_index(record, ":", 1)).alias("page"),
        F.when(pos > 0, record.substr(pos + 1, F.length(record))).alias("html"),
    )
    status = F.when(F.col("page").isNull(), F.lit("no_separator")).when(
        ~good_page_name(F.col("page")), F.lit("bad_name")
    )
    early = split.select(*carried, "page", "html", status.alias("status"))
    candidates = early.filter(F.col("status").isNull()).drop("status")
    parsed = extract_links(candidates, container_id).select(
        *carried,
        "page",
        F.when(F.col("well_formed"), F.lit("accepted")).otherwise(F.lit("malformed")).alias("status"),
        "hrefs",
    )
    rejected_early = early.filter(F.col("status").isNotNull()).select(
        *carried, "page", "status", F.lit(None).cast("array<string>").alias("hrefs")
    )
    return parsed.unionByName(rejected_early)


def page_rejects(classified: DataFrame) -> DataFrame:
    """Lines that did not become accepted pages, with reason (from :func:`classify_records`)."""
    return classified.filter(F.col("status") != F.lit("accepted")).withColumnRenamed("status", "reason").drop("hrefs")


def accepted_pages(classified: DataFrame) -> DataFrame:
    """Accepted pages with their hrefs (from :func:`classify_records`)."""
    return classified.filter(F.col("status") == F.lit("accepted")).drop("status")


# Causes of an href's fate, tested in this order.
LINK_OUTCOMES = ("absolute", "not_relative", "fragment", "not_html", "empty_name", "tilde", "resolved")


def link_outcomes(accepted: DataFrame) -> DataFrame:
    """(carried..., pos, href, outcome): why each harvested href did or did not become an edge.

    ``resolved`` are exactly the hrefs that :func:`resolve_links` turns into edges. The others are
    explained on the decoded text: ``absolute`` (a URL
    scheme or a leading '/'), ``not_relative`` (no leading '.'), ``fragment`` (holds '#'),
    ``not_html`` (does not end in '.html'), ``empty_name`` and ``tilde`` (the last path segment
    before '.html' is empty or holds '~').
    """
    carried = _carried(accepted, ["page", "hrefs"])
    exploded = accepted.select(*carried, F.posexplode("hrefs").alias("pos", "href"))
    text = decode_or_keep(F.col("href"))
    name = F.regexp_extract(text, r"(?s)/([^/]*)\.html\z", 1)
    outcome = (
        F.when(F.regexp_extract(text, LINK_TARGET_PATTERN, 1) != F.lit(""), F.lit("resolved"))
        .when(text.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:|/)"), F.lit("absolute"))
        .when(~text.startswith("."), F.lit("not_relative"))
        .when(text.contains("#"), F.lit("fragment"))
        .when(~text.rlike(r"(?s)/[^/]*\.html\z"), F.lit("not_html"))
        .when(name == F.lit(""), F.lit("empty_name"))
        .otherwise(F.lit("tilde"))
    )
    return exploded.select(*carried, F.col("pos").cast("int").alias("pos"), "href", outcome.alias("outcome"))
