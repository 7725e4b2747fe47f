import bz2
import math
import os
import random
import re
import unicodedata
from collections import Counter

import pytest

from cirrus.functions.xhtml import content_text
from cirrus.operators import graph as G
from cirrus.operators import search
from cirrus.operators.groups import rank_traps
from cirrus.plans import links
from tests import brute
from tests.conftest import data_dir

# Made-up page dump records for the test.
RECORDS = [
    'A:<html><p>out</p><div id="bodyContent">The <b>c</b>at, x<!-- no -->y café <a href="../x/B.html">CAFÉ</a></div></html>',
    'B:<!DOCTYPE html SYSTEM "none.dtd"><html><div id="BodyContent">the&nbsp;cat&amp;dog 12a<a href="../x/M.html"/><a href="../x/T~.html"/></div></html>',
    'B:<html><div id="bodyContent">the the<a href="../x/M.html"/><a href="../x/Bad%7CName.html"/><a href="../x/C.html"/></div></html>',
    'C:<html><a/><div id="other">the</div></html>',
    'M:<html><div id="bodyContent">the<b></div></html>',
    "Bad|Name:<html/>",
]


def write_dump(folder):
    os.makedirs(folder)
    with bz2.open(f"{folder}/chunk-0.txt.bz2", "wt", encoding="utf-8") as out:
        out.write("\n".join(RECORDS) + "\n")
    return folder


def edge_table(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


def test_terms_of_all_pages_match_a_plain_count(spark):
    dump = spark.read.parquet(f"{data_dir('sf0.001')}/page_dump.parquet")
    pages = links.filter_page_names(spark, data_dir("sf0.001"))
    expected = Counter()
    for record in (r.record for r in dump.collect()):
        page, colon, html = record.partition(":")
        if colon and page and not re.search("[~|?]", page) and (text := content_text(html)) is not None:
            term = ""
            for c in unicodedata.normalize("NFC", text).lower() + " ":
                if unicodedata.category(c)[0] in "LMN":
                    term += c
                elif term:
                    expected[term, page] += 1
                    term = ""
    assert {(r.term, r.page): r.n for r in search.term_uses(search.count_terms(pages)).collect()} == expected


def random_edges(seed, pages, count):
    rng = random.Random(seed)
    return [(f"p{rng.randrange(pages)}", f"p{rng.randrange(pages)}") for _ in range(count)]


def test_rank_traps_of_long_chains(spark):
    n = 2000
    ring = [(f"r{i}", f"r{(i + 1) % n}") for i in range(n)]
    chain = [("r0", "c0")] + [(f"c{i}", f"c{i + 1}") for i in range(n)] + [(f"c{n}", "a"), ("a", "b"), ("b", "a")]
    table = edge_table(spark, ring + chain)
    pages = table.select("src").union(table.select("dst")).distinct().toDF("page")
    found = {r.page: (r.group_name, r.group_pages, r.trap) for r in rank_traps(pages, table).collect()}
    expected = {s: ("r0", n, False) for s, _ in ring} | {f"c{i}": (f"c{i}", 1, False) for i in range(n + 1)}
    assert found == expected | {"a": ("a", 2, True), "b": ("a", 2, True)}


def test_rank_traps_match_reachability(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(12)] + [("c12", "c9"), ("loop", "loop"), ("c3", "loop")]
    for edges in (chain, random_edges(5, 60, 75), [("a", "b")]):
        vertices = {x for e in edges for x in e} | {"apart"}
        table = spark.createDataFrame([(v,) for v in vertices], "page string")
        found = {r.page: (r.group_name, r.group_pages, r.trap) for r in rank_traps(table, edge_table(spark, edges)).collect()}
        assert found == brute.traps(vertices, edges)
    assert rank_traps(table.limit(0), edge_table(spark, [])).count() == 0


def test_rank_traps_of_the_dump(spark):
    g = links.link_graph(spark, data_dir("sf0.001"))
    edges = [tuple(r) for r in g.edges.collect()]
    vertices = {r.page for r in g.vertices.collect()}
    found = {r.page: (r.group_name, r.group_pages, r.trap) for r in rank_traps(g.vertices, g.edges).collect()}
    assert found == brute.traps(vertices, edges)
    assert G.vertex_count(g.vertices).first().n == len(found)
