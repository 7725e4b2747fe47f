"""Plain-Python versions of the link-graph queries, for comparison with the Spark plans."""

import re
import urllib.parse
from xml.parsers import expat


def harvest(html):
    parser = expat.ParserCreate()
    state = {"depth": 0, "hrefs": []}

    def start(name, attrs):
        if state["depth"]:
            state["depth"] += 1
            if name.lower() == "a" and "href" in attrs:
                state["hrefs"].append(attrs["href"])
        elif name.lower() == "div" and str(attrs.get("id", "")).lower() == "bodycontent":
            state["depth"] = 1

    def end(name):
        if state["depth"]:
            state["depth"] -= 1

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    try:
        parser.Parse(html, True)
    except Exception:
        return None
    return state["hrefs"]


def target(href, strict=False):
    text = href if re.search(r"%(?![0-9A-Fa-f]{2})", href) else urllib.parse.unquote_plus(href, errors="replace")
    m = re.fullmatch(r"\..*/([^/~]+)\.html", text, re.S)
    if not m:
        return None
    name = m.group(1)
    if strict and ("|" in name or "?" in name):
        return None
    return name


def graph(records):
    """(accepted page names, edges list, vertices set) from dump record strings."""
    accepted, edges = [], []
    for record in records:
        if ":" not in record:
            continue
        page, html = record.split(":", 1)
        if page == "" or any(c in page for c in "~|?"):
            continue
        hrefs = harvest(html)
        if hrefs is None:
            continue
        accepted.append(page)
        for h in hrefs:
            t = target(h)
            if t is not None:
                edges.append((page, t))
    vertices = set(accepted) | {d for _, d in edges}
    return accepted, edges, vertices


def pagerank(vertices, edges, rounds=10, alpha=0.15):
    n = len(vertices)
    out = {}
    for s, _ in edges:
        out[s] = out.get(s, 0) + 1
    r = {v: 1.0 / n for v in vertices}
    for _ in range(rounds):
        mass = sum(r[v] for v in vertices if v not in out)
        inflow = {}
        for s, d in edges:
            inflow[d] = inflow.get(d, 0.0) + r[s] / out[s]
        r = {v: alpha / n + (1 - alpha) * (mass / n + inflow.get(v, 0.0)) for v in vertices}
    return r


def related(edges, k=10):
    """{page: [(related, common, similarity)]} by comparing every two pages."""
    linking = {}
    for s, d in edges:
        linking.setdefault(d, set()).add(s)
    found = {}
    for p, a in linking.items():
        shared = [(len(a & b) / len(a | b), q, len(a & b)) for q, b in linking.items() if q != p and a & b]
        if shared:
            found[p] = [(q, n, x) for x, q, n in sorted(shared, reverse=True)[:k]]
    return found


def traps(vertices, edges):
    """{page: (group_name, group_pages, trap)} by following the links from every page."""
    out = {v: set() for v in vertices}
    for s, d in edges:
        out[s].add(d)
    reach = {}
    for v in vertices:
        seen, todo = {v}, [v]
        while todo:
            for w in out[todo.pop()] - seen:
                seen.add(w)
                todo.append(w)
        reach[v] = seen
    found = {}
    for v in vertices:
        group = {w for w in reach[v] if v in reach[w]}
        ends = set().union(*[out[w] for w in group])
        found[v] = (min(group), len(group), bool(ends) and ends <= group)
    return found
