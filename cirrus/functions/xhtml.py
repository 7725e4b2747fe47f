"""Well-formedness check, link harvest and text of one XHTML page, with the standard library's expat.

expat never fetches an external DTD here (no external-entity handler is installed). As the XML
specification allows for a non-validating parser, an undeclared entity such as ``&nbsp;`` is an
error only when the document has no external DTD; with one, the entity reference is skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from xml.parsers import expat

CONTAINER_ID = "bodyContent"


def _read_content(
    html: str | None,
    container_id: str,
    on_start: Callable[[str, dict[str, str]], None],
    on_text: Callable[[str], None] | None = None,
) -> bool:
    """Whether a page is well-formed, calling back for what its content div holds.

    The content div is any ``div`` (any case) whose ``id`` equals `container_id` ignoring case. `on_start`
    gets every element inside it, at any depth. `on_text` gets the text, and a line feed for each tag
    and each undeclared entity, which separate words.
    """
    if html is None:
        return False
    wanted = container_id.lower()
    parser = expat.ParserCreate()
    depth = 0

    def start(name: str, attrs: dict[str, str]) -> None:
        nonlocal depth
        if depth > 0:
            depth += 1
            on_start(name, attrs)
            text("\n")
        elif name.lower() == "div" and (attrs.get("id") or "").lower() == wanted:
            depth = 1

    def end(name: str) -> None:
        nonlocal depth
        if depth > 0:
            text("\n")
            depth -= 1

    def text(data: str) -> None:
        if depth > 0 and on_text:
            on_text(data)

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    if on_text:
        parser.CharacterDataHandler = text
        parser.SkippedEntityHandler = lambda name, is_parameter: text("\n")
    try:
        parser.Parse(html, True)
    except (expat.ExpatError, ValueError, UnicodeError):
        return False
    return True


def harvest_links(html: str | None, container_id: str = CONTAINER_ID) -> tuple[bool, list[str] | None]:
    """(well_formed, hrefs) for one page.

    hrefs lists, in document order with repeats, the ``href`` of every element named ``a`` (any
    case) inside the content div. It is None when the page is not well-formed XML.
    """
    hrefs: list[str] = []

    def start(name: str, attrs: dict[str, str]) -> None:
        if name.lower() == "a" and "href" in attrs:
            hrefs.append(attrs["href"])

    return (True, hrefs) if _read_content(html, container_id, start) else (False, None)


def content_text(html: str | None, container_id: str = CONTAINER_ID) -> str | None:
    """The text inside the content div, or None when the page is not well-formed XML."""
    parts: list[str] = []
    return "".join(parts) if _read_content(html, container_id, lambda name, attrs: None, parts.append) else None
