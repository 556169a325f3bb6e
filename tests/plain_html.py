"""Simple, unoptimized reference parser for HTML tables, using a tree built with ``html.parser``."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {"br", "img", "meta", "hr", "link", "input", "col", "wbr"}
SECTION_TAGS = {"thead", "tbody", "tfoot"}


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def below(self, *tags):
        for child in self.children:
            if isinstance(child, Node):
                if child.tag in tags:
                    yield child
                yield from child.below(*tags)

    def own(self, *tags):
        return [
            c
            for c in self.children
            if isinstance(c, Node) and c.tag in tags and not c.ignored
        ]

    @property
    def ignored(self):
        style = (self.attributes.get("style") or "").replace(" ", "")
        return self.tag in ("sup", "script", "style") or "display:none" in style

    def label(self, skip_tags=()):
        fragments = (
            child.strip() if isinstance(child, str) else child.label(skip_tags)
            for child in self.children
            if isinstance(child, str)
            or child.tag not in ("script", "style", *skip_tags)
        )
        return "".join(fragments).replace("\n", " ")

    def shown(self):
        if self.tag == "br":
            return " "
        return "".join(
            child if isinstance(child, str) else "" if child.ignored else child.shown()
            for child in self.children
        )


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = Node("", {})
        self.path = [self.root]
        self.feed(html or "")
        self.close()

    def back_to(self, tags):
        """Unwind the open-element stack to the nearest of ``tags`` within the current table."""
        for depth in reversed(range(len(self.path))):
            if self.path[depth].tag in tags:
                del self.path[depth + 1 :]
                return True
            if self.path[depth].tag == "table":
                break
        return False

    def handle_starttag(self, tag, attrs):
        ancestor_tags = [
            n.tag for n in self.path if n.tag in ("table", "td", "th", "caption")
        ]
        if tag in {"td", "th", "tr", "caption", *SECTION_TAGS} and not ancestor_tags:
            return
        if tag in ("td", "th") and not self.back_to({"tr"}):
            self.handle_starttag("tr", [])
        elif tag == "tr" and not self.back_to(SECTION_TAGS):
            self.handle_starttag("tbody", [])
        elif tag in {"caption", *SECTION_TAGS}:
            self.back_to({"table"})
        elif (
            tag == "table"
            and ancestor_tags[-1:] == ["table"]
            or tag in ("h2", "h3", "h4")
        ):
            self.handle_endtag(tag)
        node = Node(tag, dict(reversed(attrs)))
        self.path[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.path.append(node)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        if self.back_to({"h2", "h3", "h4"} if tag in ("h2", "h3", "h4") else {tag}):
            self.path.pop()

    def handle_data(self, data):
        self.path[-1].children.append(data)


@dataclass
class Table:
    table_no: int
    heading: str | None
    headers: list[str]
    kinds: set[str]
    cells: list[tuple]


def parse_tables(html):
    """Parse the page's data tables. Each cell is (row_no, col_no, header_path, cell_text)."""
    tables, heading = [], None
    for node in TreeBuilder(html).root.below("table", "h2", "h3", "h4"):
        if node.tag != "table":
            heading = next(node.below("span"), node).label()
        elif "wikitable" in (node.attributes.get("class") or "").split():
            headers = [cell.label() for cell in node.below("th")]
            tables.append(
                Table(
                    len(tables) + 1,
                    heading,
                    headers,
                    _classify_table(node),
                    _extract_cells(node),
                )
            )
    return tables


def extract_result_cells(html, kind):
    """Return the cells of the page's first table classified as ``kind``."""
    return next(
        (table.cells for table in parse_tables(html) if kind in table.kinds), []
    )


def _classify_table(table):
    footnote_cells = {
        cell for footnote in table.below("sup") for cell in footnote.below("th")
    }
    headers = {
        cell.label(["sup"]) for cell in table.below("th") if cell not in footnote_cells
    }
    has_time_column = any(header.startswith(("Tempo", "Time")) for header in headers)
    matches_by_kind = {
        "race": headers & {"Voltas", "Voltas'", "Laps"}
        and headers & {"Pontos", "Pts.", "Points"}
        and has_time_column,
        "quali": headers >= {"Q1", "Q2"} and headers & {"Piloto", "Driver"},
    }
    return {kind for kind, matched in matches_by_kind.items() if matched}


def _parse_span(cell, attribute):
    text = (cell.attributes.get(attribute) or "").strip()
    return min(int(text), 1000) if re.fullmatch("[0-9]+", text) and int(text) else 1


def _extract_cells(table):
    header_rows, body_rows, footer_rows = (
        [row.own("td", "th") for section in table.own(tag) for row in section.own("tr")]
        for tag in ("thead", "tbody", "tfoot")
    )
    if not header_rows:
        while body_rows and all(cell.tag == "th" for cell in body_rows[0]):
            header_rows.append(body_rows.pop(0))
        while header_rows and not header_rows[-1]:
            body_rows.insert(0, header_rows.pop())
    rows = header_rows + body_rows + footer_rows
    grid = {}
    header_levels = [level for level, row in enumerate(header_rows) if row]
    for y, row in enumerate(rows):
        for cell in row:
            x = next(x for x in range(len(grid) + 1) if (y, x) not in grid)
            for row_offset in range(min(_parse_span(cell, "rowspan"), len(rows) - y)):
                for col_offset in range(_parse_span(cell, "colspan")):
                    grid.setdefault(
                        (y + row_offset, x + col_offset), " ".join(cell.shown().split())
                    )
    return [
        (
            y + 1 - len(header_rows),
            x + 1,
            tuple(grid.get((level, x), "") for level in header_levels),
            text,
        )
        for (y, x), text in sorted(grid.items())
        if y >= len(header_rows) and text
    ]
