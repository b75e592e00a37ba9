"""Web pages as small trees of text blocks, read tolerantly, and how two such trees align.

A node is a list of its label and either its text (a block) or its children (a container). Parts that are
never an article's text are left out while reading: menus, headers, footers, side columns, adverts, notices,
forms, reader comments, scripts and styles, told by their element, role, class or id.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

#: Elements that begin a block of their own.
BLOCKS = set(
    "address article blockquote body caption center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hgroup hr li main ol p pre section summary table tbody td tfoot th thead tr ul form".split()
)
#: Elements whose content is no text of the page, or never the article's.
DROPPED = set(
    "applet aside audio button canvas datalist dialog fieldset footer frameset head iframe label map math menu nav noscript object script select style svg template textarea title video".split()
)
#: Words in a role, class or id that tell the same of any block.
DROPPED_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo related reply replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Open elements that a new one of the key ends, up to the nearest of the values' second set.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
}
#: Deeper containers join the one above them, which keeps their text and its order.
MAX_DEPTH = 100
ARTICLE = ("article", "main")


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = ["page", []]
        self.open: list[tuple[str, list | None]] = [("", self.root)]  # elements and their nodes, None if left out
        self.text: list[str] = []
        self.in_link = self.beside_links = False

    def end_block(self) -> None:
        """Make what was read since the last block a block of the innermost open element."""
        text = " ".join("".join(self.text).split())
        element, node = self.open[-1]
        if text and node:
            node[1].append([element if self.beside_links else f"{element} links", text])
        self.text, self.beside_links = [], False

    def end_element(self, index: int) -> None:
        self.end_block()
        del self.open[index:]
        self.in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.text.append(" ")
        elif tag == "hr":
            self.end_block()
        elif tag in BLOCKS or tag in DROPPED:
            self.start_element(tag, {name: (value or "").lower() for name, value in attrs})

    def start_element(self, tag: str, attrs: dict[str, str]) -> None:
        self.end_block()
        if tag in BLOCKS and self.open[-1][0] == "p":
            self.end_element(len(self.open) - 1)
        ends, within = ENDS.get(tag, ((), ()))
        i = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] in ends or self.open[i][0] in within), 0)
        if self.open[i][0] in ends:
            self.end_element(i)
        words = set(re.findall("[a-z]+", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))))
        in_article = any(element in ARTICLE for element, _ in self.open)
        left_out = tag in DROPPED or words & DROPPED_NAMES or "hidden" in attrs or attrs.get("aria-hidden") == "true" or (not in_article and "header" in (tag, *words))
        above = self.open[-1][1]
        node = None if left_out else above
        if node and len(self.open) < MAX_DEPTH:
            node = ["main" if attrs.get("role") == "main" else tag, []]
            above[1].append(node)
        self.open.append((tag, node))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif i := next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0):
            self.end_element(i)

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        self.beside_links |= not self.in_link and not data.isspace()

    def unknown_decl(self, data: str) -> None:
        """Ignore sections such as <![CDATA[ ]]>."""


def read_page(html: str) -> list:
    """The tree of a page's text blocks. A form stays only where it encloses the article."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()

    def has_article(node: list) -> bool:
        return node[0] in (*ARTICLE, "h1") or (isinstance(node[1], list) and any(map(has_article, node[1])))

    def filled(node: list) -> list | None:
        if isinstance(node[1], str):
            return node
        children = [kept for child in node[1] if (kept := filled(child))]
        return [node[0], children] if children and (node[0] != "form" or has_article(node)) else None

    return filled(reader.root) or ["page", []]


def align(a: list, b: list) -> tuple[int, list]:
    """Simple tree matching: how many nodes of two containers match at most, and the tree of those.

    Containers match if their labels do, and blocks if their texts do too. Matches keep the order of
    siblings and never cross levels. Blocks whose text the other side lacks are left out beforehand.
    """
    def known(children: list, others: list) -> list:
        texts = {tuple(x) for x in others if isinstance(x[1], str)}
        return [x for x in children if not isinstance(x[1], str) or tuple(x) in texts]

    def match(x: list, y: list) -> tuple[int, list | None]:
        if x[0] != y[0] or isinstance(x[1], str) != isinstance(y[1], str):
            return 0, None
        return (int(x[1] == y[1]), x) if isinstance(x[1], str) else align(x, y)

    left, right = known(a[1], b[1]), known(b[1], a[1])
    # best[j]: of the children so far and the first j on the right, the most matches and the chain of them.
    best: list[tuple[int, tuple]] = [(0, ())] * (len(right) + 1)
    for x in left:
        row = [best[0]]
        for j, y in enumerate(right):
            size, tree = match(x, y)
            met = (best[j][0] + size, (best[j][1], tree)) if size else best[j]
            row.append(max(met, best[j + 1], row[j], key=lambda c: c[0]))
        best = row
    size, chain = best[-1]
    children = []
    while chain:
        chain, tree = chain
        children.append(tree)
    return size + 1, [a[0], children[::-1]]


def blocks(node: list, within: tuple[str, ...] = ()) -> list[tuple[list, tuple[str, ...]]]:
    """All text blocks in page order, each with the labels of the containers around it."""
    if isinstance(node[1], str):
        return [(node, within)]
    return [found for child in node[1] for found in blocks(child, (*within, node[0]))]
