"""Main text of web pages, cut out with a wrapper inferred for each host.

Pages of one host come from few templates. Their token streams are aligned one after another: tags that match stay,
tags that only some pages have become optional groups, runs of equal siblings become repeated groups, and texts become
slots. The result is a regular expression without alternatives. It shows which slots a host's pages have and which of
them hold the article rather than menus, notices or comments. Where no name marks the article, the pages themselves do:
text that stays the same from page to page belongs to the template, and slots whose text varies hold the content.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache, reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statcanon.session import saved
from statcanon.sources.tables import read_table

SLOT = "#"
VARIES = -1
#: Shapes of a host's pages that a task holds before it aligns them into one.
HELD_SHAPES = 50

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/][^>]*>|([^<]+|<)", re.DOTALL | re.IGNORECASE)
#: The same for what follows a tag that never ends, as after an unclosed quote: quotes mean nothing, and a new tag ends the one before.
LOOSE_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^<>]*>?.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)([^<>]*)>?|<[!?/][^<>]*>?|([^<]+|<)", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Tags that only dress the text of a block, and tags without content.
DRESSING = set("b i em strong u s small big font sup sub code mark abbr cite q span tt kbd var time wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track".split())
#: Blocks that end an open block of the same kind, and paragraphs that any block ends.
CLOSES_ITSELF = set("p li dt dd tr td th option".split())
#: Tags and names by class, id or role whose content isn't the article, and those that mark the article.
ASIDE = set("head title nav footer aside form button select label menu dialog".split())
ASIDE_WORDS = set("""ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice alert popup
    modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar widget footer header masthead comment comments
    disqus reply replies share sharing social related recommended newsletter subscribe signup login search pagination pager""".split())
#: Words that a name beside the article may have as well, as in "site-footer"; any other one, as in "has-sidebar", says something else.
PLAIN_WORDS = set("""site page main post entry article top bottom left right primary secondary global box bar block area section list
    wrapper wrap container inner body text links buttons form posts item items""".split())
#: Parts that often hold whole articles of their own, which aren't the page's.
OTHER_ARTICLES = set("comment comments disqus reply replies related recommended".split())
#: Parts that a form only has when it goes around the whole page.
PAGE_PARTS = set("article main nav header footer aside h1".split())
ARTICLE, ARTICLE_WORDS = {"article", "main"}, {"main", "article", "post", "entry"}
#: Words that may stand beside those in the name of an article, as in "post-content" but not in "post-title", and tags that can hold one.
BODY_WORDS = set("content body text wrapper wrap container inner area section full single page site primary".split())
HOLDERS = set("div section td main article".split())
#: Words in the name of an article's main heading, which often stands before the article.
TITLE, TITLE_WORDS = 4, {"title", "heading", "headline", "header"}
#: Tags that end the search for an open paragraph or list item.
SCOPES = set("ul ol table article div section".split())
#: Levels of a wrapper; the parts of deeper ones belong to the level above, each still a block of its own.
DEEPEST = 150


def label(tag: str, attributes: str) -> str:
    """A tag with the names in its class, id and role, without numbers, which differ from page to page."""
    names = " ".join("".join(m) for m in NAMES.findall(attributes)).lower().split() if "=" in attributes else []
    return ".".join([tag, *dict.fromkeys(x for n in names if (x := "-".join(re.findall(r"[a-z]+", n))))])


def tokens(page: str) -> Iterator[re.Match]:
    """The page's tags and texts. From a tag that never ends on, the rest is read loosely, so any page takes linear time."""
    for match in TOKEN.finditer(page):
        if match[5] == "<" and (page[match.end():match.end() + 1].isalpha() or page[match.end():match.end() + 1] in ("/", "!", "?")):
            yield from LOOSE_TOKEN.finditer(page, match.start())
            return
        yield match


def events(page: str) -> Iterator[tuple[str, str]]:
    """("open", label), ("close", "") and ("text", text) in page order, with the closing tags that authors leave out.

    Tags below the deepest level give ("break", "") instead: they only end a block.
    """
    stack: list[str] = []
    held: Counter[str] = Counter()

    def close() -> tuple[str, str]:
        held[stack.pop()] -= 1
        return ("close", "") if len(stack) < DEEPEST else ("break", "")

    for match in tokens(page):
        _, slash, name, attributes, text = match.groups()
        if text is not None:
            yield "text", text
        elif name is None:
            continue
        elif (tag := name.lower()) in EMPTY:
            if tag in ("br", "hr"):
                yield "text", " "
        elif slash:
            if held[tag]:
                while stack[-1] != tag:
                    yield close()
                yield close()
        elif tag not in DRESSING or "=" in attributes:
            if tag not in DRESSING and tag != "a":
                closed = tag if tag in CLOSES_ITSELF else "p"
                if held[closed] or held["p"]:
                    ended = None
                    for i in range(len(stack) - 1, -1, -1):
                        if stack[i] in SCOPES:
                            break
                        if stack[i] in (closed, "p"):
                            ended = i
                    for _ in range(len(stack) - ended if ended is not None else 0):
                        yield close()
            stack.append(tag)
            held[tag] += 1
            yield ("open", label(tag, attributes)) if len(stack) <= DEEPEST else ("break", "")
    while stack:
        yield close()


class Node:
    """A part of a wrapper: a tag or slot with its content, which may be optional or repeated.

    A slot has the checksum of its text, or VARIES if pages differ there, and that of its page, or VARIES for several.
    """

    __slots__ = ("name", "parts", "optional", "repeated", "text", "page")

    def __init__(self, name: str, parts: list[Node] | None = None, optional: bool = False, repeated: bool = False, text: int = 0, page: int = 0) -> None:
        self.name, self.parts, self.optional, self.repeated, self.text, self.page = name, parts or [], optional, repeated, text, page

    def packed(self) -> list:
        return [self.name, self.optional, self.repeated, self.text, self.page, [p.packed() for p in self.parts]]

    @staticmethod
    def unpacked(x: list) -> Node:
        return Node(x[0], [Node.unpacked(p) for p in x[5]], *x[1:5])

    def __str__(self) -> str:
        inner = self.name if self.name == SLOT else f"<{self.name}>{''.join(map(str, self.parts))}</>"
        sign = {(0, 0): "", (1, 0): "?", (0, 1): "+", (1, 1): "*"}[self.optional, self.repeated]
        return f"({inner}){sign}" if sign else inner

    def slots(self) -> Iterator[Node]:
        """All slots in page order."""
        waiting = [self]
        while waiting:
            node = waiting.pop()
            if node.name == SLOT:
                yield node
            waiting += reversed(node.parts)

    def meet(self, other: Node) -> None:
        """Learn from the same slot of another page."""
        self.text = self.text if self.text == other.text else VARIES
        self.page = self.page if self.page == other.page else VARIES


def aligned(a: list[Node], b: list[Node], one_page: bool) -> list[Node]:
    """One content that covers both: matching parts merged, all others optional."""
    out: list[Node] = []
    for _, i, k, j, n in SequenceMatcher(None, [x.name for x in a], [x.name for x in b], autojunk=False).get_opcodes():
        if a[i:k] and b[j:n] and [x.name for x in a[i:k]] == [x.name for x in b[j:n]]:
            out += [merged(x, y, one_page) for x, y in zip(a[i:k], b[j:n], strict=True)]
        else:
            out += [Node(x.name, x.parts, True, x.repeated, x.text, x.page) for x in [*a[i:k], *b[j:n]]]
    return folded(out, one_page)


def merged(a: Node, b: Node, one_page: bool = False) -> Node:
    """Both parts as one. Texts of one page follow each other; those of different pages are compared."""
    out = Node(a.name, aligned(a.parts, b.parts, one_page), a.optional or b.optional, a.repeated or b.repeated, a.text, a.page)
    if one_page:
        out.text = zlib.crc32(b"%d" % b.text, a.text)
    else:
        out.meet(b)
    return out


def folded(parts: list[Node], one_page: bool) -> list[Node]:
    """Neighbours of one name as one repeated group."""
    out: list[Node] = []
    for part in parts:
        if out and out[-1].name == part.name:
            before = out.pop()
            both = merged(before, part, one_page)
            part = Node(part.name, both.parts, before.optional and part.optional, part.name != SLOT, both.text, both.page)
        out.append(part)
    return out


def page_tree(page: str) -> Node:
    """The wrapper of a single page."""
    root = Node("")
    stack = [root]
    own = zlib.crc32(page.encode(errors="replace"))
    for kind, value in events(page):
        if kind == "open":
            stack[-1].parts.append(node := Node(value))
            stack.append(node)
        elif kind == "close":
            node = stack.pop()
            node.parts = folded(node.parts, True)
        elif text := value.strip():
            if not (stack[-1].parts and stack[-1].parts[-1].name == SLOT):
                stack[-1].parts.append(Node(SLOT, page=own))
            stack[-1].parts[-1].text = zlib.crc32(text.encode(errors="replace"), stack[-1].parts[-1].text)
    root.parts = folded(root.parts, True)
    return root


def aside_words(name: str) -> set[str]:
    """The words by which a part's names put it beside the article; a name counts only as a whole."""
    names = [set(n.split("-")) for n in name.split(".")[1:]]
    return set().union(*[n & ASIDE_WORDS for n in names if n <= ASIDE_WORDS | PLAIN_WORDS])


def rank_of(name: str) -> int | None:
    """0 for a part beside the article, 3 for the article itself, 4 for its title, None for what says nothing."""
    tag, *names = name.split(".")
    if tag in ASIDE or tag not in ("html", "body") and aside_words(name):
        return 0

    def named(others: set[str]) -> bool:
        return any(words & ARTICLE_WORDS and words <= ARTICLE_WORDS | others for words in (set(n.split("-")) for n in names))

    if tag == "h1" and named(TITLE_WORDS):
        return TITLE
    return 3 if tag in ARTICLE or tag in HOLDERS and named(BODY_WORDS) else None


def has_text(node: Node) -> bool:
    return node.name == SLOT or node.name != "head" and any(map(has_text, node.parts))


def is_template(node: Node) -> bool:
    """Whether a part has text, and the same on several pages."""
    slots = list(node.slots())
    return bool(slots) and all(s.text != VARIES and s.page == VARIES for s in slots)


def has_page_parts(node: Node) -> bool:
    return any(p.name.split(".")[0] in PAGE_PARTS or has_page_parts(p) for p in node.parts)


def slot_ranks(node: Node, path: str = "", rank: int = 1, listed: bool = False, closed: bool = False,
               alone: bool = True) -> Iterator[tuple[str, int]]:
    """The path of each slot of a wrapper with its rank: 0 beside the article, 1 unmarked, 2 or 3 in the article, 4 its title.

    An unmarked section whose text is the same on all pages that have it belongs to the template and has rank -1. Single
    headings and paragraphs go with their section, as many articles have a heading such as "Summary".

    Repeated links outside an article are a menu. A form around the whole page says nothing. An article in a part
    that only its name puts aside has rank 2: it counts where the page has no other. In ``closed`` parts, such as
    comments and menus, there is none. ``alone`` parts hold all text of the page.
    """
    alone = alone and sum(map(has_text, node.parts)) == 1
    for part in node.parts:
        if part.name == SLOT:
            yield path, 0 if listed and rank < 2 else rank
            continue
        tag, words = part.name.split(".")[0], aside_words(part.name)
        own = rank_of(part.name)
        if tag == "form" and not words and (alone or has_page_parts(part)):
            own = None
        if part.name == "header" and rank < 2:
            own = 0
        if own is None and rank == 1 and tag in SCOPES and is_template(part):
            own = -1
        shut = closed or own == 0 and (rank > 1 or tag in ASIDE - {"form"} or tag == "header" or bool(words & OTHER_ARTICLES))
        if tag in ARTICLE and not shut and (own == 0 or rank in (0, 2)):
            own = 2
        elif rank == 0 or own is None:
            own = rank
        elif rank == 2:
            own = min(own, 2)
        links = listed or node.repeated and tag == "a" and len(node.parts) == 1
        yield from slot_ranks(part, f"{path}/{part.name}", own, links, shut, alone)


@lru_cache(maxsize=2_000)
def ranks_in(wrapper: str) -> dict[str, int]:
    """Ranks of a wrapper's slots by path; a path that occurs twice keeps the higher one."""
    out: dict[str, int] = {}
    for path, rank in slot_ranks(Node.unpacked(json.loads(wrapper))):
        out[path] = max(rank, out.get(path, -1))
    return out


def main_text(page: str | None, wrapper: str | None) -> str:
    """The texts in the best slots that the page has, one line for each block."""
    if not page or not wrapper:
        return ""
    ranks = ranks_in(wrapper)
    blocks: list[tuple[int, str]] = []
    paths, open_text, rank = [""], [], 0

    def end_block() -> None:
        if text := " ".join(html.unescape("".join(open_text)).split()):
            blocks.append((rank, text))
        open_text.clear()

    for kind, value in events(page):
        if kind == "text":
            if own := ranks.get(paths[-1], 0):
                if own != rank:
                    end_block()
                    rank = own
                open_text.append(value)
            continue
        if kind == "break":
            end_block()
            continue
        inline = (value if kind == "open" else paths[-1].rpartition("/")[2]).split(".")[0] in DRESSING | {"a"}
        if not inline and open_text:
            end_block()
        if kind == "open":
            paths.append(f"{paths[-1]}/{value}")
        else:
            paths.pop()
    if open_text:
        end_block()
    best = max((r for r, _ in blocks if r != TITLE), default=TITLE)
    return "\n".join(text for r, text in blocks if r in (best, TITLE))


def learn(shapes: dict[str, Node], tree: Node) -> None:
    """Adds a tree to those of its host. Trees of one shape only differ in what is known of their slots."""
    shape = str(tree)
    if shape in shapes:
        for slot, other in zip(shapes[shape].slots(), tree.slots(), strict=True):
            slot.meet(other)
        return
    shapes[shape] = tree
    if len(shapes) > HELD_SHAPES:
        whole = reduce(merged, shapes.values())
        shapes.clear()
        shapes[str(whole)] = whole


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` (JSON) from ``host`` and ``html`` of all pages.

    Each task aligns its own pages first, so a host brings one wrapper from each task to the last step however many
    pages it has.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hosts: dict[str, dict[str, Node]] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"], strict=True):
                learn(hosts.setdefault(host, {}), page_tree(page or ""))
        wrappers = [json.dumps(reduce(merged, shapes.values()).packed()) for shapes in hosts.values()]
        yield pd.DataFrame({"host": list(hosts), "wrapper": wrappers}, dtype=object)

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        shapes: dict[str, Node] = {}
        for wrapper in sorted(rows["wrapper"]):
            learn(shapes, Node.unpacked(json.loads(wrapper)))
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [json.dumps(reduce(merged, shapes.values()).packed())]})

    return pages.mapInPandas(partial, "host string, wrapper string").distinct().groupBy("host").applyInPandas(joined, "host string, wrapper string")


def extract_text(pages: DataFrame, url: str = "url", page: str = "html", into: str = "text") -> DataFrame:
    """Adds the main text of each whole page: one line for each block of the article.

    Where no page of a host marks its article, all text outside menus, notices and the like counts, but for sections that
    are the same on all pages; a page that has no other text keeps these. Character
    references are decoded and white space inside a block becomes one space. Null and empty pages, and pages without
    text, give an empty text. Pages without a URL are treated as one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1)), F.lit("")).alias("host")
    wrappers = saved(infer_wrappers(pages.select(host, F.col(page).alias("html"))))

    @F.pandas_udf(T.StringType())
    def extracted(html_: pd.Series, wrapper: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, w) for p, w in zip(html_, wrapper, strict=True)], dtype=object)

    held = pages.select(F.struct(*[c for c in pages.columns if c != into]).alias("row"), host, F.col(page).alias("html"))
    found = held.join(wrappers, "host", "left")
    return found.select("row.*", extracted("html", "wrapper").alias(into))


def page_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page and its length in characters."""
    found = extract_text(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
