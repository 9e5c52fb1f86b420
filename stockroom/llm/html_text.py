"""Main text of web pages by consensus of the pages of a host.

Each page scores its containers: a block of text counts for the element that holds
it, and for part for the elements around that.  The best container votes for its path
of tags and classes, with numbers left out so that pages of one template agree.  Spark
adds up the votes of each host, and every page is then extracted again at the path that
won.  A page without that path uses its own best container.

The best container is often only the largest part of an article.  So the text is cut at the
article's root, which is found on each page by climbing from the container, and all that
stands below the root is kept, except for asides such as menus, adverts and comments.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.batches import map_batches, store

# Comments, elements whose content is not text, tags, and declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|textarea|select|iframe|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# An opening tag ends an open element of these, up to the nearest element outside them.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                           "main nav ol pre section table ul".split())
# Elements that hold blocks; a paragraph, heading or list item is a block itself.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre blockquote figcaption caption".split())
ASIDE_TAGS = frozenset("nav aside footer menu dialog button head".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notification pager "
    "pagination popup promo related respond search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe toolbar widget".split())
HEADS = frozenset("article main h1 p".split())
# Within an article these name its own title and lead, or what a paragraph is about.
OWN_PARTS = frozenset("header masthead".split())
TOPICS = frozenset("search social".split())
# These may hold more text than the article.
DISCUSSION = frozenset("comment comments disqus respond".split())
# Within an article a class like comment-period names a topic, unless the last word is a part of a discussion.
COMMENT_TOPIC = re.compile(
    r"(?<![a-z-])comments?[-_](?!(?:area|author|avatar|block|body|box|card|container|content|count|date|feed|footer|form|group|"
    r"header|holder|inner|item|link|list|meta|node|panel|reply|replies|respond|root|row|section|stream|text|thread|threads|"
    r"title|user|widget|wrap|wrapper)(?![a-z]))[a-z]+")
# A class like has-sidebar or no-comments tells what an element has, not what it is.
ABOUT = re.compile(r"(?<!\S)(?:has|with|without|no)[-_]\S*")


@dataclass
class Element:
    tag: str
    path: str  # of containers down to this element
    aside: bool
    prose: bool = False  # in a paragraph, heading, list or the like
    named: tuple[int, ...] = ()  # the elements around the text that may be asides by their names


class Block(NamedTuple):
    path: str  # of the container
    text: str
    plain: int  # length of the text outside links
    prose: bool


def names_of(rest: str) -> str:
    """The classes, id and role among the attributes ``rest`` of a tag."""
    return " ".join(a or b or c for a, b, c in NAMES.findall(rest)).lower() if "=" in rest else ""


def aside_words(tag: str, names: str) -> frozenset[str]:
    """What tells that an element may be an aside; a form may also be one, or hold the whole page."""
    if tag in ("html", "body", "article", "main"):
        return frozenset()
    found = ASIDE_NAMES.intersection(re.split(r"[^a-z]+", ABOUT.sub(" ", names))) if names else frozenset()
    return found | {tag} if tag == "form" else found


def opened(tag: str, names: str, parent: Element) -> Element:
    """The element that a tag with ``names`` opens inside ``parent``."""
    aside = parent.aside or tag in ASIDE_TAGS or (tag == "header" and "article" not in parent.path)
    path = parent.path
    if tag not in INLINE and tag not in BLOCKS:
        path += "/" + ".".join([tag, *sorted(set(re.sub(r"\d+", "#", names).split()))])
    return Element(tag, path, aside, parent.prose or tag in BLOCKS, parent.named)


def asides_of(words: list[frozenset[str]], heads: set[tuple[str, tuple[int, ...]]], found: list[tuple]) -> set[int]:
    """Which elements named like asides are asides, and not wrappers of the page's text.

    ``words`` are their names, ``heads`` the tags that show where an article is, each with the
    elements around it, and ``found`` the texts.  A wrapper holds the main element, or over half
    of the text and the title; the latter only if there is an article outside.  A discussion can
    be longer than what it is about, so it does not count as text, unless there is no other.
    """
    holding = {tag: {i for own, named in heads if own == tag for i in named} for tag in ("h1", "main")}
    talk = {i for i, own in enumerate(words) if own & DISCUSSION and i not in holding["h1"] | holding["main"]}
    sizes = Counter()
    for _, _, pieces in found:
        for _, plain, named in pieces:
            sizes[named] += plain
    rest = {named: n for named, n in sizes.items() if talk.isdisjoint(named)}
    if not sum(rest.values()):
        talk, rest = set(), sizes
    held = Counter()
    for named, n in rest.items():
        for i in named:
            held[i] += n
    asides = set(range(len(words))) - holding["main"]
    for i in [i for i in asides - talk if 2 * held[i] > sum(rest.values())]:
        outside = {tag for tag, named in heads if i not in named and talk.isdisjoint(named)}
        if i in holding["h1"] or not (outside & {"article", "main"} or outside >= {"h1", "p"}):
            asides.remove(i)
    return asides


def blocks_of(page: str) -> list[Block]:
    """The blocks of a page in order, without asides."""
    found, text = [], []  # text: pieces, with the length outside links and the elements that may be asides
    words, heads = [], set()
    stack = [Element("", "", False)]
    links = at = 0

    def flush() -> None:
        nonlocal text
        if text:
            found.append((stack[-1].path, stack[-1].prose, text))
            text = []

    for match in MARKUP.finditer(page):
        if match.start() > at and not stack[-1].aside:
            text.append((page[at:match.start()], 0 if links else match.start() - at, stack[-1].named))
        at = match.end()
        tag = match["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if match["end"] else 1
        if tag == "br":
            text.append((" ", 0, stack[-1].named))
        if match["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if tag in INLINE and depth and any(e.tag not in INLINE for e in stack[depth:]):
                depth = 0  # an inline end tag does not close blocks
            if tag not in INLINE:
                flush()
            if depth:
                del stack[depth:]
            continue
        if tag not in INLINE:
            flush()
            closes = CLOSES.get(tag) or ({"p"} if tag in ENDS_PARAGRAPH else ())
            while len(stack) > 1 and (stack[-1].tag in closes or closes and stack[-1].tag in INLINE):
                stack.pop()
        if tag not in VOID and not match["rest"].endswith("/"):
            names = names_of(match["rest"])
            element = opened(tag, names, stack[-1])
            own = aside_words(tag, names)
            if own and re.search(r"/(?:article|main)\b", stack[-1].path):
                own = aside_words(tag, COMMENT_TOPIC.sub(" ", names))
                own -= OWN_PARTS | TOPICS if tag in BLOCKS else OWN_PARTS
            if not element.aside and own:
                element.named += (len(words),)
                words.append(own)
            if tag in HEADS and not element.aside:
                heads.add((tag, element.named))
            stack.append(element)
    if not stack[-1].aside:
        text.append((page[at:], len(page) - at, stack[-1].named))
    flush()

    asides = asides_of(words, heads, found) if words else set()
    blocks = []
    for path, prose, pieces in found:
        if asides:
            pieces = [x for x in pieces if asides.isdisjoint(x[2])]
        if whole := " ".join(html.unescape("".join(x[0] for x in pieces)).split()):
            blocks.append(Block(path, whole, sum(x[1] for x in pieces), prose))
    return blocks


def best_container(blocks: list[Block]) -> tuple[str, float]:
    """The path of the container with the highest score, and that score."""
    scores: dict[str, float] = {}
    for path, _, plain, _ in blocks:
        share = 1.0
        while path and share > 0.2:
            scores[path] = scores.get(path, 0.0) + share * plain
            path, share = path.rpartition("/")[0], share * 0.6
    return max(scores.items(), key=lambda x: (x[1], x[0]), default=("", 0.0))


def below(path: str, root: str) -> bool:
    return path == root or path.startswith(root + "/")


def article_root(blocks: list[Block], path: str) -> str:
    """The path of the whole article around the container at ``path``.

    That is the outermost article or main element, or without one the outermost element that
    adds paragraphs, headings or lists.  Elements further out count if these stand directly in them.
    """
    prose = {b.path for b in blocks if b.prose and b.plain}
    marked = re.search(r"/(?:article|main)(?:\.[^/]*)?(?=/|$)", path)
    root = path = path[:marked.end()] if marked else path
    while path:
        path = path.rpartition("/")[0]
        if path in prose or not marked and any(below(p, path) and not below(p, root) for p in prose):
            root = path
    return root


def text_at(blocks: list[Block], path: str | None) -> str:
    """The article around ``path``, or around the page's best container if nothing is at or below ``path``."""
    if path is None or not any(below(b.path, path) for b in blocks):
        path = best_container(blocks)[0]
    root = article_root(blocks, path)
    return "\n\n".join(b.text for b in blocks if below(b.path, root))


def extract(pages: DataFrame, folder: str, broadcast_hosts: int = 200_000) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page of ``pages`` (with ``html``).

    A null or empty page has an empty text.  Pages without a host in their ``url`` vote
    for nobody and use their own best container.  Repeated rows stay.  ``folder`` is a
    new one for the winners, which go to all executors if they are at most
    ``broadcast_hosts``.
    """
    pages = pages.select("page_id", "url", "html", F.expr(
        r"nullif(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)', 1)), '')").alias("host"))

    def vote(batch: pa.RecordBatch) -> dict:
        best = [best_container(blocks_of(page or "")) for page in batch.column("html").to_pylist()]
        return {"path": [path for path, _ in best], "score": [score for _, score in best]}

    votes = map_batches(pages.where("host is not null").select("host", "html"), vote, "path string, score double",
                        text="html", carry=("host",)).where("score > 0")
    # Long pages do not outvote short ones; scores only settle ties.
    sums = votes.groupBy("host", "path").agg(F.count("*").alias("pages"), F.sum(F.col("score").cast("long")).alias("score"))
    winners = store(sums.groupBy("host").agg(F.max_by("path", F.struct("pages", "score", "path")).alias("path")), folder)
    few = winners.count() <= broadcast_hosts
    chosen = pages.join(F.broadcast(winners) if few else winners, "host", "left")

    def cut(batch: pa.RecordBatch) -> dict:
        return {"text": [text_at(blocks_of(page or ""), path) for page, path in zip(
            batch.column("html").to_pylist(), batch.column("path").to_pylist())]}

    return map_batches(chosen.select("page_id", "url", "html", "path"), cut, "text string", text="html",
                       carry=("page_id", "url"))
