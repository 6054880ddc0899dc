"""Main text of web pages, by a tree-structured graphical model over the page's elements.

Every element is content or not. How likely each is depends on its role, its own text and on its parent; the chances are
counted on labelled pages. Messages passed from the leaves up and from the root down give each element's exact marginal,
and the text of likely content is the page's main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import exp, log

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import read_table

FIT_PAGES = 2048  # so many pages are labelled to count the chances
HIDDEN = frozenset("head script style noscript template textarea select option iframe object svg math canvas audio video".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN_TAGS = frozenset("article main".split())
SIDE_TAGS = frozenset("nav header footer aside form button dialog menu".split())
SIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer form header login menu modal nav "
    "navbar navigation newsletter notice pagination popup promo promotion related replies reply search share sidebar social sponsor sponsored subscribe "
    "toolbar widget complementary contentinfo".split()
)
# Words that only say how a part is laid out: with them, a name still tells a purpose ("comment-list", but not "related-work").
LAYOUT_NAMES = frozenset("area bar block body bottom box col column container content group inner item items left list outer panel right row slot text top unit wrap wrapper".split())
# A start tag of the first set ends an open element of the second.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
    "body": {"head"},
}
HOLDS_OPEN = frozenset("ul ol dl table tbody thead tfoot article section div main aside nav header footer form blockquote body html".split())

_TAG = re.compile(r"<!--|<(/?)([a-zA-Z][^\s/><]*)|<[!?/]")
_QUOTE_OR_END = re.compile("""["'>]""")
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAMED = re.compile("class|id|role", re.I)
UNNAMED = frozenset("html body h1 h2 h3 h4 h5 h6".split())  # their names tell of the page or the topic, not of a purpose


class TagEnds:
    """Where tags end, quotes respected. A tag that never ends is looked through once, however many others start inside it."""

    def __init__(self, source: str) -> None:
        self.source = source
        self.endless: set[int] = set()  # opening quotes from which no end is reached
        self.nothing_from = self.unclosed_from = len(source)

    def plain(self, at: int) -> int:
        """The next ``>``, quoted or not, as it ends declarations; -1 where there is none."""
        if at >= self.unclosed_from:
            return -1
        end = self.source.find(">", at)
        if end < 0:
            self.unclosed_from = at
        return end

    def after(self, at: int) -> int:
        """The place of the ``>`` that ends the tag open at ``at``; -1 where there is none."""
        end = self.plain(at)
        if end < 0 or end - at < 1000 and not _QUOTE_OR_END.search(self.source, at, end):
            return end
        passed = []
        while at < self.nothing_from:
            found = _QUOTE_OR_END.search(self.source, at)
            if not found:
                self.nothing_from = at
                break
            if found[0] == ">":
                return found.start()
            if found.start() in self.endless:
                break
            passed.append(found.start())
            closed = self.source.find(found[0], found.end())
            if closed < 0:
                break
            at = closed + 1
        self.endless.update(passed)
        return -1


@dataclass
class Page:
    """Elements in page order (role, parent, own text) and the text nodes with the element and block each belongs to."""

    roles: list[str] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    hidden: list[bool] = field(default_factory=list)
    letters: list[int] = field(default_factory=list)
    texts: list[tuple[int, int, str]] = field(default_factory=list)

    def add(self, role: str, parent: int, hidden: bool) -> int:
        self.roles.append(role)
        self.parents.append(parent)
        self.hidden.append(hidden)
        self.letters.append(0)
        return len(self.roles) - 1


def role_of(tag: str, attributes: str) -> str:
    """What an element's tag, class, id and role say it is for: ``main``, ``side``, ``header``, or its tag.

    A name counts as a purpose if it has no words beside those for purposes and layout; others often tell a section's topic.
    """
    if tag in UNNAMED:
        return tag
    given = [(m[1].lower(), (m[2] or m[3] or m[4] or "").lower()) for m in _ATTRIBUTE.finditer(attributes)] if _NAMED.search(attributes) else []
    names = [set(re.split(r"[^a-z]+", name)) - {""} for key, value in given if key in ("class", "id", "role") for name in value.split()]
    purposes = set().union(*(name & SIDE_NAMES for name in names if name <= SIDE_NAMES | LAYOUT_NAMES)) - ({tag} if tag == "form" else set())
    if purposes == {"header"} or tag == "header" and not purposes:
        return "header"
    if tag in SIDE_TAGS and tag != "form" or purposes:
        return "side"
    words = {word for key, value in given if key in ("class", "id", "role") for word in re.split(r"[^a-z]+", value)}
    return "main" if tag in MAIN_TAGS or words & MAIN_TAGS and not words & SIDE_NAMES else tag


def _settle_roles(page: Page) -> None:
    """Make forms and headers ``side``, except those that belong to the text.

    These are a form with half of the page's text or more, as some sites put one around everything, and an article's own
    header with its headline.
    """
    headed, inside = [role == "h1" for role in page.roles], [role == "main" for role in page.roles]
    for i in range(len(headed) - 1, 0, -1):
        headed[page.parents[i]] |= headed[i]
    for i in range(1, len(inside)):
        inside[i] |= inside[page.parents[i]]
        if page.roles[i] == "header":
            page.roles[i] = "div" if headed[i] and inside[i] else "side"
    held = [0 if hidden else n for hidden, n in zip(page.hidden, page.letters, strict=True)]
    for i in range(len(held) - 1, 0, -1):
        if page.roles[i] != "side":
            held[page.parents[i]] += held[i]
    for i, role in enumerate(page.roles):
        if role == "form" and 2 * held[i] < held[0]:
            page.roles[i] = "side"


def parse(source: str | None) -> Page:
    """Elements and texts of a page; unclosed and misplaced tags are read as browsers do in the common cases."""
    source = source or ""
    page = Page()
    stack = [("", page.add("page", -1, False))]
    block, at, ends_of = 0, 0, TagEnds(source)

    def text(until: int) -> None:
        if until > at:
            value = html.unescape(source[at:until])
            element = stack[-1][1]
            page.letters[element] += len(value.strip())
            page.texts.append((element, block, value))

    search_from = 0
    while found := _TAG.search(source, search_from):
        if found[0] == "<!--":
            end = source.find("-->", found.end())
            end = end + 2 if end >= 0 else len(source)
        else:
            end = ends_of.after(found.end()) if found[2] else ends_of.plain(found.end())
            if end < 0:  # no tag after all
                search_from = found.end()
                continue
        text(found.start())
        at = search_from = end + 1
        if not found[2]:
            continue
        attributes = source[found.end() : end]
        tag = found[2].lower()
        if found[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
        elif tag == "br":
            page.texts.append((stack[-1][1], block, "\n"))
        elif tag not in VOID:
            ends = CLOSES.get(tag, ())
            if tag not in INLINE:
                ends = {*ends, "p"}
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in ends:
                    del stack[depth:]
                    break
                if stack[depth][0] in HOLDS_OPEN:
                    break
            parent = stack[-1][1]
            stack.append((tag, page.add(role_of(tag, attributes), parent, page.hidden[parent] or tag in HIDDEN)))
            if tag in ("script", "style", "textarea", "title", "noscript", "iframe"):
                end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
                at = search_from = end.end() if end else len(source)
                stack.pop()
        if tag not in INLINE:
            block += 1
    text(len(source))
    _settle_roles(page)
    return page


def labels(page: Page) -> list[bool]:
    """Content by the page's own markup: inside an article or main element, outside of menus, notices and the like."""
    out: list[bool] = []
    for role, parent in zip(page.roles, page.parents, strict=True):
        out.append(role == "main" or role != "side" and parent >= 0 and out[parent])
    return out


def _size(letters: int) -> str:
    return "none" if not letters else "short" if letters < 25 else "line" if letters < 100 else "long"


class ContentModel:
    """Chances of roles and text sizes given content or not, and of content given the parent's; counts are smoothed."""

    def __init__(self, pages: Iterable[tuple[Page, list[bool]]]) -> None:
        seen: Counter = Counter()
        for page, content in pages:
            for i in range(1, len(page.roles)):
                if not page.hidden[i]:
                    now = content[i]
                    seen.update((("role", now, page.roles[i]), ("size", now, _size(page.letters[i])), ("all", now)))
                    if page.roles[i] not in ("side", "main"):
                        seen["step", content[page.parents[i]], now] += 1
        total = {now: seen["all", now] for now in (False, True)}

        def ratio(kind: str, value: str, least: float) -> float:
            return log((seen[kind, True, value] + least) / (total[True] + 20 * least)) - log((seen[kind, False, value] + least) / (total[False] + 20 * least))

        def mild(value: float) -> float:
            return max(0.0, min(1.0, value))

        # An element named for its purpose settles what it is. Paragraphs, lists and links stand in all kinds of places,
        # whatever the labelled pages show, and so do short texts, so they never speak against content: many small doubts
        # would add up and take a long list or table out of its article.
        self.roles = {role: mild(ratio("role", role, 0.5)) for role in {k[2] for k in seen if k[0] == "role"}} | {"side": -20.0, "main": 20.0}
        self.sizes = {size: mild(ratio("size", size, 5.0)) for size in ("short", "line", "long")} | {"none": 0.0}
        # Even where no labelled page shows it, content can hold other things, and other things content.
        self.steps = {
            before: min(0.98, max(0.02, (seen["step", before, True] + 1) / (seen["step", before, True] + seen["step", before, False] + 2))) for before in (False, True)
        }

    def marginals(self, page: Page, whole: float = -3.0) -> list[float]:
        """Chance that each element is content, by one sweep of messages up the tree and one down.

        ``whole`` is how far the odds speak for the page as a whole to be content.
        """
        # What lies in an area named as a menu, notice or the like is hardly ever content, and in an article hardly ever not.
        areas = [""] * len(page.roles)
        stays, turns = [self.steps[True]] * len(page.roles), [self.steps[False]] * len(page.roles)
        for i in range(1, len(page.roles)):
            areas[i] = page.roles[i] if page.roles[i] in ("side", "main") else areas[page.parents[i]]
            if areas[i] == "side":
                turns[i] = 1e-6
            elif areas[i] == "main":
                stays[i] = 1 - 1e-6
        odds = [self.roles.get(r, 0.0) + self.sizes[_size(n)] for r, n in zip(page.roles, page.letters, strict=True)]
        odds[0] = whole
        sent = [0.0] * len(odds)
        for i in range(len(odds) - 1, 0, -1):
            # Hidden elements and those named for their purpose stand anywhere, so they say nothing about their parent. Nor does
            # what a menu or notice holds, however much it is.
            if page.hidden[i] or page.roles[i] == "main" or areas[i] == "side":
                continue
            chance, stay, turn = _chance(odds[i]), stays[i], turns[i]
            sent[i] = log((stay * chance + (1 - stay) * (1 - chance)) / (turn * chance + (1 - turn) * (1 - chance)))
            odds[page.parents[i]] += sent[i]
        for i in range(1, len(odds)):
            above = _chance(odds[page.parents[i]] - sent[i])
            content = above * stays[i] + (1 - above) * turns[i]
            odds[i] += log(content / (1 - content))
        return [_chance(o) for o in odds]

    def extract(self, source: str | None) -> str:
        """Main text: blocks in page order, joined by one space, as is white space inside them.

        A page too short for its text to speak for itself is taken as content, apart from menus, notices and the like.
        """
        page = parse(source)
        return self.chosen(page, self.marginals(page)) or self.chosen(page, self.marginals(page, whole=1.0))

    @staticmethod
    def chosen(page: Page, content: list[float]) -> str:
        blocks: dict[int, list[str]] = {}
        for element, block, value in page.texts:
            if content[element] >= 0.5 and not page.hidden[element]:
                blocks.setdefault(block, []).append(value)
        return " ".join(word for parts in blocks.values() for word in "".join(parts).split())


def _chance(odds: float) -> float:
    return 1 / (1 + exp(-max(-50.0, min(50.0, odds))))


def fit(pages: DataFrame, source: str = "html", fit_pages: int = FIT_PAGES) -> ContentModel:
    """Count the chances on ``fit_pages`` different pages whose markup labels an article: those with the smallest hashes."""
    marked = pages.select(F.col(source).alias("page"), F.xxhash64(source).alias("hash")).filter(F.col("page").rlike("(?i)<(article|main)[ >]"))
    chosen = [row[0] for row in marked.select("hash").distinct().orderBy("hash").limit(fit_pages).collect()]

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            new = [i for i, h in enumerate(batch.column("hash").to_pylist()) if not (h in seen or seen.add(h))]
            yield batch.take(pa.array(new, pa.int64()))

    # Each task drops its copies first, so a page that is very common costs one row per task.
    found = marked.filter(F.col("hash").isin(chosen)).mapInArrow(once, marked.schema).dropDuplicates(["hash"])
    return ContentModel((page, labels(page)) for page in (parse(row[0]) for row in found.select("page").toLocalIterator()))


def main_text(model: ContentModel, source: str | Column = "html") -> Column:
    """The page's main text; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(model.extract).astype(object)

    return extract(source)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return pages.select("page_id", "url", main_text(fit(pages)).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
