"""Main text of web pages, found by text density.

A page is read as a stream of parser events. Each block of text gets its ratio
of text to tags; the ratios are smoothed over neighbouring blocks and split
into two clusters, and the dense one marks the content. The smallest element
that holds most of the marked text is the article, or the <article> around it.
Without one, what stands beside that element belongs to the article too,
unless it is boilerplate. Menus, forms, adverts and the like are left out, by
their tags and class names; but density has the last word, so a name never
removes the element that holds the article.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.common import map_texts
from smogflow.sources.tables import read_table

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("script style noscript template head title svg math iframe object canvas audio video select textarea".split())
BOILERPLATE = set("nav footer aside form button dialog menu".split())
ARTICLE = {"article", "main"}
FOREIGN = {"svg", "math"}
# Words in class, id and role attributes that name parts beside the article.
SIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar|side|aside|footer|"
    r"cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|subscribe|signup|login|comments?|disqus|repl(?:y|ies)|"
    r"respond|share|sharing|social|related|recommend\w*|widget|toolbar|search|contentinfo|complementary|dialog|alert)(?=$|[\s_-])", re.I)
HEADER_WORDS = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?=$|[\s_-])", re.I)  # inside an article they name its own head
# A start tag of these ends an open element of the same group.
SIBLINGS = {**dict.fromkeys(["li"], {"li"}), **dict.fromkeys(["dt", "dd"], {"dt", "dd"}), "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CLOSES_PARAGRAPH = set("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                       "header hr main menu nav ol p pre section table ul".split())
CONTAINERS = set("article aside body div footer form header html main nav section table td th ul ol dl blockquote".split())
SPACE = re.compile(r"\s+")
LEGAL = re.compile(r"^\W*(?:©|\(c\)|copyright\b)|\ball rights reserved\b", re.I)
LEGAL_CHARS = 300
HEAD_BLOCKS = 3  # a part beside the dense text may be a headline, an introduction and a byline


class Blocks(HTMLParser):
    """Collects blocks of text with the element they stand in and the number of tags they hold."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.tags = [-1], ["html"]
        self.hidden, self.side = [False], [False]  # never shown; by its name no part of an article
        self.in_article, self.in_link = [False], [False]
        self.open = [0]
        self.blocks: list[tuple[int, str, int]] = []
        self.linked: list[int] = []  # characters of each block that are links
        self.text: list[str] = []
        self.count, self.link_chars = 1, 0

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers aren't needed

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            self.blocks.append((self.open[-1], text, self.count))
            self.linked.append(self.link_chars)
            self.count = 1
        self.text, self.link_chars = [], 0

    def close_to(self, depth: int) -> None:
        if any(self.tags[e] not in INLINE for e in self.open[depth:]):
            self.end_block()
        del self.open[depth:]

    def close_open(self, tags: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                return self.close_to(depth)
            if tag in CONTAINERS:
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.count += 1
        if tag == "br":
            self.text.append(" ")
        if tag in CLOSES_PARAGRAPH:
            self.close_open({"p"})
        if tag in SIBLINGS:
            self.close_open(SIBLINGS[tag])
        if tag not in INLINE:
            self.end_block()
        if tag in EMPTY:
            return
        around = self.open[-1]
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        side = tag in BOILERPLATE or tag == "header" and not self.in_article[around]
        if names and tag not in ARTICLE | {"html", "body"}:
            side |= bool(SIDE_WORDS.search(names) or not self.in_article[around] and HEADER_WORDS.search(names))
        self.parents.append(around)
        self.tags.append(tag)
        self.side.append(side)
        self.hidden.append(self.hidden[around] or tag in HIDDEN or any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs))
        self.in_article.append(self.in_article[around] or tag in ARTICLE)
        self.in_link.append(self.in_link[around] or tag == "a")
        self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in FOREIGN:  # elsewhere HTML ignores the slash
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.count += 1
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                return self.close_to(depth)
            if tag in INLINE and self.tags[self.open[depth]] not in INLINE:
                return None

    def handle_data(self, data: str) -> None:
        if not self.hidden[self.open[-1]]:
            self.text.append(data)
            if self.in_link[self.open[-1]]:
                self.link_chars += len(SPACE.sub(" ", data).strip())


def smoothed(ratios: np.ndarray, spread: float = 1.0) -> np.ndarray:
    """Gaussian smoothing over neighbouring blocks."""
    reach = int(np.ceil(3 * spread))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), weights / weights.sum(), mode="valid")


def dense(ratios: np.ndarray) -> np.ndarray:
    """The blocks above the threshold halfway between the means of the two clusters it makes."""
    threshold = ratios.mean()
    for _ in range(50):
        high, low = ratios[ratios >= threshold], ratios[ratios < threshold]
        if not len(low) or not len(high) or abs((high.mean() + low.mean()) / 2 - threshold) < 1e-6:
            break
        threshold = (high.mean() + low.mean()) / 2
    return ratios >= threshold


def text_held(page: Blocks, marked: np.ndarray) -> np.ndarray:
    """Characters of marked blocks in each element, those of its children included."""
    held = np.zeros(len(page.tags))
    np.add.at(held, [element for element, _, _ in page.blocks], [len(text) * m for (_, text, _), m in zip(page.blocks, marked)])
    for element in range(len(held) - 1, 0, -1):  # parents come before their children
        held[page.parents[element]] += held[element]
    return held


def density_marks(page: Blocks) -> np.ndarray:
    return dense(smoothed(np.array([len(text) / count for _, text, count in page.blocks])))


def drop_sides(page: Blocks) -> None:
    """Remove the blocks of elements that are no part of an article by their names.

    The names don't count for an element with half of the dense text around the
    page's first article, or its first headline if it has none; nor for any
    with half of it where nothing dense would remain.
    """
    marked = density_marks(page)
    held, first = text_held(page, marked), next((page.tags.index(t) for t in ("article", "main", "h1") if t in page.tags), 0)
    side, large = np.array(page.side), held >= held[0] / 2
    while first > 0:
        side[first] &= not large[first]
        first = page.parents[first]

    def kept() -> list[int]:
        dropped = side.copy()
        for element in range(1, len(dropped)):
            dropped[element] |= dropped[page.parents[element]]
        return [n for n, (element, _, _) in enumerate(page.blocks) if not dropped[element]]

    numbers = kept()
    if not any(marked[n] for n in numbers):
        side &= ~large
        numbers = kept()
    page.blocks, page.linked = [page.blocks[n] for n in numbers], [page.linked[n] for n in numbers]


def blocks_around(page: Blocks, content: int, marked: np.ndarray) -> list[int]:
    """Numbers of the blocks in ``content`` and of those beside it that belong to the same article.

    Each element around ``content`` adds its own blocks and its other
    children, except parts that are mostly links, have many blocks but none
    that is dense, or are a legal line below all dense text. The first element
    that adds nothing else ends the article, unless dense text is still to come.
    """
    path, element = set(), content
    while element >= 0:
        path.add(element)
        element = page.parents[element]
    branch = list(range(len(page.tags)))
    for element in range(1, len(branch)):
        if page.parents[element] == content or page.parents[element] not in path:
            branch[element] = branch[page.parents[element]]
    kept, levels = [], {}
    for number, (element, _, _) in enumerate(page.blocks):
        top = branch[element]
        if top == content:
            kept.append(number)
        else:
            level, part = (top, (top, number)) if top in path else (page.parents[top], (top, -1))
            levels.setdefault(level, {}).setdefault(part, []).append(number)

    end = max(np.flatnonzero(marked), default=0)

    def is_text(part: list[int]) -> bool:
        size = sum(len(page.blocks[n][1]) for n in part)
        legal = part[0] > end and size < LEGAL_CHARS and any(LEGAL.search(page.blocks[n][1]) for n in part)
        sparse = len(part) > HEAD_BLOCKS and not any(marked[n] for n in part)
        return 2 * sum(page.linked[n] for n in part) <= size and not legal and not sparse

    texts = {level: [n for part in parts.values() if is_text(part) for n in part] for level, parts in levels.items()}
    last_dense = min((level for level, found in texts.items() if any(marked[n] for n in found)), default=content)
    for level in sorted(texts, reverse=True):  # from the inside out
        if not texts[level] and level <= last_dense:
            break
        kept += texts[level]
    return sorted(kept)


def main_text(html: str, most: float = 0.8) -> str:
    """The article's blocks in page order, with an empty line between them; '' if the page has no text."""
    page = Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    if page.blocks:
        drop_sides(page)
    if not page.blocks:
        return ""
    marked = density_marks(page)
    held = text_held(page, marked)
    content = max(e for e in range(len(held)) if held[e] >= most * held[0] and (page.tags[e] in CONTAINERS or e == 0))
    around = [content]
    while around[-1] > 0:
        around.append(page.parents[around[-1]])
    articles = [e for e in around if page.tags[e] in ARTICLE]
    if not articles:
        return "\n\n".join(page.blocks[n][1] for n in blocks_around(page, content, marked))
    # The innermost article counts whole; what is around it in an outer one counts but for links and other articles.
    inner, outer = np.zeros(len(held), bool), np.zeros(len(held), bool)
    inner[articles[0]] = outer[articles[-1]] = True
    for element in range(articles[-1] + 1, len(held)):
        inner[element] |= inner[page.parents[element]]
        outer[element] |= outer[page.parents[element]] and (page.tags[element] not in ARTICLE or element in articles)
    return "\n\n".join(text for (element, text, _), links in zip(page.blocks, page.linked)
                       if inner[element] or outer[element] and 2 * links <= len(text))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text`` of every page; '' for null or empty html. Repeated rows come back as given."""
    return map_texts(pages, ["page_id", "url"], "html", lambda htmls: [(main_text(h),) for h in htmls], "text string")


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of every page and its length in characters."""
    return extract_main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
