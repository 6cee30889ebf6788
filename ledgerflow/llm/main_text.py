"""The main text of web pages, found by text density.

The standard library's streaming parser turns a page into lines, one for each block element, with
the number of tags met since the line before. Lines rich in text for their tags, after smoothing
over their neighbours, are content; the threshold is where two clusters of the ratios part. The
content region is the page's article elements if they hold most of the content, or else the smallest
container that holds all of it, together with what stands between the page's heading and there. All
its lines are kept, short ones too, but for elements that are never part of an article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerflow.llm.tables import read

CONTAINERS = frozenset("article aside body dialog div fieldset footer form header main nav section table td".split())
BLOCKS = CONTAINERS | frozenset(
    "address blockquote caption center dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 head hr html li ol p pre "
    "summary tbody tfoot th thead title tr ul".split())
NEVER = frozenset("aside button canvas dialog footer head iframe menu nav noscript object script select style svg "
                  "template textarea".split())
# What the start of an element ends, where the end tag is missing; other blocks end a paragraph.
ENDS = {"p": ("p",), "li": ("p", "li"), "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd")}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLES = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words of class and id names that mark what surrounds an article.
AROUND = re.compile(r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|"
                    r"nav\w*|newsletter|notices?|popup|promo\w*|related|share|sharing|sidebar|signup|social|sponsor\w*|"
                    r"subscribe|toolbar|widget)(?:$|[^a-z])")
COMMENTS = re.compile(r"(?:^|[^a-z])(?:comments?|disqus)(?:$|[^a-z])")
# Such a word also occurs in names of what lies around the whole page, such as has-sidebar or widget-wrap.
LAYOUT = re.compile(r"(?:^|[^a-z])(?:has|no|with|without)[-_]|[-_](?:container|enabled|layout|wrap|wrapper)(?:$|[^a-z])")
UNFINISHED = re.compile(r"<[a-zA-Z/!][^<>]*\Z")  # a tag that the end of the page cuts off
PARAGRAPH = 80  # characters of a line that is text wherever it stands
SPREAD = 1.0  # of the smoothing, in lines
SHARE = 0.6  # of the content that article elements must hold to be the region


class _Lines(HTMLParser):
    """Collects (text, tags, container, element) for every block; ``above`` has each container's parent and element.

    ``doubtful`` are containers that are dropped unless they hold most of the page: forms, and those
    whose class names what surrounds an article along with a word of layout.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, str]] = []
        self.above: list[tuple[int, str]] = [(-1, "page")]
        self.doubtful: list[int] = []
        # Element, container, whether it is dropped, whether it lies in an article, whether in comments.
        self.open: list[tuple[str, int, bool, bool, bool]] = [("page", 0, False, False, False)]
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1][1], self.open[-1][0]))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in BLOCKS:
            self._end_unclosed(tag)
        names = " ".join(v.lower() for k, v in attrs if k in ("class", "id", "role") and v)
        if (tag in ARTICLES or tag == "body") and not self.open[-1][4]:  # ends what was left open before it
            while len(self.open) > 1 and self.open[-1][2]:
                self.open.pop()
        _, container, dropped, article, comments = self.open[-1]
        marked = tag in CONTAINERS | {"ul", "ol", "p", "section", "span"} and tag != "body" and AROUND.search(names)
        comments = comments or bool(marked and COMMENTS.search(names) and not LAYOUT.search(names))
        doubtful = tag in ("form", "fieldset") or bool(marked and LAYOUT.search(names) and not comments)
        if tag in CONTAINERS:
            self.above.append((container, tag))
            container = len(self.above) - 1
            if doubtful:
                self.doubtful.append(container)
        around = marked and not doubtful and (tag not in ARTICLES or comments)
        dropped = dropped or tag in NEVER or bool(around) or comments or (tag == "header" and not article)
        if tag in BLOCKS or dropped:
            self.open.append((tag, container, dropped, article or tag in ARTICLES, comments))

    def _end_unclosed(self, tag: str) -> None:
        """A new block ends an open paragraph, a new list item the one before it."""
        ended = ENDS.get(tag, ("p",))
        while self.open[-1][0] in ended:
            self.open.pop()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                return
            if self.open[depth][0] in CONTAINERS and tag not in CONTAINERS:
                return  # an end tag without its start doesn't close a container

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)


def content_lines(ratio: np.ndarray) -> np.ndarray:
    """Which lines are content: smoothed ratios above the midpoint of their two clusters."""
    reach = np.arange(-int(3 * SPREAD), int(3 * SPREAD) + 1)
    weight = np.exp(-0.5 * (reach / SPREAD) ** 2)
    smooth = np.convolve(ratio, weight, "full")[len(reach) // 2:][:len(ratio)]
    smooth = smooth / np.convolve(np.ones(len(ratio)), weight, "full")[len(reach) // 2:][:len(ratio)]
    threshold = (smooth.min() + smooth.max()) / 2
    for _ in range(20):
        high = smooth >= threshold
        if high.all():
            break
        middle = (smooth[high].mean() + smooth[~high].mean()) / 2
        if np.isclose(middle, threshold):
            break
        threshold = middle
    return smooth >= threshold


def main_text(html: str | None) -> str:
    """The article's blocks with an empty line between them; empty if there is no text."""
    parser = _Lines()
    parser.feed(UNFINISHED.sub("", html or ""))
    parser.close()
    parser.end_line()
    lines = _certain(parser)
    if not lines:
        return ""
    text, tags, container, element = zip(*lines)
    size = np.array([len(t) for t in text], float)
    content = content_lines(size / np.maximum(tags, 1))
    regions = _regions(parser.above, np.array(container), size * content, size * (content | (size >= PARAGRAPH)))
    inside = _inside(parser.above, regions)
    kept = [inside[c] for c in container]
    if parser.above[regions[0]][1] not in ARTICLES and any(kept):
        first = kept.index(True)
        headings = [(e, -i) for i, e in enumerate(element[:first]) if e in HEADINGS]
        if headings:  # the last one of the highest rank
            begin = -min(headings)[1]
            kept[begin:first] = [True] * (first - begin)
    return "\n\n".join(t for t, k in zip(text, kept) if k)


def _inside(above: list[tuple[int, str]], chosen: list[int]) -> list[bool]:
    """Which containers are among the chosen ones or lie in them."""
    inside = [False] * len(above)
    for i in chosen:
        inside[i] = True
    for i, (parent, _) in enumerate(above):
        inside[i] = inside[i] or i > 0 and inside[parent]
    return inside


def _held(above: list[tuple[int, str]], container: np.ndarray, *sizes: np.ndarray) -> np.ndarray:
    """What every container holds, those within it included."""
    held = np.zeros((len(above), len(sizes)))
    np.add.at(held, container, np.stack(sizes, axis=1))
    for i in range(len(held) - 1, 0, -1):
        held[above[i][0]] += held[i]
    return held


def _certain(parser: _Lines) -> list[tuple[str, int, int, str]]:
    """The lines outside doubtful containers that hold no more than half of the text."""
    if not parser.doubtful or not parser.lines:
        return parser.lines
    held = _held(parser.above, np.array([c for _, _, c, _ in parser.lines]), np.array([len(t) for t, *_ in parser.lines], float))[:, 0]
    gone = _inside(parser.above, [i for i in parser.doubtful if held[i] <= held[0] / 2])
    return [line for line in parser.lines if not gone[line[2]]]


def _regions(above: list[tuple[int, str]], container: np.ndarray, content: np.ndarray, prose: np.ndarray) -> list[int]:
    """The outermost articles with prose, if they hold most content; or else the smallest container that holds all prose.

    Two clusters part even lines that are all text, so prose counts every paragraph of some length too.
    """
    held = _held(above, container, content, prose)
    within = [False] * len(above)
    articles = []
    for i, (parent, element) in enumerate(above):
        within[i] = i > 0 and within[parent]
        if element in ARTICLES and not within[i]:
            within[i] = True
            if held[i, 1] > 0:
                articles.append(i)
    if articles and held[articles, 0].sum() > SHARE * held[0, 0]:
        return articles
    return [int(np.flatnonzero(held[:, 1] == held[0, 1])[-1])]


@F.pandas_udf(StringType())
def _main_texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield batch.map(main_text)


def extracted(pages: DataFrame) -> DataFrame:
    """Adds ``main_text`` to pages that have ``html``.

    A null or empty page, or one without text, gives an empty string; broken markup is read as far as
    it goes. Pages are read whole, one by one; all other columns stay.
    """
    return pages.withColumn("main_text", _main_texts(F.coalesce(F.col("html").cast("string"), F.lit(""))))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return (extracted(read(spark, source_dir, "pages"))
            .select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")))
