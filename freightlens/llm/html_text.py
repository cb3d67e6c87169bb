"""Main text of web pages by text-to-tag ratios.

The standard library's parser streams a page's tags and text, which are cut into lines at
block-level tags. Lines in menus, footers, forms, comments and the like are set aside by tag
name or by their class, id and role, unless the element so named holds the page's main article
or nearly all of its text. The others get the ratio of their text to
their tags; the ratios are smoothed with a Gaussian, and lines above one standard deviation
mark where the content is. The region that holds these lines is returned whole, so that its
headings and short paragraphs stay. Unless that is a marked article, lines elsewhere on the page
stay too, except those made of links: a title or a short section often stands outside.

A form that holds the page's paragraphs is the page itself, and a menu that was never closed ends
where text begins.

A null or empty page, or one without content, gives an empty text. An empty table gives an empty
result.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.sources.tables import read_table

# Elements without an end tag.
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())

# Elements that start a new line of text.
LINE_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot "
    "th thead title tr ul".split()
)

# Elements that can hold a region of the page.
REGION_TAGS = set("html body main article section div table tbody tr td blockquote center".split())

# Elements whose text is never part of the article.
ASIDE_TAGS = set(
    "aside button datalist dialog footer head iframe menu nav noscript object script select style svg template "
    "textarea title".split()
)

# Names in class, id or role that mark what is not part of the article.
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo promoted recommended related replies reply respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)

# Words that may stand beside those in a name, as in "site-footer"; "has-sidebar" names something else.
PLACE_WORDS = set(
    "area bar block bottom box container inner left list main outer page primary reader readers right secondary "
    "section site slot top unit user users visitor visitors wrap wrapper zone".split()
)

# Elements that don't stand in a menu, so a menu still open there has ended.
TEXT_TAGS = set("article footer h1 main p section".split())

# Page headers, unless they stand inside the article.
HEADER_WORDS = {"header", "masthead"}

# Share of the page's text from which an element is the page itself, whatever its name.
WHOLE_PAGE = 0.8

_DROPPED = -1
_SIGMA = 1.0
_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / _SIGMA) ** 2)
_KERNEL /= _KERNEL.sum()


class _Lines(HTMLParser):
    """Collects the page's lines: text, number of tags, and the regions around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []  # tag, region number, mark
        self.regions: list[tuple[str, int]] = [("page", -1)]  # tag and parent of each region
        self.marks = [0]  # the mark around each element set aside by name; 0 is the page
        self.articles: list[tuple[int, int]] = []  # region and mark
        self.pieces: list[tuple[list[tuple[str, int]], int, int, int]] = []  # text with marks, tags, region, linked
        self.text: list[tuple[str, int]] = []
        self.tags = 0
        self.in_link = False
        self.linked = 0  # characters of the line that stand in links
        self.forms: dict[int, bool] = {}  # mark of each form, and whether it holds a paragraph

    def end_line(self):
        if any(text.strip() for text, _ in self.text):
            self.pieces.append((self.text, self.tags, self.open[-1][1] if self.open else 0, self.linked))
        self.text, self.tags, self.linked = [], 0, 0

    def around(self, mark: int) -> set[int]:
        """The mark and those around it."""
        found = {0}
        while mark:
            found.add(mark)
            mark = self.marks[mark]
        return found

    def lines(self) -> list[tuple[str, int, int, bool]]:
        """Text, number of tags and region of each line that is not set aside, and whether it is made of links."""
        kept = {0}
        if len(self.marks) > 1:
            by_region, by_mark = [0] * len(self.regions), [0] * len(self.marks)
            for pieces, _, region, _ in self.pieces:
                for text, mark in pieces:
                    by_region[region] += len(text.strip())
                    by_mark[mark] += len(text.strip())
            for sizes, parents in ((by_region, [parent for _, parent in self.regions]), (by_mark, self.marks)):
                for i in range(len(sizes) - 1, 0, -1):  # parents have smaller numbers
                    sizes[parents[i]] += sizes[i]
            if self.articles and all(mark for _, mark in self.articles):
                kept = self.around(max(self.articles, key=lambda article: by_region[article[0]])[1])
            elif not self.articles:
                whole = (i for i, size in enumerate(by_mark) if size >= WHOLE_PAGE * by_mark[0])
                kept.update(i for i in whole if self.forms.get(i, True))
        lines = []
        for pieces, tags, region, linked in self.pieces:
            text = " ".join("".join(text for text, mark in pieces if mark in kept).split())
            if text:
                lines.append((text, tags, region, linked > len(text) / 2))
        return lines

    def mark(self, tag, attrs, outer: int) -> int:
        """The mark of an element inside one marked ``outer``."""
        if outer == _DROPPED or tag in ASIDE_TAGS:
            return _DROPPED
        if tag in ("html", "body", "main", "article"):
            return outer
        if tag == "form":
            self.marks.append(outer)
            self.forms[len(self.marks) - 1] = False
            return len(self.marks) - 1
        in_article = any(t in ("main", "article") for t, _, _ in self.open)
        if tag in HEADER_WORDS and not in_article or any(name == "hidden" for name, _ in attrs):
            return _DROPPED
        marking = ASIDE_WORDS if in_article else ASIDE_WORDS | HEADER_WORDS
        for name, value in attrs:
            if name in ("class", "role") or name == "id" and not re.fullmatch("h[1-6]", tag):
                for one in (value or "").split():
                    words = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", one).lower()))
                    if words & marking and words <= marking | PLACE_WORDS:
                        self.marks.append(outer)
                        return len(self.marks) - 1
        return outer

    def handle_starttag(self, tag, attrs):
        if tag in LINE_TAGS:
            self.end_line()
            while self.open and self.open[-1][0] in ("p", "head"):  # these end where the next block starts
                if self.open[-1][0] == "head" and tag == "title":
                    break
                self.open.pop()
            if tag in TEXT_TAGS:
                menus = [i for i, (name, _, _) in enumerate(self.open) if name in ("menu", "nav")]
                del self.open[menus[0] if menus else len(self.open) :]
                if tag == "p" and self.open and (around := self.open[-1][2]) != _DROPPED:
                    self.forms.update((mark, True) for mark in self.around(around) if mark in self.forms)
        elif tag == "br":
            self.text.append((" ", 0))
        elif tag == "a":
            self.in_link = True
        self.tags += 1
        if tag in VOID_TAGS:
            return
        region, outer = self.open[-1][1:] if self.open else (0, 0)
        mark = self.mark(tag, attrs, outer)
        if tag in REGION_TAGS:
            self.regions.append((tag, region))
            region = len(self.regions) - 1
            if tag in ("main", "article") and mark != _DROPPED:
                self.articles.append((region, mark))
        if mark != outer or tag in REGION_TAGS or tag in ASIDE_TAGS or mark and tag in LINE_TAGS:
            self.open.append((tag, region, mark))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in LINE_TAGS:
            self.end_line()
        elif tag == "a":
            self.in_link = False
        self.tags += 1
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        mark = self.open[-1][2] if self.open else 0
        if mark != _DROPPED:
            self.text.append((data, mark))
            self.linked += self.in_link * len(data.strip())


def _content_region(lines: list[tuple[str, int, int, bool]], regions: list[tuple[str, int]]) -> int:
    """The region that holds the lines with a high smoothed ratio of text to tags."""
    ratio = np.array([len(text) / max(tags, 1) for text, tags, _, _ in lines])
    smooth = np.convolve(np.pad(ratio, 3, mode="edge"), _KERNEL, mode="valid")
    content = smooth > min(ratio.std(), smooth.max() / 2)
    of_links = np.array([links for _, _, _, links in lines])
    if (content & ~of_links).any():
        content &= ~of_links
    held = np.zeros(len(regions))
    for (text, _, region, _), chosen in zip(lines, content):
        held[region] += len(text) * chosen
    for region in range(len(regions) - 1, 0, -1):  # parents have smaller numbers
        held[regions[region][1]] += held[region]
    articles = [r for r, (tag, _) in enumerate(regions) if tag in ("article", "main") and held[r] > held[0] / 2]
    if articles:
        return articles[0]
    return max(r for r in range(len(regions)) if held[r] >= 0.95 * held[0])


def main_text(html: str | None) -> str:
    """The article of a page: its lines with single spaces, joined by an empty line."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = page.lines()
    if not lines:
        return ""
    content = _content_region(lines, page.regions)
    anywhere = page.regions[content][0] not in ("article", "main")
    inside = {content}
    for region, (_, parent) in enumerate(page.regions):
        if parent in inside:
            inside.add(region)
    return "\n\n".join(text for text, _, region, links in lines if region in inside or anywhere and not links)


def extract_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the html column replaced by the main text."""
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html_column, text_column)]
    return pages.select(*kept, F.udf(main_text, "string")(F.col(html_column)).alias(text_column))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
