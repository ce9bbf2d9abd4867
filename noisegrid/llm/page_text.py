"""Main text of web pages, found with a graphical model over the tree of elements.

Every element is a *frame* (holds both kinds of parts), *main* text or *other* matter such as
menus and notices. What an element looks like speaks for its kind, and so do the kinds of its
parent and children. Messages go up the tree and down again (sum-product), which gives each
element its exact probabilities in the light of the whole page. All tables of the model are
counted from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("frame", "main", "other")
#: Elements without content, and elements whose text stands on its own line.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(("address article aside blockquote body br button center dd details dialog div dl dt fieldset "
                    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol option p pre "
                    "section select summary table tbody td textarea tfoot th thead title tr ul").split())
#: Elements that end when another of them begins beside them.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("article div main ol p section table td ul".split())
NAME = re.compile(r"[a-z]+")

#: Pages made up for training. ``data-kind`` labels an element and all below it that has no
#: label of its own.
PARAGRAPHS = "<p>A sentence of the <a href=x>story</a>.</p><p>And <b>another</b> one.</p>" * 6
LABELLED_PAGES = (
    '<html data-kind=frame><head data-kind=other><title>T</title><style>a</style><script>b</script></head><body>'
    '<header data-kind=other class="site-header"><a href=a>Site</a><p>Motto of the site</p></header>'
    '<nav data-kind=other><ul><li><a href=a>Home</a></li><li><a href=b>News</a></li></ul></nav>'
    '<main><article data-kind=main><header><h1>Title</h1><p>By someone</p></header><p>Some text with a <a href=c>link</a> and <b>more</b>.</p>'
    '<h2>Part</h2>' + PARAGRAPHS + '<ul><li>One point</li><li>Two points</li></ul><blockquote>Said so</blockquote>'
    '<figure><img><figcaption>Picture</figcaption></figure><div data-kind=other class="ad">Buy this</div><p>End of <i>it</i>.</p></article></main>'
    '<aside data-kind=other class="sidebar"><h3>More</h3><ul><li><a href=d>Read</a></li></ul></aside>'
    '<footer data-kind=other><p>All rights reserved</p></footer></body></html>',
    '<html data-kind=frame><head data-kind=other><meta><title>T</title><noscript>c</noscript></head><body>'
    '<div data-kind=other class="cookie-notice banner" role="alert"><p>We use cookies</p><button>Accept</button></div>'
    '<div data-kind=other class="menu navigation" role="navigation"><a href=a>Start</a><a href=b>Shop</a></div><div class="container wrapper">'
    '<div data-kind=main class="content post article-body" id="content"><h1>Title</h1>' + PARAGRAPHS + '<p>And <em>more</em> text.</p>'
    '<table><tr><td>Cell</td><td>Cell</td></tr></table><pre>code <code>x</code></pre>'
    '<form data-kind=other class="newsletter subscribe"><label>Mail</label><input><button>Send</button></form><section><h3>Part</h3><p>Text</p><div>Text</div></section></div>'
    '<section data-kind=other class="comments" id="comments"><h2>Comments</h2><div class="comment"><p>I liked this</p></div><article class="comment"><p>Me too</p></article></section>'
    '<div data-kind=other class="sidebar widget related"><p>Read next</p></div></div>'
    '<div data-kind=other class="footer copyright" id="footer"><p>Imprint</p></div></body></html>',
    '<html data-kind=frame><body><div data-kind=other class="advert ads sponsored promo"><p>Offer</p></div><div>'
    '<h1 data-kind=main>Title</h1><p data-kind=main>Plain text <span>of</span> a <strong>page</strong><br>without frames.</p><p data-kind=main>More</p><ol data-kind=main><li>Step</li></ol></div>'
    '<ul data-kind=other class="share social breadcrumb pagination tags"><li><a href=x>Share</a></li></ul>'
    '<dialog data-kind=other class="modal popup consent"><p>Sign in</p></dialog><select data-kind=other><option>One</option></select>'
    '<iframe data-kind=other>x</iframe><template data-kind=other><p>x</p></template><svg data-kind=other><text>x</text></svg></body></html>',
    '<html data-kind=frame><head data-kind=other><title>T</title></head><body><article data-kind=main class="story entry"><h1>Title</h1>' + PARAGRAPHS + '</article></body></html>',
    *2 * ('<html data-kind=frame><body><main><article data-kind=main><header><h1>Title</h1></header>' + PARAGRAPHS + '<aside data-kind=other class="ad">Buy</aside>'
         '<div data-kind=other class="share">Share</div><form data-kind=other>Mail<input></form><nav data-kind=other>Next</nav><div data-kind=other class="notice">Note</div>'
         '<div data-kind=other class="ad">Buy</div><div data-kind=other class="comments">Comments</div><footer data-kind=other>Tags</footer></article></main></body></html>',),
    '<html data-kind=frame><body>' + PARAGRAPHS.replace("<p>", "<p data-kind=main>") + '</body></html>',
    # Short articles with controls, styles and scripts between their paragraphs.
    *9 * ('<html data-kind=frame><body><article data-kind=main><p>A sentence<button data-kind=other>Share</button></p><style data-kind=other>a</style>'
          '<p>And one more.</p><script data-kind=other>b</script><p>End.</p></article></body></html>',
          '<html data-kind=frame><body><div data-kind=main><p>A sentence.</p><p>End.</p></div></body></html>'),
    # Menus and articles whose names say nothing.
    *3 * ('<html data-kind=frame><body><div data-kind=other><a href=a>Home</a> <a href=b>News</a></div><div data-kind=main><h1>Title</h1><p>A sentence.</p>'
          '<p>With a <a href=x>link</a> in it.</p></div><div data-kind=other><a href=c>Imprint</a></div></body></html>',),
    # What readers wrote, in elements that otherwise hold articles.
    *2 * ('<html data-kind=frame><body><article data-kind=main><h1>Title</h1><p>Some text.</p></article>'
          '<section data-kind=other class="comments reactions responses discussion replies" id="comments"><h2>Reactions</h2><article><p>Good</p></article>'
          '<article class="comment reply"><header>Someone</header><p>Not so</p></article><ol><li><article><p>Me too</p></article></li></ol></section></body></html>',),
)


class Tree(HTMLParser):
    """Elements of a page in order: parent, tag, attributes; and its text with the owners."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.attrs = [-1], ["html"], [{}]
        self.text: list[tuple[int, str]] = []
        self.open = [0]
        self.feed(html)
        self.close()
        self.linked = self._linked()

    def _linked(self) -> list[float]:
        """Share of each element's text that lies in links; -1 without text."""
        chars, in_links = [0] * len(self.tag), [0] * len(self.tag)
        for i, text in self.text:
            chars[i] += len(text.strip())
        for i in range(len(self.tag) - 1, 0, -1):
            in_links[i] = chars[i] if self.tag[i] == "a" else in_links[i]
            chars[self.parent[i]] += chars[i]
            in_links[self.parent[i]] += in_links[i]
        return [n / all_of if all_of else -1.0 for n, all_of in zip(in_links, chars)]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "html":
            self.attrs[0] |= dict(attrs)
            return
        if tag in BLOCKS and tag != "br":
            self._end({"p"}, {"p", "b", "i", "em", "strong", "span", "a", "u", "font", "small"})
        if tag in SIBLINGS:
            self._end(SIBLINGS[tag], set(self.tag) - {"ul", "ol", "dl", "table", "tbody", "thead", "select"})
        self.parent.append(self.open[-1])
        self.tag.append(tag)
        self.attrs.append(dict(attrs))
        if tag in BLOCKS:
            self.text.append((len(self.tag) - 1, " "))
        if tag not in VOID:
            self.open.append(len(self.tag) - 1)

    def _end(self, tags: set[str], through: set[str]) -> None:
        """Close the innermost open element of ``tags`` if only ``through`` lies above it."""
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.tag[self.open[i]]
            if tag in tags:
                self.text.append((self.open[i], " "))
                del self.open[i:]
                return
            if tag not in through:
                return

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.tag[self.open[i]] == tag:
                if tag in BLOCKS:
                    self.text.append((self.open[i], " "))
                del self.open[i:]
                return

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![...`` is no declaration that pages have; browsers take it for a comment."""
        return self.parse_bogus_comment(i, 0)

    def handle_data(self, data: str) -> None:
        self.text.append((self.open[-1], data))

    def looks(self, i: int) -> list[str]:
        """What speaks for the kind of element ``i``: its tag, the words of its names, and for a
        container whether it is mostly links."""
        named = " ".join(str(self.attrs[i].get(a) or "") for a in ("class", "id", "role")).lower()
        links = ["links" if self.linked[i] > 0.6 else "text"] if self.tag[i] in CONTAINERS and self.linked[i] >= 0 else []
        return [f"<{self.tag[i]}>", *(f"<{kind}>" for kind in links), *sorted(set(NAME.findall(named)))]


class PageModel:
    """Log-probabilities counted from labelled pages, and the marginals they give."""

    def __init__(self, pages: tuple[str, ...] = LABELLED_PAGES):
        steps, looks, kinds = np.full((3, 3), 0.05), defaultdict(Counter), Counter()
        for page in pages:
            tree, kind = Tree(page), []
            for i, parent in enumerate(tree.parent):
                own = tree.attrs[i].get("data-kind")
                kind.append(KINDS.index(own) if own else kind[parent])
                if i:
                    steps[kind[parent], kind[i]] += 1
                kinds[kind[i]] += 1
                for look in tree.looks(i):
                    looks[look][kind[i]] += 1
        self.steps = np.log(steps / steps.sum(1, keepdims=True))
        self.looks = {k: np.log([(c[i] + 0.1) / (kinds[i] + 0.3) for i in range(3)]) for k, c in looks.items()}

    def marginals(self, tree: Tree) -> np.ndarray:
        """Probability of each kind for every element, given the whole page."""
        n = len(tree.tag)
        own = np.zeros((n, 3))
        for i in range(n):
            for look in tree.looks(i):
                own[i] += self.looks.get(look, 0.0)
        own[0] += np.log([0.98, 0.01, 0.01])
        below, message = own.copy(), np.zeros((n, 3))
        for i in range(n - 1, 0, -1):  # children come after their parents
            x = self.steps + below[i]
            top = x.max(1)
            message[i] = top + np.log(np.exp(x - top[:, None]).sum(1))
            below[tree.parent[i]] += message[i]
        full = below.copy()
        for i in range(1, n):
            x = (full[tree.parent[i]] - message[i])[:, None] + self.steps
            top = x.max(0)
            full[i] = below[i] + top + np.log(np.exp(x - top).sum(0))
            full[i] -= full[i].max()
        p = np.exp(full - full.max(1, keepdims=True))
        return p / p.sum(1, keepdims=True)

    def main_text(self, html: str | None) -> str:
        """Text of the elements that most likely aren't other matter, in page order."""
        if not html:
            return ""
        tree = Tree(html)
        main = self.marginals(tree).argmax(1) != KINDS.index("other")  # bare text in a frame counts
        return " ".join("".join(t if main[i] else " " * (tree.tag[i] in BLOCKS) for i, t in tree.text).split())


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages``: the article without what surrounds it.

    Reads ``page_id``, ``url`` and ``html`` (null or empty: no text) and returns ``page_id``,
    ``url``, ``text`` and ``n_chars``. Character references are decoded and runs of white
    space, also between blocks, become one space.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PageModel()
        for batch in batches:
            texts = [model.main_text(h.as_py()).encode("utf-8", "replace") for h in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.binary()).cast(pa.string())], ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long"), "url", "html")
            .mapInArrow(extracted, "page_id long, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))
