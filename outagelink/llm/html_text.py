"""Main text of web pages with a recurrent labeller of text blocks.

A page becomes the sequence of its text blocks.  Each is described by the tags
around it with their classes, by its words and by a few numbers, and a
bidirectional LSTM in numpy reads the whole sequence before it tells main text
from menus, notices, adverts, comments and other surroundings.

It is trained when it is needed, on pages put together from texts of the given
pages: main text and surroundings in many layouts, some with telling tags or
class names and some without, so that order and wording have to count as well.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from functools import reduce
from html.parser import HTMLParser
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import map_batches

TRAINING_PAGES = 200
LAYOUTS = 1500
HIDDEN = 16
PATHS, WORDS, NUMBERS = 96, 48, 7
SIZE = PATHS + WORDS + NUMBERS

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_INLINE |= frozenset("""annotation annotation-xml maction math menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo mover mpadded mphantom mprescripts
    mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics""".split())
_INLINE |= frozenset("data noscript picture rb rp rt rtc ruby script style svg template".split())
_HIDDEN = frozenset("script style noscript template title textarea select object svg iframe".split())
# Elements that end an open one of the same line, as their end tags may be left out.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_HOLDS = frozenset("ul ol dl table body html div article section main aside nav header footer td form".split())


# Where an element stands: bits for the names of all elements around it, their number and the last tag.
Path = tuple[int, int, str]
TOP: Path = (0, 0, "")
_names: dict[str, int] = {}
_paths: dict[int, np.ndarray] = {}
_words: dict[str, int] = {}


def _bit(name: str) -> int:
    return 1 << zlib.crc32(name.encode()) % PATHS


def within(path: Path, element: str) -> Path:
    """The path of an element, written as its tag and class names, inside ``path``."""
    if element not in _names:
        if len(_names) > 50_000:
            _names.clear()
        _names[element] = reduce(or_, (_bit(w) for w in re.split(r"[^a-z0-9]+", element) if w), 0)
    return path[0] | _names[element], path[1] + 1, element.split()[0]


def _path_vector(path: Path) -> np.ndarray:
    bits = path[0] | (_bit("last " + path[2]) if path[1] else 0)
    if bits not in _paths:
        if len(_paths) > 50_000:
            _paths.clear()
        _paths[bits] = np.array([bits >> k & 1 for k in range(PATHS)], np.float32)
    return _paths[bits]


class _Blocks(HTMLParser):
    """Collects (path, text, share of text in links) for each block of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Path]] = []
        self.times_open: Counter[str] = Counter()
        self.hidden = self.links = 0
        self.text: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[Path, str, float]] = []

    def finish(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self._path(), text, min(1.0, self.linked / len(text))))
        self.text, self.linked = [], 0

    def _path(self) -> Path:
        return self.open[-1][1] if self.open else TOP

    def _pop(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.times_open[tag] -= 1
            self.hidden -= tag in _HIDDEN
            self.links -= tag == "a"
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag not in _INLINE:
            self.finish()
            ends = _ENDS.get(tag, ()) + ("p",)
            for at in range(len(self.open) - 1, -1, -1) if any(self.times_open[e] for e in ends) else ():
                if self.open[at][0] in ends:
                    self._pop(at)
                    break
                if self.open[at][0] in _HOLDS:
                    break
        if tag in _VOID:
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        self.open.append((tag, self._path() if tag in _INLINE else within(self._path(), f"{tag} {names.lower()}")))
        self.times_open[tag] += 1
        self.hidden += tag in _HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self.finish()
        for at in range(len(self.open) - 1, -1, -1) if self.times_open[tag] else ():
            if self.open[at][0] == tag:
                return self._pop(at)

    def parse_marked_section(self, i, report=1):
        """``<![`` begins a comment that ends with the next ``>``, as in browsers."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked += len(data.strip())


def blocks(html: str | None) -> list[tuple[Path, str, float]]:
    """The text blocks of a page in order, with white space made single and references decoded."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.finish()
    return parser.blocks


def describe(page: list) -> np.ndarray:
    """One row of numbers for each block."""
    out = np.zeros((len(page), SIZE), np.float32)
    if len(_words) > 500_000:
        _words.clear()
    for k, (path, text, linked) in enumerate(page):
        words = text.lower().split()
        for w in set(words).difference(_words):
            _words[w] = zlib.crc32(w.encode()) % WORDS
        out[k, :PATHS] = _path_vector(path)
        out[k, PATHS : PATHS + WORDS] = np.sqrt(np.bincount([_words[w] for w in words], minlength=WORDS) / len(words))
        marks = text.count(".") + text.count(",")
        out[k, PATHS + WORDS :] = (np.log1p(len(text)) / 5, linked, min(1, marks / len(words)), k / len(page), (len(page) - k) / len(page),
                                   path[1] / 10, text[-1] in ".!?")
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Labeller:
    """A bidirectional LSTM over block vectors with one output for each block."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        make = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.w = {f"{name}{way}": make(*shape) for way in "fb" for name, shape in (("x", (SIZE, 4 * HIDDEN)), ("h", (HIDDEN, 4 * HIDDEN)))}
        self.w |= {f"c{way}": np.repeat(np.float32([0, 1, 0, 0]), HIDDEN) for way in "fb"}
        self.w |= {"out": make(2 * HIDDEN + SIZE, 1), "bias": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Outputs (pages, blocks, HIDDEN) in one direction, and what the way back needs."""
        n, t, _ = x.shape
        given = x @ self.w["x" + way] + self.w["c" + way]
        h = c = np.zeros((n, HIDDEN), np.float32)
        out, kept = np.zeros((n, t, HIDDEN), np.float32), []
        for k in range(t) if way == "f" else range(t - 1, -1, -1):
            gates = given[:, k] + h @ self.w["h" + way]
            i, f, o = (_sigmoid(gates[:, j * HIDDEN : (j + 1) * HIDDEN]) for j in range(3))
            g, m = np.tanh(gates[:, 3 * HIDDEN :]), mask[:, k : k + 1]
            new = (f * c + i * g) * m
            kept.append((k, i, f, o, g, c, new, h, m))
            c, h = new, o * np.tanh(new) * m
            out[:, k] = h
        return out, kept

    def odds(self, x: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        ahead, back = self._read(x, mask, "f"), self._read(x, mask, "b")
        both = np.concatenate([ahead[0], back[0], x], axis=2)
        if keep is not None:
            keep += [both, ahead[1], back[1]]
        return (both @ self.w["out"])[:, :, 0] + self.w["bias"]

    def slopes(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Derivatives of the mean log loss, by going back through both directions."""
        keep: list = []
        wrong = ((_sigmoid(self.odds(x, mask, keep)) - y) * mask / mask.sum())[:, :, None]
        both, *ways = keep
        out = {"out": (both * wrong).sum(axis=(0, 1))[:, None], "bias": wrong.sum().reshape(1)}
        for side, (way, kept) in enumerate(zip("fb", ways)):
            above = wrong * self.w["out"][side * HIDDEN : (side + 1) * HIDDEN, 0]
            into = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            by_state = np.zeros_like(self.w["h" + way])
            dh = dc = np.zeros((len(x), HIDDEN), np.float32)
            for k, i, f, o, g, before, c, h, m in reversed(kept):
                dh = (dh + above[:, k]) * m
                bent = np.tanh(c)
                dc = (dc + dh * o * (1 - bent**2)) * m
                d = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                into[:, k] = d
                by_state += h.T @ d
                dh, dc = d @ self.w["h" + way].T, dc * f
            out |= {"x" + way: np.tensordot(x, into, ((0, 1), (0, 1))), "h" + way: by_state, "c" + way: into.sum(axis=(0, 1))}
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 8, rate: float = 0.01) -> None:
        """Adam over batches of pages of similar length."""
        one, two, step = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2)), None, 0
        one, two = one
        rng, order = random.Random(1), sorted(range(len(pages)), key=lambda k: len(pages[k]))
        batches = [order[i : i + 32] for i in range(0, len(order), 32)]
        for _ in range(rounds):
            rng.shuffle(batches)
            for batch in batches:
                step += 1
                x, mask = padded([pages[k] for k in batch])
                y = padded([labels[k][:, None] for k in batch])[0][:, :, 0]
                for k, d in self.slopes(x, mask, y).items():
                    one[k] = 0.9 * one[k] + 0.1 * d
                    two[k] = 0.99 * two[k] + 0.01 * d * d
                    self.w[k] = (self.w[k] - rate * one[k] / (1 - 0.9**step) / (np.sqrt(two[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    def main_text(self, pages: list[list]) -> list[str]:
        """The main text of each page, blocks apart by an empty line."""
        out = [""] * len(pages)
        order = sorted((k for k in range(len(pages)) if pages[k]), key=lambda k: len(pages[k]))
        while order:
            longest = len(pages[order[-1]])
            some = [order.pop() for _ in range(min(len(order), max(1, 20_000 // longest)))]
            odds = self.odds(*padded([describe(pages[k]) for k in some]))
            for row, k in zip(odds, some):
                out[k] = "\n\n".join(text for (_, text, _), o in zip(pages[k], row) if o > 0)
        return out


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of one array, filled up with zeros, and a mask of what is real."""
    x = np.zeros((len(rows), max(map(len, rows)), rows[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for k, r in enumerate(rows):
        x[k, : len(r)], mask[k, : len(r)] = r, 1
    return x, mask


# Elements that hold main text and surroundings in the layouts that the labeller learns from.
_MAIN = ["article", "main", "article.post", "div.content", "div.article-body", "div.entry-content", "div.post", "section.story", "div.text", "div", "div.page"]
_AROUND = ["nav", "header", "footer", "aside", "div.menu", "div.sidebar", "div.ad", "div.advert", "div.banner", "div.cookie-notice", "div.comments", "section.comments",
           "div.related", "div.share", "form", "form.newsletter", "div.breadcrumb", "div.footer", "div.promo", "div", "ul.nav", "div.widget", "p.copyright", "div.notice"]


def _layout(rng: random.Random, texts: list[str]) -> tuple[list, np.ndarray]:
    """A made-up page as blocks with their labels; its texts come from real pages."""
    name = lambda x: x.replace(".", " ")
    outer = ("html", "body", *(["div wrap"] if rng.random() < 0.3 else []))
    page: list = []

    def around(n: int, inside: tuple[str, ...] = ()) -> None:
        for _ in range(n):
            box = (*outer, *inside, name(rng.choice(_AROUND)))
            if rng.random() < 0.5:  # links or fields
                inner, linked = rng.choice([("ul", "li"), ("ul", "li"), (), ("div",)]), rng.choice([1.0, 1.0, 0.0])
                for _ in range(rng.randint(1, 8)):
                    page.append(((*box, *inner), " ".join(rng.choice(texts).split()[: rng.randint(1, 3)]), linked, 0))
            else:
                for _ in range(rng.randint(1, 3)):
                    words = rng.choice(texts).split()
                    page.append(((*box, *rng.choice([("p",), (), ("div",)])), " ".join(words[: rng.randint(2, 40)]), rng.choice([0.0, 0.0, 0.4]), 0))

    around(rng.randint(0, 4))
    box = (*outer, name(rng.choice(_MAIN[:3] if rng.random() < 0.5 else _MAIN)))
    if rng.random() < 0.8:
        page.append(((*box, rng.choice(["h1", "h2"])), rng.choice(texts)[:60], 0.0, 1))
    for k in range(rng.choice([1, 2, 4, 8, 16])):
        text = rng.choice(texts)
        text = " ".join(text.split()[: rng.randint(1, 5)]) + "." if rng.random() < 0.15 else text
        page.append(((*box, rng.choice(["p", "p", "p", "p", "li", "h2", "blockquote", "p"])), text, 0.0, 1))
        if rng.random() < 0.04:
            around(1, box[len(outer) :])
    around(rng.randint(0, 4))
    page = [b for b in page if b[1]]
    return [(reduce(within, path, TOP), text, linked) for path, text, linked, _ in page], np.array([b[3] for b in page], np.float32)


def train_labeller(pages: DataFrame, html_col: str = "html") -> Labeller:
    """A labeller trained on LAYOUTS layouts with texts from about TRAINING_PAGES pages, chosen by a hash."""
    html = pages.select(F.col(html_col).cast("string").alias("html")).where("html != ''")
    share = int(min(1.0, TRAINING_PAGES / max(html.count(), 1)) * (1 << 20))
    chosen = html.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < share)
    texts = sorted({text[:2000] for r in chosen.toLocalIterator() for _, text, _ in blocks(r[0]) if len(text.split()) > 4})
    rng, model = random.Random(7), Labeller()
    made = [_layout(rng, texts or ["No text was found on any page."]) for _ in range(LAYOUTS)]
    made = [m for m in made if m[0]]
    model.fit([describe(m[0]) for m in made], [m[1] for m in made])
    return model


def extract_main_text(pages: DataFrame, model: Labeller, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """(id, text) for each row: the page's main text, its blocks in order and apart by two line feeds.

    Null and empty pages and those without main text have an empty one."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def task(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                some = batch.slice(i, 500)
                texts = shared.value.main_text([blocks(h) for h in some.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(texts, pa.string()), *some.columns[2:]], some.schema.names[:1] + ["text"] + some.schema.names[2:])

    kind = pages.schema[id_col].dataType.simpleString()
    others = [c for c in ("url",) if c in pages.columns]
    rows = pages.select(id_col, F.col(html_col).cast("string").alias("_html"), *[F.col(c).cast("string") for c in others])
    return map_batches(rows, task, f"`{id_col}` {kind}, text string" + "".join(f", {c} string" for c in others))
