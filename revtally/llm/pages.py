"""Main text of web pages by a linear-chain conditional random field.

A page is a row of leaf blocks: runs of text that no block-level tag divides.
Features are the tags, classes and ids around a block, and simple counts of its
text.  The field scores each block and each pair of neighbours; Viterbi decoding
picks the best labelling of the whole page.

It is trained on pages that label themselves: those whose markup names the main
part (``article`` or ``main``).  At most ``TRAINING_PAGES`` pages of at most
``TRAINING_CHARS`` characters are used, chosen by hash.  Half of them hide those
two tags, so that the field also learns what main text looks like without them.
Every page is decoded whole, of whatever length.

A null or empty page has no text.  If no page labels itself, the field is trained
on :func:`usual_pages`, common layouts of div and table tags with filler text.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.llm import frames

TRAINING_PAGES = 400
TRAINING_CHARS = 50_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
_CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())

# Markup that names the main part of a page, and parts that never belong to it.
_MAIN = frozenset({"article", "main"})
_ASIDE = frozenset(
    "nav header footer aside form button select title menu ad ads advert adverts advertisement banner comment comments "
    "cookie newsletter notice promo related share sidebar social sponsored".split()
)


@dataclass
class Block:
    """A run of text, the names of the blocks around it, and those of the nearest one."""

    text: str
    names: frozenset[str]
    nearest: frozenset[str]
    linked: float


def blocks(page: str) -> Iterator[Block]:
    """The leaf blocks of a page in order, with white space made single.

    An open tag shares the names of the blocks around it unless it adds some, so
    deep nesting costs no more than the tags and names themselves.
    """
    none: frozenset[str] = frozenset()
    around: list[tuple[str, frozenset[str], frozenset[str]]] = []
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = 0

    def finished() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, names, nearest = around[-1] if around else ("", none, none)
            yield Block(text, names, nearest, linked / max(sum(map(len, parts)), 1))

    def close(tag: str) -> None:
        last = ""
        while last != tag:
            last = around.pop()[0]
            opened[last] -= 1

    for m in _TOKEN.finditer(page):
        if m["text"]:
            parts.append(m["text"])
            linked += len(m["text"]) if opened["a"] else 0
            continue
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag not in _INLINE:
            yield from finished()
            parts, linked = [], 0
        if m["end"]:
            if opened[tag]:
                close(tag)
        elif tag not in _VOID:
            if tag in _CLOSES_ITSELF and any(t == tag for t, _, _ in around[-3:]):
                close(tag)
            _, names, nearest = around[-1] if around else ("", none, none)
            if tag not in _INLINE:
                words = " ".join(a or b or c for a, b, c in _NAMES.findall(m["more"])).lower()
                nearest = frozenset([tag, *re.split(r"[^a-z]+", words)]) - {""}
                names = names if nearest <= names else names | nearest
            around.append((tag, names, nearest))
            opened[tag] += 1
    yield from finished()


def features(page: Sequence[Block], hidden: frozenset[str] = frozenset()) -> list[list[str]]:
    """The features of each block; names in ``hidden`` are left out."""
    out = []
    for i, b in enumerate(page):
        text, size = b.text, len(b.text)
        found = [f"in {n}" for n in b.names - hidden]
        found += [f"at {n}" for n in b.nearest - hidden]
        found += [
            "any", f"size {min(size.bit_length(), 10)}", f"linked {round(b.linked * 4)}", f"ends {text[-1] in '.!?…'}",
            f"commas {min(text.count(','), 3)}", f"sign {text[0] in '©®|»'}", f"first {i == 0}", f"last {i == len(page) - 1}",
        ]
        out.append(found)
    return out


def labels(page: Sequence[Block]) -> list[int]:
    """1 for blocks that the markup places in the main part, else 0."""
    return [int(bool(b.names & _MAIN) and not b.names & _ASIDE) for b in page]


@dataclass
class PageField:
    """Scores label 1 against 0 for each feature, and ``steps[a][b]`` for label ``b`` after ``a``."""

    weights: dict[str, float] = field(default_factory=dict)
    steps: tuple[tuple[float, float], tuple[float, float]] = ((0.0, 0.0), (0.0, 0.0))

    def _scores(self, page: list[list[str]]) -> list[float]:
        return [sum(self.weights.get(f, 0.0) for f in found) for found in page]

    def decode(self, page: list[list[str]]) -> list[int]:
        """The best labelling (Viterbi); ties go to label 1."""
        best, back = [0.0, 0.0], []
        for i, score in enumerate(self._scores(page)):
            came = [max((1, 0), key=lambda a, b=b: best[a] + self.steps[a][b]) if i else b for b in (0, 1)]
            best = [best[a] + (self.steps[a][b] if i else 0.0) + b * score for b, a in enumerate(came)]
            back.append(came)
        out = []
        at = int(best[1] >= best[0])
        for came in reversed(back):
            out.append(at)
            at = came[at]
        return out[::-1]

    def chances(self, page: list[list[str]]) -> tuple[list[float], list[list[list[float]]]]:
        """The probability of label 1 for each block, and of each pair of labels for neighbours."""
        local = [(1.0, math.exp(max(-30.0, min(30.0, s)))) for s in self._scores(page)]
        step = [[math.exp(x) for x in row] for row in self.steps]
        ahead, behind = [_share(local[0])], [(1.0, 1.0)]
        for now in local[1:]:
            ahead.append(_share([now[b] * sum(ahead[-1][a] * step[a][b] for a in (0, 1)) for b in (0, 1)]))
        for now in reversed(local[1:]):
            behind.append(_share([sum(step[a][b] * now[b] * behind[-1][b] for b in (0, 1)) for a in (0, 1)]))
        behind.reverse()
        each = [_share([f[b] * g[b] for b in (0, 1)])[1] for f, g in zip(ahead, behind)]
        pairs = []
        for i in range(1, len(local)):
            flat = _share([ahead[i - 1][a] * step[a][b] * local[i][b] * behind[i][b] for a in (0, 1) for b in (0, 1)])
            pairs.append([flat[:2], flat[2:]])
        return each, pairs


def _share(values: Sequence[float]) -> list[float]:
    total = sum(values)
    return [v / total for v in values]


def train(pages: Iterable[tuple[list[list[str]], list[int]]], passes: int = 8, rate: float = 0.3) -> PageField:
    """Maximises the likelihood of the labels by gradient steps that shrink with each feature's use."""
    pages = [p for p in pages if p[1]]
    weights: dict[str, float] = defaultdict(float)
    used: dict[object, float] = defaultdict(lambda: 1e-6)
    steps = [[0.0, 0.0], [0.0, 0.0]]

    def move(key: object, gradient: float) -> float:
        used[key] += gradient * gradient
        return rate * gradient / math.sqrt(used[key])

    for _ in range(passes):
        for found, wanted in pages:
            each, pairs = PageField(weights, steps).chances(found)
            for names, p, want in zip(found, each, wanted):
                for name in names:
                    weights[name] += move(name, want - p - 1e-4 * weights[name])
            for p, a, b in zip(pairs, wanted, wanted[1:]):
                for x in (0, 1):
                    for y in (0, 1):
                        steps[x][y] += move((x, y), float((x, y) == (a, b)) - p[x][y])
    return PageField(dict(weights), tuple(map(tuple, steps)))


def labelled(pages: Iterable[str]) -> Iterator[tuple[list[list[str]], list[int]]]:
    """Features and labels of pages that name their main part; every other page hides those names."""
    for i, page in enumerate(pages):
        found = list(blocks(page))
        yield features(found, _MAIN if i % 2 else frozenset()), labels(found)


def usual_pages(count: int = 120) -> Iterator[str]:
    """Pages of common layouts whose main part is marked; their words are filler, as only the shape of a text counts."""
    rng = random.Random(1)

    def words(low: int, high: int) -> str:
        return " ".join("word" + "s" * rng.randint(0, 5) for _ in range(rng.randint(low, high))).capitalize()

    def prose(low: int, high: int) -> str:
        return " ".join(words(6, 20).replace(" ", rng.choice([" ", ", "]), 1) + "." for _ in range(rng.randint(low, high)))

    for i in range(count):
        cell, row = (("td", "tr"), ("div", "div"))[i % 2]
        named = i % 4 > 1
        part = lambda names, inner: f"<{cell}{f' class={rng.choice(names.split())}' if named else ''}>{inner}</{cell}>"
        item = rng.choice(["li", "p", "div"])
        menu = lambda: "".join(f"<{item}><a href=x>{words(1, 4)}</a></{item}>" for _ in range(rng.randint(3, 9)))
        head = rng.choice(["h1", "h2", "p"])
        body = "".join(f"<p>{prose(1, 6)}</p>" for _ in range(rng.randint(2, 9)))
        main = f"<article>{part('content text post entry body story', f'<{head}>{words(3, 9)}</{head}>{body}')}</article>"
        notice = part("ad promo sponsored", words(2, 9) + rng.choice(["", "!"]))
        replies = part("comments", f"<p>{prose(1, 2)}</p>" * rng.randint(1, 3)) if named else ""
        last = part("footer copyright bottom", rng.choice(["&copy; ", "Copyright "]) + words(2, 8) + rng.choice(["", "."]))
        rows = [part("menu nav top", menu()), main, rng.choice(["", part("sidebar links", menu())]), notice, replies, last]
        inner = "".join(f"<{row}>{x}</{row}>" for x in rows if x)
        yield f"<html><title>{words(3, 9)}</title><body>{f'<table>{inner}</table>' if cell == 'td' else inner}</body></html>"


def _usual_field() -> PageField:
    found = [list(blocks(page)) for page in usual_pages()]
    return train((features(page, _MAIN), labels(page)) for page in found)


def fit(pages: DataFrame) -> PageField:
    """The field of ``pages (html)``, trained on a bounded sample."""
    usable = pages.where((F.length("html") <= TRAINING_CHARS) & F.col("html").rlike(r"(?i)<(article|main)\b"))
    # Hashes choose the pages, so that only chosen pages reach the driver, and copies once.
    ranked = usable.select("html", F.xxhash64("html").alias("hash"))
    last = ranked.select("hash").distinct().orderBy("hash").limit(TRAINING_PAGES).agg(F.max("hash")).first()[0]
    sample = ranked.where(F.col("hash") <= F.lit(last).cast("bigint")).distinct().collect()
    if not sample:
        return _usual_field()
    return train(labelled(r.html for r in sorted(sample, key=lambda r: (r.hash, r.html))))


def main_text(page: str, model: PageField) -> str:
    """The blocks of the main part, joined by single spaces."""
    found = list(blocks(page))
    return " ".join(b.text for b, chosen in zip(found, model.decode(features(found))) if chosen)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page: ``(page_id, url, text, n_chars)``."""
    pages = frames.table(spark, base_dir, "pages", "page_id", "url", "html")
    model = fit(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "", model) for h in batch.column(2)]
            columns = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["page_id", "url", "text", "n_chars"])

    return pages.mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
