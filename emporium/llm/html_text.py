"""Main text of web pages, found by a recurrent labeller of their blocks.

A page is read as a sequence of text blocks. Each block is described by the
hashed tag names, classes and ids on its path, its hashed words and a few
measures. A bidirectional LSTM in numpy reads the whole sequence, so a block is
judged in the context of the page before and after it. The labeller is trained
on layouts put together from the texts of a bounded sample of the pages.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm import words

SAMPLE_PAGES = 200
LAYOUTS = 1200
STEPS = 260
HIDDEN = 24
PATH_SLOTS, WORD_SLOTS = 192, 24
WIDTH = PATH_SLOTS + WORD_SLOTS + 4

# As in browsers, a quote in a tag counts only right after an equals sign.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')|=)*+)>|<[!?][^>]*>|<[/a-zA-Z][^>]*\Z",
    re.S | re.I,
)
#: Where elements end whose content is no text of the page. As in browsers, a
#: drawing also ends where an element of the page begins.
_HIDDEN = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("noscript", "template", "select")} | {
    "svg": re.compile(r"</svg\s*>|(?=<(?:blockquote|body|center|dd|div|dl|dt|h[1-6]|hr|img|li|menu|nobr|ol|p|pre|span|strong|table|ul)[\s/>])", re.I)
}
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where another of the same kind begins.
_CLOSED_BY_NEXT = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


def page_blocks(page: str) -> list[tuple[str, tuple[str, ...], float]]:
    """(text, names on the path, share of linked text) of each text block."""
    blocks: list[tuple[str, tuple[str, ...], float]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                blocks.append((text, tuple(name for _, names in stack for name in names), min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    def pop(index: int) -> None:
        if any(name not in _INLINE for name, _ in stack[index:]):
            close()
        del stack[index:]

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if any(name == "a" for name, _ in stack):
            linked += len(text)

    at = 0
    endless: set[str] = set()
    while token := _TOKEN.search(page, at):
        if token.start() > at:
            add(page[at : token.start()])
        at = token.end()
        if not (name := token[3]):
            continue
        name = name.lower()
        if token[2]:
            for index in range(len(stack) - 1, -1, -1):
                if stack[index][0] == name:
                    pop(index)
                    break
        elif name in _HIDDEN:
            # Without an end, only the tag is skipped.
            if name not in endless and not (name == "svg" and token[4].endswith("/")):
                if end := _HIDDEN[name].search(page, at):
                    at = end.end()
                else:
                    endless.add(name)
        elif name == "br":
            parts.append(" ")
        elif name in _VOID:
            if name not in _INLINE:
                close()
        else:
            if name in _CLOSED_BY_NEXT:
                for index in range(len(stack) - 1, -1, -1):
                    if stack[index][0] in _CLOSED_BY_NEXT[name]:
                        pop(index)
                        break
                    if stack[index][0] in ("ul", "ol", "dl", "table", "div", "article", "section"):
                        break
            if name not in _INLINE:
                close()
            named = [] if name in _INLINE else [name]
            for match in _NAMES.findall(token[4]) if "=" in token[4] else ():
                named += re.findall(r"[a-z]{2,}", re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(match)).lower())
            stack.append((name, tuple(named)))
    if at < len(page):
        add(page[at:])
    close()
    return blocks


def describe_blocks(blocks: list[tuple[str, tuple[str, ...], float]]) -> np.ndarray:
    """One row of numbers for each block."""
    out = np.zeros((len(blocks), WIDTH), np.float32)
    known: dict[tuple[str, ...], np.ndarray] = {}
    for row, (text, path, linked) in enumerate(blocks):
        if (slots := known.get(path)) is None:
            slots = known[path] = np.array([zlib.crc32(name.encode()) % PATH_SLOTS for name in path], int)
        out[row, slots] = 1
        out[row, -4:] = np.log1p(len(text)) / 5, linked, text[-1] in ".!?…", 1
    for part in words.texts(pa.array([text for text, _, _ in blocks], pa.string())):
        slot = part.word_rows() * WORD_SLOTS + (part.word_hashes() % np.uint64(WORD_SLOTS)).astype(np.int64)
        counts = np.bincount(slot, minlength=part.rows * WORD_SLOTS).reshape(part.rows, WORD_SLOTS)
        out[part.first_row : part.first_row + part.rows, PATH_SLOTS : PATH_SLOTS + WORD_SLOTS] = counts / np.maximum(part.word_counts(), 1)[:, None]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(inputs: np.ndarray, there: np.ndarray, w: np.ndarray, u: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states of an LSTM: inputs (steps, rows, width), there (steps, rows, 1)."""
    steps, rows, _ = inputs.shape
    gates = inputs @ w
    hidden = cell = np.zeros((rows, HIDDEN), np.float32)
    out = np.empty((steps, rows, HIDDEN), np.float32)
    for step in range(steps):
        z = gates[step] + hidden @ u
        i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
        g = np.tanh(z[:, 3 * HIDDEN :])
        new = f * cell + i * g
        squashed = np.tanh(new)
        if trace is not None:
            trace.append((i, f, o, g, cell, squashed, hidden))
        hidden, cell = np.where(there[step], o * squashed, hidden), np.where(there[step], new, cell)
        out[step] = hidden
    return out


def _learn(inputs: np.ndarray, there: np.ndarray, u: np.ndarray, trace: list, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of w and u, given those of the hidden states."""
    steps, rows, width = inputs.shape
    slopes = np.zeros((steps, rows, 4 * HIDDEN), np.float32)
    to_u = np.zeros_like(u)
    to_hidden = to_cell = np.zeros((rows, HIDDEN), np.float32)
    for step in reversed(range(steps)):
        i, f, o, g, cell, squashed, before = trace[step]
        total = to_hidden + error[step]
        own = total * there[step]
        d_cell = to_cell * there[step] + own * o * (1 - squashed**2)
        z = np.concatenate([d_cell * g * i * (1 - i), d_cell * cell * f * (1 - f), own * squashed * o * (1 - o), d_cell * i * (1 - g**2)], 1)
        slopes[step] = z
        to_u += before.T @ z
        to_hidden = z @ u.T + total * ~there[step]
        to_cell = d_cell * f + to_cell * ~there[step]
    return inputs.reshape(-1, width).T @ slopes.reshape(-1, 4 * HIDDEN), to_u


@dataclass
class BlockLabeller:
    """Weights: input and recurrent ones forwards, the same backwards, output."""

    weights: list[np.ndarray]

    def __call__(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, the probability that each block is main text."""
        result: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if len(page)), key=lambda i: len(pages[i]))
        while order:
            longest, group = 0, []
            while order and (not group or len(pages[order[0]]) * (len(group) + 1) <= 8192):
                group.append(order.pop(0))
            inputs, there = _padded([pages[i] for i in group])
            wf, uf, wb, ub, wo = self.weights
            states = np.concatenate([_read(inputs, there, wf, uf), _read(inputs[::-1], there[::-1], wb, ub)[::-1]], 2)
            scores = _sigmoid(states @ wo[:-1] + wo[-1])
            for column, i in enumerate(group):
                result[i] = scores[: len(pages[i]), column]
        return result


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    inputs, there = np.zeros((steps, len(pages), WIDTH), np.float32), np.zeros((steps, len(pages), 1), bool)
    for column, page in enumerate(pages):
        inputs[: len(page), column], there[: len(page), column] = page, True
    return inputs, there


#: Elements that hold the main text, and those that hold everything else.
MAIN = (
    "article", "main", "article class=post", "div class=content", "div id=main-content", "div class=post-body", "div class=entry-content",
    "section class=story", "div class=article-body", "div itemprop=articleBody class=text", "td class=content", "div role=main", "div class=page",
)
BEFORE = (
    "header", "nav", "div class=menu", "ul class=nav", "div class=navbar", "div class=breadcrumb", "div class=ad", "div class=banner", "div id=header",
    "div class=cookie-notice", "div class=notice", "div class=advert", "form class=search", "div class=topbar", "div class=sponsored", "div role=navigation",
    "div class=consent", "div class=alert", "div class=ads", "div class=promo", "title",
)
INSIDE = ("aside", "div class=ad", "div class=advert", "div class=share", "div class=related", "div class=newsletter", "form", "figure class=promo", "div class=social", "nav class=toc")
AFTER = (
    "footer", "aside", "div class=sidebar", "div id=footer", "div class=comments", "section id=comments", "div class=comment-list", "form class=subscribe",
    "div class=related", "div class=widget", "aside class=sidebar", "div class=copyright", "div class=pagination", "ol class=comments", "div class=ad", "div class=tags",
    "div id=disqus_thread class=comments", "div id=disqus_thread", "div class=discussion", "section class=responses", "div id=respond", "div class=replies",
    "div class=fb-comments", "div class=reader-comments", "ul class=comment-thread", "small class=copyright", "p class=copyright",
)
#: Names of the elements that hold reader comments.
_COMMENTS = re.compile("comment|disqus|discussion|respon|repl")


def _layout(random: np.random.Generator, texts: list[str]) -> tuple[str, set[str]]:
    """A made-up page from given texts, and which of them are its main text."""
    pick = lambda options: options[int(random.integers(len(options)))]
    used: list[int] = []

    def text(most: int) -> str:
        used.append(0)
        cut = pick(texts).split()[: int(random.integers(1, most))]
        return html.escape(f"{' '.join(cut) or 'text'} x{len(used)}{pick(['.', '.', '', '!'])}")

    def other(kind: str) -> str:
        tag, _, names = kind.partition(" ")
        if _COMMENTS.search(kind) and random.random() < 0.7:
            inner = "".join(f"<{pick(['article class=comment', 'div class=comment', 'li'])}><p>{text(60)}</p></{pick(['article', 'div', 'li'])}>" for _ in range(random.integers(1, 5)))
        elif random.random() < 0.4:
            inner = "<ul>" + "".join(f"<li><a href=x>{text(4)}</a></li>" for _ in range(random.integers(2, 9))) + "</ul>"
        else:
            wrap = pick(["p", "div", "", "", "h3"])
            inner = "".join(f"<{wrap}>{text(30)}</{wrap}>" if wrap else text(20) for _ in range(1 + (wrap != "") * random.integers(0, 3)))
        return f"<{tag} {names}>{inner}</{tag}>"

    some = lambda kinds, most: "".join(other(pick(kinds)) for _ in range(random.integers(0, most + 1)))
    main, inner = [], ""
    for position in range(random.integers(1, 16)):
        tag = pick(["h1", "header><h1"]) if position == 0 else pick(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td", "div"])
        paragraph = text(12 if tag[0] == "h" else 120)
        main.append(html.unescape(paragraph))
        inner += f"<{tag}>{paragraph}</{tag.split('>')[0]}>" + (other(pick(INSIDE)) if random.random() < 0.06 else "")
    tag, _, names = pick(MAIN).partition(" ")
    # Some pages have no element around their main text.
    page = inner if random.random() < 0.15 else f"<{tag} {names}>{inner}</{tag}>"
    page = f"{some(BEFORE, 4)}{page}{some(AFTER, 4)}"
    if random.random() < 0.3:
        page = f"<div class={pick(['wrapper', 'container', 'page', 'site'])}>{page}</div>"
    return f"<html><body>{page}</body></html>", set(main)


def train_labeller(pages: list[str], seed: int = 5) -> BlockLabeller:
    """Train on made-up layouts that hold the texts of ``pages``."""
    random = np.random.default_rng(seed)
    texts = [text for page in pages for text, _, _ in page_blocks(page)] or ["some text"]
    examples = []
    for _ in range(LAYOUTS):
        page, main = _layout(random, texts)
        blocks = page_blocks(page)
        examples.append((describe_blocks(blocks), np.array([text in main for text, _, _ in blocks], np.float32)))
    shape = lambda rows, columns: (random.normal(size=(rows, columns)) * 0.1).astype(np.float32)
    weights = [shape(WIDTH, 4 * HIDDEN), shape(HIDDEN, 4 * HIDDEN), shape(WIDTH, 4 * HIDDEN), shape(HIDDEN, 4 * HIDDEN), shape(2 * HIDDEN + 1, 1)]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        chosen = [examples[i] for i in random.integers(0, LAYOUTS, 48)]
        inputs, there = _padded([x for x, _ in chosen])
        target = np.zeros(there.shape, np.float32)
        for column, (_, label) in enumerate(chosen):
            target[: len(label), column, 0] = label
        wf, uf, wb, ub, wo = weights
        ahead, back = [], []
        states = np.concatenate([_read(inputs, there, wf, uf, ahead), _read(inputs[::-1], there[::-1], wb, ub, back)[::-1]], 2)
        error = (_sigmoid(states @ wo[:-1] + wo[-1]) - target) * there / there.sum()
        to_states = error @ wo[:-1].T
        to_output = np.concatenate([states.reshape(-1, 2 * HIDDEN).T @ error.reshape(-1, 1), error.sum((0, 1))[None]])
        slopes = [*_learn(inputs, there, uf, ahead, to_states[..., :HIDDEN]), *_learn(inputs[::-1], there[::-1], ub, back, to_states[::-1, :, HIDDEN:]), to_output]
        rate = 0.02 * (1 - step / (STEPS + 1))
        for weight, slope, mean, square in zip(weights, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return BlockLabeller(weights)


def extract_text(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """(page_id, url, text) for each row of ``pages``.

    Reads page_id, url and html. The text joins the blocks that the labeller
    takes for main text, in page order, by line feeds; white space inside a
    block is one space, character references are decoded. A null or empty page,
    or one without main text, has an empty text. Without a ``labeller`` one is
    trained on up to ``SAMPLE_PAGES`` pages, those with the smallest hashes, so
    the same table gives the same result.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    if labeller is None:
        sample = pages.where("html is not null").select("html", F.xxhash64("page_id", "url").alias("h")).orderBy("h", "html").limit(SAMPLE_PAGES)
        labeller = train_labeller([row.html for row in sample.collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            for begin in range(0, batch.num_rows, 256):
                found = [page_blocks(page or "") for page in batch["html"].slice(begin, 256).to_pylist()]
                every = describe_blocks([block for blocks in found for block in blocks])
                scores = labeller(np.split(every, np.cumsum([len(blocks) for blocks in found])[:-1]))
                texts += ["\n".join(block[0] for block, p in zip(blocks, own.ravel()) if p >= 0.5) for blocks, own in zip(found, scores)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"].cast(pa.string()), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.mapInArrow(run, "page_id long, url string, text string")
