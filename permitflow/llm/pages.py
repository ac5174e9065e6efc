"""Main text of web pages.

Boosted trees judge every element of a page by its tag, its attribute words,
its depth, how densely its subtree is filled with text and links, and how it
compares with its siblings. The choice is then made for the page as a whole:
an element can only be kept within a kept parent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.llm.layouts import NAMES, example_page
from permitflow.llm.trees import BoostedTrees

# What is never text: comments, scripts, styles, form controls and page heads. Where the end tag is
# missing, the first line's elements run to the end of the page, as in browsers; of others only the tag goes.
# A form around the page's heading or article is a wrapper, not a form to fill in, and only its tags go too.
_HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|title|iframe|textarea)\b.*?(?:</\1\s*>|$)"
                     r"|<(noscript|template|svg|object)\b.*?</\2\s*>"
                     r"|<(head|select|button)\b(?:[^<]++|<(?!/?\3\b))*+</\3\s*>"
                     r"|<form\b(?:[^<]++|<(?!/?form\b|(?:article|main|h1)\b))*+</form\s*>", re.I | re.S)
_NESTED = [(re.compile(rf"</{tag}\s*>", re.I), re.compile(rf"<{tag}\b", re.I)) for tag in ("noscript", "template", "svg", "object")]
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?|<[!?][^>]*>?")
_NAME = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_BLOCKS = ("html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre "
           "figure figcaption nav header footer aside address ins details summary hr fieldset center").split()
_TAG_NUMBER = {tag: k for k, tag in enumerate(_BLOCKS)}
_ENDS_PARAGRAPH = set(_BLOCKS) - {"ins"}
_SAME_LEVEL = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}
_ROLES = {word: k for k, names in enumerate(NAMES.values()) for name in names for word in name.split("-") if word not in ("site", "main", "body", "top")}
_LISTED = ["nav", "header", "footer", "aside", "article", "main", "div", "section", "p", "h1", "h2", "h3", "ul", "li", "ol", "table", "td"]
_LISTED_NUMBERS = np.array([_TAG_NUMBER[t] for t in _LISTED])
_DENSE = 12
_BENEFIT = 1.0  # log odds added to every element: losing text is worse than keeping a stray block
_OWN = slice(_DENSE + len(_LISTED), _DENSE + len(_LISTED) + len(NAMES))
_AROUND = slice(_OWN.stop, _OWN.stop + len(NAMES))
_LANDMARK = slice(_DENSE, _DENSE + _LISTED.index("main") + 1)
_WITHIN = slice(_AROUND.stop, _AROUND.stop + _LANDMARK.stop - _LANDMARK.start)


def _visible(html: str) -> str:
    """The page without what is never text, in time proportional to its length."""
    for end, start in _NESTED:
        # After the last end tag no start tag has an end to look for.
        last = max((m.end() for m in end.finditer(html)), default=0)
        html = html[:last] + start.sub("<x", html[last:])
    return _HIDDEN.sub(" ", html)


class Page:
    """The block elements of a page, in order, with the text directly inside them."""

    def __init__(self, html: str):
        self.tags, self.parents, self.names, self.keep = ["html"], [-1], [""], [True]
        self.text: list[tuple[int, int, str]] = []
        self.links = [0]
        html = _visible(html)
        stack, at, link, run = [0], 0, False, 0
        for tag in _TAG.finditer(html):
            if tag.start() > at:
                self._add(stack[-1], run, html[at:tag.start()], link)
            at = tag.end()
            name = (tag[2] or "").lower()
            if name == "a":
                link = not tag[1]
            elif name == "br":
                self._add(stack[-1], run, " ", False)
            elif name in _TAG_NUMBER:
                run += 1
                self._close(stack, name) if tag[1] else self._open(stack, name, tag[3])
        self._add(stack[-1], run, html[at:], link)

    def _add(self, element: int, run: int, text: str, link: bool) -> None:
        self.text.append((element, run, text))
        if link:
            self.links[element] += len(text)

    def _open(self, stack: list[int], name: str, attributes: str) -> None:
        if self.tags[stack[-1]] == "p" and name in _ENDS_PARAGRAPH:
            stack.pop()
        if name in _SAME_LEVEL and len(stack) > 1 and self.tags[stack[-1]] in _SAME_LEVEL[name].split():
            stack.pop()
        self.parents.append(stack[-1])
        self.tags.append(name)
        self.names.append(" ".join("".join(m) for m in _NAME.findall(attributes)).lower() if "=" in attributes else "")
        self.keep.append(attributes.strip().startswith("keep"))
        self.links.append(0)
        if name != "hr":
            stack.append(len(self.tags) - 1)

    def _close(self, stack: list[int], name: str) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if self.tags[stack[depth]] == name:
                del stack[depth:]
                return

    def features(self) -> np.ndarray:
        """A row per element: density, links, place among siblings, tag, and the roles that its name and the names and tags around it suggest."""
        n = len(self.tags)
        chars, links, size, depth, place, brothers = [0] * n, list(self.links), [1] * n, [0] * n, [0] * n, [0] * n
        for element, _, text in self.text:
            chars[element] += len(text)
        own = np.array(chars)
        for k in range(1, n):
            up = self.parents[k]
            depth[k], place[k] = depth[up] + 1, brothers[up]
            brothers[up] += 1
        for k in range(n - 1, 0, -1):
            up = self.parents[k]
            chars[up] += chars[k]
            links[up] += links[k]
            size[up] += size[k]
        x = np.zeros((n, _WITHIN.stop), np.float32)
        up = np.maximum(self.parents, 0)
        c, s, among, at = np.array(chars), np.array(size), np.array(brothers)[up], np.array(place)
        tags = np.array([_TAG_NUMBER[t] for t in self.tags])
        x[:, :_DENSE] = np.stack([depth, np.log1p(c), np.array(links) / (c + 1), c / s, np.log1p(own), s, at, among, at / (among + 1),
                                  c / (c[up] + 1), tags, c / (c[0] + 1)], 1)
        x[:, _DENSE:_OWN.start] = tags[:, None] == _LISTED_NUMBERS
        for k, name in enumerate(self.names):
            for word in re.findall("[a-z]+", name) if name else ():
                if word in _ROLES:
                    x[k, _OWN.start + _ROLES[word]] = 1
        for k in range(1, n):
            x[k, _AROUND] = np.maximum(x[up[k], _AROUND], x[up[k], _OWN])
            x[k, _WITHIN] = np.maximum(x[up[k], _WITHIN], x[up[k], _LANDMARK])
        return x

    def choose(self, odds: np.ndarray) -> list[bool]:
        """The likeliest set of kept elements in which every kept element has a kept parent."""
        n = len(self.tags)
        loss_kept, loss_dropped = np.logaddexp(0, -odds).tolist(), np.logaddexp(0, odds).tolist()
        loss_kept[0] = 0.0
        for k in range(n - 1, 0, -1):
            up = self.parents[k]
            loss_kept[up] += min(loss_kept[k], loss_dropped[k])
            loss_dropped[up] += loss_dropped[k]
        kept = [True] * n
        for k in range(1, n):
            kept[k] = kept[self.parents[k]] and loss_kept[k] <= loss_dropped[k]
        return kept

    def main_text(self, kept: list[bool]) -> str:
        blocks: dict[tuple[int, int], list[str]] = {}
        for element, run, text in self.text:
            if kept[element]:
                blocks.setdefault((run, element), []).append(text)
        joined = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
        return "\n".join(block for block in joined if block)


@cache
def text_model(pages: int = 1000) -> BoostedTrees:
    """Trees fitted on that many example layouts."""
    examples = [Page(example_page(seed)) for seed in range(pages)]
    return BoostedTrees(depth=5).fit(np.vstack([p.features() for p in examples]), np.concatenate([np.array(p.keep, float) for p in examples]))


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """All columns of ``pages`` but the html, and the main text of each page.

    White space within a block becomes one space and blocks are joined by line
    ends. A null or empty page, or one without main text, gives an empty string;
    broken markup is read as far as it goes. A column of the text's name is replaced.
    """
    model = text_model()
    rest = [c for c in pages.columns if c not in (html_col, text_col)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for at in range(0, batch.num_rows, 200):
                parsed = [Page(h.as_py() or "") for h in batch.column(len(rest))[at:at + 200]]
                odds = model.log_odds(np.vstack([p.features() for p in parsed])) + _BENEFIT
                ends = np.cumsum([len(p.tags) for p in parsed])
                texts += [p.main_text(p.choose(o)) for p, o in zip(parsed, np.split(odds, ends[:-1]))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*rest, text_col])

    source = pages.select(*[F.col(c) for c in rest], F.col(html_col))
    schema = source.select(*rest, F.lit("").alias(text_col)).schema
    return source.mapInArrow(extract, schema)
