"""Main text of web pages through a style tree for each site.

The pages of one host share their layout. Merged into one tree, a node of the
layout is important if what it holds, or how it is laid out, differs from page
to page (a high entropy), and noise if nearly all pages repeat it. What pages
repeat there is cut; a page that holds something else there keeps it. Repeats and
elements that say by their tag, role or class that they are not the article
are cut; the rest is the page's main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html import unescape
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import checkpoint_dir

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
# Elements whose content is text up to their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
NOT_ARTICLE = RAW | {"head", "nav", "header", "footer", "aside", "form", "button", "select", "svg", "dialog", "menu", "canvas", "object", "video", "audio"}
NOT_ARTICLE_ROLES = {"navigation", "banner", "complementary", "contentinfo", "search", "dialog", "alert", "form", "menu"}
# Whole class names and ids, alone or with words for their place and form: sidebar, site-footer, cookie-notice, but not has-sidebar or tag-social.
_PLACE = r"(?<!\S)(?:(?:site|page|main|global|top|bottom|primary|secondary|sticky|mobile|post|article|entry)[_-]+)?"
_FORM = (
    r"(?:[_-]+(?:notices?|bar|banner|box|container|wrap(?:per)?|inner|list|links?|items?|menu|nav|navigation|area|section|block|buttons?|icons?|form|sign-?up|popup|modal|overlay"
    r"|dialog|message|consent|widgets?|slot|unit|posts?|articles?|stories|content|[0-9]+))*(?!\S)"
)
COMMENT_NAMES = re.compile(rf"{_PLACE}(?:comments?|repl(?:y|ies)|respond){_FORM}", re.I)
NOT_ARTICLE_NAMES = re.compile(
    rf"{_PLACE}(?:ads?|advert\w*|alert|banner|breadcrumbs?|consent|cookies?|disclaimer|discussion|footer|gdpr|menu|modal|nav|navbar|navigation|newsletter|notices?"
    rf"|overlay|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|subscription|toolbar|widget){_FORM}"
    r"|(?<!\S)(?:(?:site|main|global|top|mobile)[_-]+)?header(?!\S)",
    re.I,
)
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form",
    "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements above or at the heart of an article; pages may share a heading by chance.
NEVER_NOISE = {"html", "body", "article", "main", "h1", "h2", "h3"}
# Elements nested deeper stand beside each other, so that the work on broken markup grows with its length only.
MAX_DEPTH = 100
# A new one of these ends an open one that has not been closed.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}


def blocks_of(html: str) -> Iterator[tuple[tuple[str, ...], bool, str, tuple[int, ...]]]:
    """(style path, belongs to the article by its markup, text, places of the article and main elements around it) of each block of text, in page order.

    The names of an element do not cut it if it is or holds the page's main article: the article or main element
    with the most text, where that is more than all text that would be left.
    """
    found = list(_marked_blocks(html))
    if any(cuts and articles for _, cuts, _, articles in found):
        sizes: Counter[int] = Counter()
        for _, cuts, text, articles in found:
            # What is cut inside an article is no text of that article.
            sizes.update({a: len(text) for a in articles if max(cuts, default=0) <= a})
        main = max(sizes, key=sizes.get, default=0)
        if sizes[main] > sum(len(text) for _, cuts, text, _ in found if not cuts):
            spared = {c for _, cuts, _, articles in found if main in articles for c in cuts if c <= main}
            found = [(path, () if spared.issuperset(cuts) else cuts, text, articles) for path, cuts, text, articles in found]
    for path, cuts, text, articles in found:
        yield path, not cuts, text, articles


def _marked_blocks(html: str) -> Iterator[tuple[tuple[str, ...], tuple[float, ...], str, tuple[int, ...]]]:
    """(style path, places of the elements that cut it, text, places of the article and main elements around it) of each block.

    The place is infinite for elements that cut by more than a name, and for comments, which may be longer than the article.
    """
    stack: list[tuple[str, str, float, int]] = []  # tag, style, place if it cuts or else 0, place in the page
    parts: list[str] = []
    at, end = 0, len(html)

    def flush():
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        parts.clear()
        if text:
            yield tuple(s for t, s, *_ in stack if t in BLOCKS and t != "p"), tuple(c for *_, c, _ in stack if c), text, tuple(n for t, *_, n in stack if t in ("article", "main"))

    while at < end:
        found = TOKEN.search(html, at)
        parts.append(html[at : found.start() if found else end])
        if not found:
            break
        at = found.end()
        closing, tag, rest = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if tag in BLOCKS:
            yield from flush()
        elif tag in ("br", "img"):
            parts.append(" ")
        if closing:
            if any(t == tag for t, *_ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag in RAW:
            close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = close.end() if close else end
            continue
        if tag in EMPTY or rest.endswith("/") and tag not in BLOCKS:
            continue
        if tag in BLOCKS or tag in NOT_ARTICLE or "class" in rest or "id=" in rest or "hidden" in rest:
            for opened in range(len(stack) - 1, -1, -1):
                if stack[opened][0] not in CLOSES.get(tag, {"p"} if tag in BLOCKS else ()):
                    break
                del stack[opened:]
            given = {a.lower(): b or c or d for a, b, c, d in ATTRIBUTE.findall(rest)} if rest.strip() else {}
            names = f"{given.get('class', '')} {given.get('id', '')}".strip()
            hidden = "hidden" in given or given.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", given.get("style", "")) is not None
            cut = 0
            if tag not in ("html", "body"):
                if tag in NOT_ARTICLE or hidden or given.get("role", "").lower() in NOT_ARTICLE_ROLES or names and tag != "main" and COMMENT_NAMES.search(names):
                    cut = inf
                elif names and NOT_ARTICLE_NAMES.search(names):
                    cut = at
            if len(stack) >= MAX_DEPTH:
                cut = cut or stack[-1][2]
                stack.pop()
            stack.append((tag, f"{tag}.{re.sub(r'[0-9]+', '0', given.get('class', ''))}", cut, at))
    yield from flush()


def main_blocks(html: str, noise: dict[str, set[int]] | None = None) -> list[str]:
    """Text blocks of the article: inside article and main elements if one of them holds most of the page's text, else anywhere.

    ``noise`` holds digests of repeated texts by style path, joined by >. A branch is cut if its text is one of them.
    """
    kept = [(path, text, articles) for path, own, text, articles in blocks_of(html) if own]
    if noise:
        above = [[p for i in range(1, len(path) + 1) if (p := ">".join(path[:i])) in noise] for path, *_ in kept]
        held: dict[str, list[str]] = {}
        for paths, (_, text, _) in zip(above, kept):
            for p in paths:
                held.setdefault(p, []).append(text)
        cut = {p for p, texts in held.items() if _digest(texts) in noise[p]}
        kept = [block for paths, block in zip(above, kept) if cut.isdisjoint(paths)]
    sizes: Counter[int] = Counter()
    for _, text, articles in kept:
        sizes.update(dict.fromkeys(articles, len(text)))
    most = 2 * max(sizes.values(), default=0) > sum(len(text) for _, text, _ in kept)
    return [text for _, text, articles in kept if articles or not most]


def _digest(parts: Iterable[str]) -> int:
    hashed = blake2b(digest_size=8)
    for part in parts:
        _add(hashed, part)
    return _number(hashed)


def _add(hashed: blake2b, part: str) -> None:
    hashed.update(part.encode("utf-8", "replace") + b"\n")


def _number(hashed: blake2b) -> int:
    return int.from_bytes(hashed.digest(), "little", signed=True)


def _styles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page and style path below the body: digests of the text and the layout that its branch holds."""
    for batch in batches:
        rows = []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            held: dict[str, tuple[blake2b, blake2b]] = {}
            found = list(blocks_of(html or ""))
            page = _digest([text for _, own, text, _ in found if own])
            for path, own, text, _ in found:
                for i in range(1, len(path) + 1) if own else ():
                    if path[i - 1].split(".")[0] not in NEVER_NOISE:
                        above = ">".join(path[:i])
                        if above not in held:
                            held[above] = blake2b(digest_size=8), blake2b(digest_size=8)
                        _add(held[above][0], text)
                        _add(held[above][1], ">".join(path[i:]))
            rows += [(host, path, kind, _number(branch[kind]), page) for path, branch in held.items() for kind in (0, 1)]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()))], ["host", "path", "kind", "value", "page"])


def site_noise(pages: DataFrame, min_pages: int = 8, max_importance: float = 0.05) -> DataFrame:
    """(host, noise): style paths of each host whose branches hold nearly the same on all of at least ``min_pages`` pages, each with digests of the texts repeated there.

    Copies of a page count once. Importance is the entropy of what the pages hold, from 0 (all the same) to 1
    (all different), of text or layout, whichever is larger. A text is repeated if at least ``min_pages`` pages
    and one in a hundred hold it, so a path has at most a hundred.
    """
    held = pages.mapInArrow(_styles, "host string, path string, kind int, value bigint, page bigint").distinct()
    counts = held.groupBy("host", "path", "kind", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    entropy = F.when(F.sum("n") > 1, 1 - F.sum(F.col("n") * F.log("n")) / (F.sum("n") * F.log(F.sum("n")))).otherwise(1.0)
    kinds = counts.groupBy("host", "path", "kind").agg(F.sum("n").alias("pages"), entropy.alias("entropy"))
    nodes = kinds.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.max("entropy").alias("importance"))
    noisy = nodes.where((F.col("pages") >= min_pages) & (F.col("importance") <= max_importance))
    repeated = counts.where((F.col("kind") == 0) & (F.col("n") >= min_pages)).join(noisy, ["host", "path"]).where(100 * F.col("n") >= F.col("pages"))
    texts = repeated.groupBy("host", "path").agg(F.collect_list("value").alias("texts"))
    return texts.groupBy("host").agg(F.collect_list(F.struct("path", "texts")).alias("noise"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", **options) -> DataFrame:
    """(id, url, text) per row of ``pages``: the article's blocks, joined by line feeds.

    White space inside a block is one space and character references are
    decoded. NULL and empty pages, and pages without an article, give an empty
    text. Pages with a NULL or odd url count as one site.
    """
    checkpoint_dir(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    sites = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    noise = site_noise(sites.select("host", "html"), **options).checkpoint()

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(main_blocks(html or "", {n["path"]: set(n["texts"]) for n in repeated or ()})) for html, repeated in zip(batch.column("html").to_pylist(), batch.column("noise").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], [id_col, url_col, "text"])

    kinds = dict(pages.dtypes)
    return sites.join(noise, "host", "left").select("id", "url", "html", "noise").mapInArrow(extracted, f"`{id_col}` {kinds[id_col]}, `{url_col}` {kinds[url_col]}, text string")
