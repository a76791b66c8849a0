"""Extract the main text of web pages through the template of their host."""

from __future__ import annotations

import html as entities
import re
from bisect import bisect_right
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadspeed.llm.urls import host_and_path
from roadspeed.session import ship_package, stage

#: Up to the end of a tag, which is not in quotes; and where quotes do not close, the next one.
QUOTED, UNQUOTED = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""", r"[^>]*+(?:>|\Z)"
TOKEN, LOOSE_TOKEN = (re.compile(
    r"<!--.*?(?:-->|\Z)|<!.*?(?:>|\Z)|<(?P<raw>script|style|noscript|template|textarea)\b.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<name>[a-z][a-z0-9-]*+)(?P<rest>{rest})|(?P<open></?[a-z])|(?P<text>[^<]+|<)", re.S | re.I) for rest in (QUOTED, UNQUOTED))
MARK = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
SPACE = re.compile(r"[\x20\x09-\x0D]+")
#: Elements that hold a page's main text.
CONTENT = {"article", "main"}
#: Elements that never belong to it, and whole classes, ids and roles that mark such elements.
CHROME = set("nav header footer aside form menu dialog button select iframe head svg".split())
CHROME_NAMES = set(
    "nav navbar navigation menu header footer sidebar breadcrumb breadcrumbs ad ads advert adverts advertisement banner sponsored "
    "promo cookie cookies consent notice notices popup newsletter subscribe share social related comment comments "
    "respond disqus complementary contentinfo search "
    "main-nav site-nav nav-menu main-menu site-header site-footer page-footer left-sidebar right-sidebar ad-banner ad-slot ad-container "
    "cookie-notice cookie-banner cookie-consent newsletter-signup share-buttons social-share social-links related-posts related-articles "
    "comment-list comments-area comment-form search-form".split())
#: Words of the notices that a site repeats inside its articles.
NOTICE = re.compile(r"\b(?:cookies?|newsletter|subscribe|sign up|log in|privacy policy|terms of use|advertisement|sponsored)\b", re.I)
HEADINGS = set("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Elements that run on within a line of text.
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that a tag inside them does not close, unless it is a part of the table.
SCOPE = set("table td th caption button object".split())
CELLS, ROWS = {"td", "th"}, {"tr", "td", "th"}
TABLE_PARTS = ROWS | set("thead tbody tfoot caption colgroup".split())
LIST_SCOPE = SCOPE | set("ul ol dl menu section article aside nav header footer main form blockquote figure fieldset details".split())
#: What an opening tag closes, as closing tags may be left out, and where the search for it ends.
CLOSES = {name: [({"p"}, SCOPE)] for name in (
    "address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr "
    "main menu nav ol p pre search section summary table ul li dt dd").split()}
CLOSES["li"] = [({"li"}, LIST_SCOPE), *CLOSES["li"]]
CLOSES["dt"] = CLOSES["dd"] = [({"dt", "dd"}, LIST_SCOPE), *CLOSES["dt"]]
CLOSES |= {name: [(CELLS, {"table"})] for name in CELLS} | {"tr": [(ROWS | {"caption", "colgroup"}, {"table"})]}
CLOSES |= {name: [(TABLE_PARTS, {"table"})] for name in ("thead", "tbody", "tfoot")}


def tokens(page: str):
    """(kind, token, name) for each tag and text.  An opening tag's token has
    its class, id and role; comments, scripts and styles are left out.

    From the first tag that its quotes leave open to the end of the page, tags
    end at the next ">", whatever is quoted.  So no text is read twice.  A page
    that breaks off in a tag ends before it.
    """
    at, pattern = 0, TOKEN
    while m := pattern.match(page, at):
        if m["open"]:
            pattern = LOOSE_TOKEN
            continue
        at = m.end()
        if m["text"]:
            yield "text", m["text"], ""
        elif m["name"]:
            name = m["name"].lower()
            if m["end"]:
                yield "end", f"</{name}>", name
            else:
                marks = " ".join(f"{a.lower()}={x or y or z}" for a, x, y, z in MARK.findall(m["rest"]))
                yield "start", f"<{name} {marks}>", name


def plain(text: str) -> str:
    return SPACE.sub(" ", entities.unescape(text)).strip(" ")


def key(token: str) -> int:
    """Tokens travel as 64-bit hashes, as texts between tags can be long."""
    return xxh64_intdigest(token) - (1 << 63)


def _occurrences(batches):
    """For each page, how often it has each token: host, page, token, partner, n.
    ``partner`` is the closing tag that an opening tag needs, 0 for texts and
    null for closing tags."""
    for batch in batches:
        rows = []
        for host, page, source in zip(*(c.to_pylist() for c in batch.columns)):
            seen = Counter((f"={plain(t)}", 0) if kind == "text" else (t, f"</{name}>" if kind == "start" else None)
                           for kind, t, name in tokens(source or "") if kind != "text" or t.strip())
            rows += [(host, page, key(t), key(partner) if partner else partner, n) for (t, partner), n in seen.items()]
        names = ["host", "page", "token", "partner", "n"]
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)], names=names)


def deduce_templates(pages: DataFrame, min_pages: int = 3, min_share: float = 0.9) -> DataFrame:
    """The template of each host: host, frames and fixed texts, as `key`s.

    Tokens that occur equally often on every page of a host have one occurrence
    vector and form an equivalence class.  Vectors are compared by a hash that
    adds up over the pages, so no vector is gathered; a repeated page counts as
    often for each of its tokens.  Classes found on most pages make the
    template.  A class is a valid frame when it holds an opening tag with its
    closing tag, so that it nests; texts in such classes are fixed.  What lies
    between is a slot.  A host has few such tokens, as each must be on most of
    its pages; hosts of fewer than ``min_pages`` different pages have no
    template.

    ``pages`` has host, page (a number for the page's content) and html.
    """
    total = pages.groupBy("host", "page").agg(F.count(F.lit(1)).alias("times")).groupBy("host").agg(
        F.sum("times").alias("of"), F.count(F.lit(1)).alias("different")).filter(F.col("different") >= min_pages)
    found = pages.select("host", "page", "html").mapInArrow(_occurrences, "host string, page long, token long, partner long, n long")
    vectors = found.groupBy("host", "token", "partner").agg(
        F.sum(F.xxhash64("page", "n").cast("decimal(20,0)")).alias("vector"), F.count(F.lit(1)).alias("pages"), F.max("n").alias("most"))
    common = vectors.join(total, "host").filter(F.col("pages") >= min_share * F.col("of"))
    classes = common.groupBy("host", "vector", "pages").agg(F.collect_list(F.struct("token", "partner", "most")).alias("members"))
    keys = F.transform("members", lambda m: m["token"])
    nested = F.filter("members", lambda m: F.coalesce(F.array_contains(keys, m["partner"]), F.lit(False)))
    fixed = F.filter("members", lambda m: F.coalesce(m["partner"] == 0, F.lit(False)) & (m["most"] == 1))
    return classes.groupBy("host").agg(*[
        F.flatten(F.collect_list(F.transform(part, lambda m: m["token"]))).alias(name)
        for name, part in (("frames", nested), ("fixed", fixed))])


def _is_chrome(token: str, name: str) -> bool:
    """Whether a tag's element, or one of its whole classes, ids or roles, marks what surrounds the content."""
    if name in EMPTY or name in ("html", "body"):
        return False
    return name in CHROME or not CHROME_NAMES.isdisjoint(re.split(r"[\s=>]+", token.partition(" ")[2].lower()))


def _is_content(token: str, name: str) -> bool:
    return name in CONTENT or "role=main" in token


def nesting(parts: list[tuple[str, str, str]]) -> list[int]:
    """For each of the `tokens` of a page, the place of the opening tag whose
    element it stands in, or -1.  An element without a closing tag ends where
    HTML lets it be left out, or with its parent."""
    within: list[int] = []
    opened: list[int] = []
    levels: dict[str, list[int]] = defaultdict(list)  # where in ``opened`` the elements of each name are
    blocks = [-1]  # and where those are that do not run on within a line

    def top(names: set[str]) -> int:
        return max((levels[n][-1] for n in names if levels[n]), default=-1)

    def close(level: int) -> None:
        while len(opened) > level:
            name = parts[opened.pop()][2]
            levels[name].pop()
            if name not in INLINE:
                blocks.pop()

    for place, (kind, _, name) in enumerate(parts):
        if kind == "start":
            for closed, stop in CLOSES.get(name, ()):
                if any(levels[c] for c in closed):
                    border = top(stop)
                    close(min((levels[c][bisect_right(levels[c], border)] for c in closed if levels[c] and levels[c][-1] > border),
                              default=len(opened)))
        elif kind == "end" and levels[name] and name not in ("html", "body"):
            level = levels[name][-1]
            if name in INLINE:
                border = blocks[-1]
            else:
                border = -1 if name == "table" else top({"table"} if name in TABLE_PARTS else SCOPE)
            if level >= border:
                close(level)
        within.append(opened[-1] if opened else -1)
        if kind == "start" and name not in EMPTY:
            levels[name].append(len(opened))
            if name not in INLINE:
                blocks.append(len(opened))
            opened.append(place)
    return within


def main_text(page: str, frames: set[int], fixed: set[int]) -> str:
    """Text of the slots that hold the page's content, one block to a line.

    If the page has a content element (one that frames the host's pages, if
    there is any), its text is taken, otherwise all text but the template's.
    Menus, notices, comments and the like are left out wherever they stand; so
    are fixed texts inside the content that read like a notice.  Of a content
    element's own header, the headings are kept.
    If all content elements stand in such elements, those hold the page and
    are not left out.
    """
    parts = list(tokens(page))
    within = nesting(parts)

    def inherited(marked: set[int]) -> list[bool]:
        """Whether each token is, or stands in, a marked element; the last is for those in none."""
        found = [False] * (len(parts) + 1)
        for k, parent in enumerate(within):
            found[k] = found[parent] or k in marked
        return found

    starts = [(k, token, name) for k, (kind, token, name) in enumerate(parts) if kind == "start"]
    chrome = {k for k, token, name in starts if _is_chrome(token, name)}
    in_content = inherited({k for k, token, name in starts if _is_content(token, name)})
    own_headers = {k for k, token, name in starts if name == "header" and in_content[k] and not _is_chrome(token, "")}
    chrome -= own_headers
    in_header, in_heading = inherited(own_headers), inherited({k for k, _, name in starts if name in HEADINGS})
    skipped = inherited(chrome)
    content = [k for k, token, name in starts if _is_content(token, name)]
    if content and all(skipped[k] for k in content):
        content = [k for k in content if k not in chrome] or content
        around: set[int] = set()
        for k in content:
            while k >= 0 and k not in around:
                around.add(k)
                k = within[k]
        skipped = inherited(chrome - around)
    content = [k for k in content if not skipped[k]]
    content = [k for k in content if key(parts[k][1]) in frames] or content
    inside = inherited(set(content))
    blocks, line = [], []

    def end_block() -> None:
        text = plain("".join(line))
        if text and (key(f"={text}") not in fixed or (content and not NOTICE.search(text))):
            blocks.append(text)
        line.clear()

    for (kind, token, name), parent in zip(parts, within):
        if kind == "text":
            if not skipped[parent] and (inside[parent] or not content) and (in_heading[parent] or not in_header[parent]):
                line.append(token)
        elif name == "br":
            line.append(" ")
        elif name not in INLINE:
            end_block()
    end_block()
    return "\n".join(blocks)


def extract(pages: DataFrame) -> DataFrame:
    """All columns of ``pages`` in the struct ``row``, and the main ``text``.

    ``pages`` has url and html.  The result is empty for null or empty html and
    for pages without text of their own.  Pages without a host share an empty
    one.  A page's text depends on its host's template, not on repeated rows.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def text_of(html: pa.Array, frames: pa.Array, fixed: pa.Array) -> pa.Array:
        def as_set(x) -> set[int]:
            return set(x.as_py() or ())

        return pa.array([main_text(h.as_py() or "", as_set(a), as_set(b)) for h, a, b in zip(html, frames, fixed)], pa.string())

    host: Column = host_and_path("url")[0]
    rows = pages.select(F.struct("*").alias("row"), host.alias("host"))
    templates = stage(deduce_templates(rows.select("host", F.xxhash64("row.html").alias("page"), F.col("row.html").alias("html"))), "templates")
    return rows.join(templates, "host", "left").select("row", text_of("row.html", "frames", "fixed").alias("text"))
