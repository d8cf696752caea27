"""The main text of web pages, by working out the template that pages of a host share.

A page is a row of tokens: tags that open and close elements, and blocks of text, each with its
place in the page. Tokens that occur equally often on each page of a host form a class. A class
belongs to the template if it is on most of the host's pages, is large enough not to be a chance,
always has its tokens in the same order, and is nested: it lies between two tokens of another
class or apart from it, never across. Other classes are broken up, and only tokens that are large
by themselves stay. Occurrences are compared by a checksum over all pages, so no task needs a
host's pages together and a host with a third of all pages is no special case. Pages with equal
texts count once, because a page that was fetched several times says nothing about the template.

What the template leaves open are its slots, and a page's text is what its slots hold. Tags then
tell which of it belongs to menus, forms and the like, or lies outside the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.staging import staged

#: No part is read a second time in another way, and a tag that isn't closed ends at the next one, so odd
#: markup takes no longer than other text. After an unclosed quote a tag ends at the first ">".
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg\b(?:[^<>"'/]++|/(?!>)|"[^"]*+"|'[^']*+')*+/>"""
    r"|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+>|[^<>]*+>)""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that never close.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin and end a block.
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold no article text.
_ASIDE = set("nav footer aside form button select dialog menu head".split())
#: Names in class, id or role that say the same, alone or with a word for the kind of box, as in comment-list.
_ASIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "menu modal nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social "
    "sponsor sponsored subscribe widget".split()
)
_BOXES = set("area banner bar block bottom box button buttons container form group icon icons inner item items left links list panel right row section slot thread top unit wrap wrapper".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_MAIN = {"article", "main"}
_PAGE = {"html", "body"}


#: Tags and words that a class of the template has at least.
LEAST_TOKENS = 3


class Token(NamedTuple):
    """A tag (without text) or a block of text, with its place in the page and the tag around it."""

    place: str
    text: str | None
    main: bool
    #: How many elements around it hold no article text, and how many of them are forms.
    aside: int
    forms: int
    heading: bool = False

    def key(self) -> int:
        """A hash whose last two bits hold the number of words, 3 for more and 0 for a tag."""
        return _hash(f"{self.place}\n{self.text or ''}") & ~3 | (min(3, self.text.count(" ") + 1) if self.text else 0)

    def around(self) -> int:
        """Key of the tag around a heading of an article; 0 for all others."""
        return _hash(f"<{self.place}\n") & ~3 if self.heading and self.main else 0


def _is_aside(name: str) -> bool:
    """Whether a lower-case name says that its element holds no article text."""
    parts = set(re.split("[-_]+", name)) - {""}
    return name in _ASIDE_NAMES or (not parts.isdisjoint(_ASIDE_NAMES) and parts <= _ASIDE_NAMES | _BOXES)


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def tokens(page: str) -> list[Token]:
    """Tags and text blocks in page order; every element that opens also closes."""
    found, pieces, at, depths = [], [], 0, Counter()
    opened: list[tuple[str, str, bool, int, int]] = [("", "", False, 0, 0)]

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            found.append(Token(opened[-1][1], text, *opened[-1][2:], opened[-1][0] in _HEADINGS))

    def close_elements(depth: int) -> None:
        while len(opened) > depth:
            name, place, *within = opened.pop()
            depths[name] -= 1
            found.append(Token(f">{place}", None, *within))

    for token in _TOKEN.finditer(page):
        pieces.append(page[at : token.start()])
        at = token.end()
        if token[3] is None:
            continue
        name = token[3].lower()
        if name == "br":
            pieces.append(" ")
        if name not in _INLINE:
            close_block()
        if token[2]:
            if depths[name]:
                close_elements(next(i for i in range(len(opened) - 1, 0, -1) if opened[i][0] == name))
        elif name not in _VOID and name not in _INLINE and not token[4].endswith("/>"):
            last = opened[-1][0]
            if last == "p" or last == name == "li":
                close_elements(len(opened) - 1)
            names = " ".join("".join(m) for m in _NAMES.findall(token[4])).lower().split() if token[4] else []
            _, place, main, aside, forms = opened[-1]
            named = name not in _PAGE and any(map(_is_aside, names))
            aside += name in _ASIDE or (name == "header" and not main) or named
            # Numbers in names often differ from page to page. A place is a hash, so deep pages have short ones too.
            place = f"{_hash('.'.join([place, name, *re.findall('[a-z]+', ' '.join(names))])):x}"
            depths[name] += 1
            opened.append((name, place, main or name in _MAIN or "main" in names, aside, forms + (name == "form")))
            found.append(Token(f"<{opened[-1][1]}", None, *opened[-1][2:]))
    tail = page[at:]
    cut = tail.rfind("<")
    pieces.append(tail[:cut] if cut >= 0 and re.match(r"<[a-zA-Z/][^>]*+\Z", tail[cut:]) else tail)
    close_block()
    close_elements(1)
    return found


def article(found: list[Token]) -> list[Token]:
    """The text blocks that tags do not set aside, of the article if the page has one.

    An element around the article, or a form around the whole page, sets nothing aside. As
    such elements may also hold just a teaser or a few fields, the longer text decides.
    """
    found = [t for t in found if t.text]
    least = min((t.aside for t in found if t.main), default=0)
    main = [t for t in found if t.main and t.aside == least]
    if main and not least:
        return main
    outside = [t for t in found if not t.aside]
    in_form = [t for t in found if t.aside == t.forms == 1]
    return max(outside, main or in_form, key=lambda part: sum(len(t.text) for t in part))


def misplaced(keys: list[int], classes: list[tuple[int, list[int]]]) -> set[int]:
    """Of ``classes`` (id and tokens in order), those that a page has in another order or across a larger one."""
    known = {key: (name, i, len(members)) for name, members in classes for i, key in enumerate(members)}
    bad: set[int] = set()
    opened: list[list[int]] = []
    for key in keys:
        name, i, size = known.get(key, (0, 0, 0))
        if size < 2 or name in bad:
            continue
        if i == 0 and all(o[0] != name for o in opened):
            opened.append([name, 1, size])
            continue
        depth = next((d for d in range(len(opened) - 1, -1, -1) if opened[d][0] == name), None)
        if depth is None or opened[depth][1] != i:
            bad.add(name)
        else:
            opened[depth][1] += 1
            across = opened[depth:]
            largest = max(across, key=lambda o: o[2])[0]
            bad.update(o[0] for o in across if o[0] != largest)
        opened = [o for o in opened if o[0] not in bad and o[1] < o[2]]
    return bad


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, keys, around = [], [], []
        for page in batch["html"].to_pylist():
            found = tokens(page)
            contents.append(_hash("\n".join(t.text for t in article(found))))
            keys.append([t.key() for t in found])
            around.append([t.around() for t in found])
        columns = [batch["host"], pa.array(contents, pa.int64()), *[pa.array(c, pa.list_(pa.int64())) for c in (keys, around)]]
        yield pa.RecordBatch.from_arrays(columns, ["host", "content", "keys", "around"])


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for host, content, keys, around in zip(*(batch[c].to_pylist() for c in ("host", "content", "keys", "around"))):
            first = {key: i for i, key in reversed(list(enumerate(keys)))}
            rows += [(host, content, key, n, first[key], around[first[key]]) for key, n in Counter(keys).items()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, (pa.string(), *[pa.int64()] * 5))]
        yield pa.RecordBatch.from_arrays(columns, ["host", "content", "key", "n", "first", "around"])


def _misplaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bad = set()
        for host, keys, classes in zip(*(batch[c].to_pylist() for c in ("host", "keys", "classes"))):
            bad |= {(host, name) for name in misplaced(keys, [(c["occurrences"], c["members"]) for c in classes])}
        columns = [pa.array([b[i] for b in bad], t) for i, t in enumerate((pa.string(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["host", "occurrences"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, template in zip(batch["html"].to_pylist(), batch["template"].to_pylist()):
            found, fixed = article(tokens(page)), set(template or ())
            own = [t for t in found if t.key() not in fixed] if fixed else found
            texts.append("\n".join(t.text for t in own or found))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def _templates(pages: DataFrame, least_pages: int) -> DataFrame:
    """The text tokens (template) of each host's template, from ``pages`` (host, content, keys, around).

    Within an article, a heading counts only if the tag around it occurs along with it. So a heading
    that many articles share stays, as its tag also holds other headings. A shared paragraph goes.
    """
    found = pages.mapInArrow(_occurrences, "host string, content long, key long, n long, first long, around long")
    found = found.groupBy("host", "key").agg(
        F.bit_xor(F.xxhash64("content", "n")).alias("occurrences"),
        F.count(F.lit(1)).alias("pages"),
        F.sum("first").alias("first"),
        F.min("around").alias("around"),
    )
    hosts = pages.groupBy("host").agg(F.count(F.lit(1)).alias("all_pages"))
    found = found.where(F.col("pages") >= least_pages).join(hosts, "host").where(2 * F.col("pages") >= F.col("all_pages"))
    # Tokens in the same order on every page are in that order by the sum of their first places, too.
    ordered = F.sort_array(F.collect_list(F.struct("first", "key", "around")))
    members, around = (ordered.getField(name) for name in ("key", "around"))
    classes = staged(found.groupBy("host", "occurrences").agg(members.alias("members"), around.alias("around")), "page-classes")
    several = classes.where(F.size("members") > 1).groupBy("host").agg(F.collect_list(F.struct("occurrences", "members")).alias("classes"))
    bad = pages.join(several, "host").select("host", "keys", "classes").mapInArrow(_misplaced, "host string, occurrences long")
    bad = staged(bad.distinct().withColumn("broken", F.lit(True)), "page-broken-classes")
    words = F.col("key").bitwiseAND(F.lit(3))
    total = F.aggregate("members", F.lit(0).cast("long"), lambda sum_, key: sum_ + F.greatest(F.lit(1), key.bitwiseAND(F.lit(3))))
    size = F.when(F.col("broken"), words).otherwise(F.col("size"))
    fixed = classes.withColumn("size", total).join(bad, ["host", "occurrences"], "left")
    fixed = fixed.select("host", "size", "broken", "members", F.explode(F.arrays_zip("members", "around")).alias("token"))
    fixed = fixed.select("*", F.col("token.members").alias("key"), "token.around").where((words > 0) & (size >= LEAST_TOKENS))
    fixed = fixed.where("around = 0 OR array_contains(members, around)")
    return fixed.groupBy("host").agg(F.collect_list("key").alias("template"))


def extract_main_text(pages: DataFrame, least_pages: int = 3) -> DataFrame:
    """The article text of ``pages`` (``page_id``, ``url``, ``html``) as page_id, url and text.

    Blocks are joined by line feeds, with character references decoded and white space inside a
    block as one space. Text that a host repeats on at least half of its pages (and on
    ``least_pages``) belongs to its template and is left out, within an article as well, unless the
    page has no other text. Pages with equal texts count as one.
    A null page, or one without article text, has an empty text. Pages without a host in their
    url share one template. Repeated rows are treated alike; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    keys = pages.select("host", "html").mapInArrow(_keys, "host string, content long, keys array<long>, around array<long>")
    keys = keys.groupBy("host", "content").agg(F.min(F.struct("keys", "around")).alias("tokens"))
    keys = staged(keys.select("host", "content", "tokens.*"), "page-tokens")
    templates = staged(_templates(keys, least_pages), "page-templates")
    return pages.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(
        _texts, "page_id long, url string, text string"
    )
