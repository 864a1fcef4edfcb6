"""The main text of web pages, told from the rest by what a site's pages share.

The pages of a site are filled-in forms.  Each page becomes a row of symbols, one
for each block of text, that name the elements around it.  Runs of the same symbols
are folded, so ``li li li`` becomes ``li+``; what is left is the page's shape.  The
shapes of a site are laid over each other one after the other: what one has and
the other lacks becomes optional, what comes several times in either may repeat.
The result, a regular expression without alternatives such as
``nav>ul>li+ div.note? article>h1 article>p+ footer``, is the site's wrapper.

Every place of the wrapper gathers the texts that the site's pages have there.  A
place with the same text on all pages is part of the form and not of an article.
Elements and class names that are made for menus, adverts or comments tell other
places apart, and ``article`` or ``main`` tell where the text is.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache, reduce
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.url_rules import address_parts
from tillwise.session import ensure_checkpoint_dir, ship_package, work_path

#: Elements that begin a new block of text; all others are part of the text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Elements whose content is no text of the page.
SKIPPED = set(
    "audio button canvas iframe noembed noframes noscript object script select style svg template textarea title video xmp".split()
)
NO_ARTICLE = {"aside", "footer", "form", "header", "menu", "nav", "search"}
#: Words in the class, id or role of elements that hold no article text.
NO_ARTICLE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "gdpr login masthead menu modal nav navbar navigation newsletter pager pagination popup promo promoted related replies "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_NAMES = {"article", "articlebody", "content", "entry", "main", "post", "story"}
#: How a symbol begins: not an article, links only, plain, in an element for the main
#: text, in an article.
OUTSIDE, LINKS, PLAIN, MAIN, ARTICLE = "0", "1", "2", "3", "4"
#: End tags that HTML lets authors leave out: these elements end another of their kind
#: unless one of the elements after them lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
#: Elements and class words that a symbol names at most, and blocks of a repeated group.
NAMED = 6
LONGEST_GROUP = 4
#: Pages that must agree before a text counts as part of the form.
LEAST_PAGES = 3
SPREAD = 256
_TAG = re.compile(r"""<(?:!--.*?(?:--!?>|\Z)|[!?][^>]*+(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z))""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_END = {tag: re.compile(f"</{tag}", re.I) for tag in SKIPPED}


@lru_cache(10_000)
def _label(tag: str, attributes: str) -> tuple[str, str | None]:
    """How symbols name an element, and how the symbols in it begin."""
    words = re.findall("[a-z]+", " ".join(_NAMES.findall(attributes)).lower()) if attributes else []
    label = ".".join([tag, *[word[:20] for word in words[:2]]])
    if tag in NO_ARTICLE or not MAIN_NAMES.intersection(words) and NO_ARTICLE_NAMES.intersection(words) or {"comment", "comments"}.intersection(words):
        return label, OUTSIDE
    return label, ARTICLE if tag == "article" else MAIN if tag == "main" or MAIN_NAMES.intersection(words) else None


def blocks(html: str) -> Iterator[tuple[str, str]]:
    """Symbol and text of each block of a page that has any text."""
    stack: list[tuple[str, str, str]] = []  # tag, path, how symbols begin
    open_tags: dict[str, int] = {}
    text: list[str] = []
    links = plain = at = 0

    def block() -> Iterator[tuple[str, str]]:
        nonlocal links, plain
        if text and (words := " ".join(unescape("".join(text)).split())):
            _, path, kind = stack[-1] if stack else ("", "", PLAIN)
            yield (LINKS if kind == PLAIN and not plain else kind) + path, words
        text.clear()
        plain = 0

    def close() -> None:
        open_tags[stack.pop()[0]] -= 1

    def add(part: str) -> None:
        nonlocal plain
        text.append(part)
        plain += not links and not part.isspace()

    unended: set[str] = set()
    while tag := _TAG.search(html, at):
        if tag.start() > at:
            add(html[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name, ending = tag[2].lower(), bool(tag[1])
        if name in SKIPPED:
            if not ending and name not in unended:
                if end := _END[name].search(html, at):
                    at = end.start()
                elif name in ("script", "style", "title", "textarea"):
                    at = len(html)
                else:
                    unended.add(name)
        elif name not in BLOCKS:
            if name == "a":
                links = int(not ending)
            elif name == "br":
                text.append(" ")
        elif ending:
            if open_tags.get(name):
                yield from block()
                while stack[-1][0] != name:
                    close()
                close()
            elif name == "p":
                yield from block()
        else:
            yield from block()
            links = 0
            if stack and stack[-1][0] == "p":
                close()
            same, border = ENDS.get(name, ((), ()))
            if any(open_tags.get(other) for other in same):
                place = next(i for i in reversed(range(len(stack))) if stack[i][0] in (*same, *border))
                while stack[place][0] in same and len(stack) > place + 1:
                    close()
                if stack[place][0] in same:
                    close()
            if name == "hr":
                continue
            label, kind = _label(name, tag[3])
            _, path, above = stack[-1] if stack else ("", "", PLAIN)
            if name == "header" and above in (MAIN, ARTICLE):
                kind = above  # it holds the title
            if kind is None or above == OUTSIDE or kind == MAIN and above == ARTICLE:
                kind = above
            path = ">".join([*path.split(">")[1 - NAMED :], label]) if path else label
            stack.append((name, path, kind))
            open_tags[name] = open_tags.get(name, 0) + 1
    if at < len(html):
        add(html[at:])
    yield from block()


def bare(part: str) -> str:
    """A part of a shape or wrapper without its mark ``?``, ``+`` or ``*``."""
    return part.rstrip("?+*")


def marked(part: str, optional: bool, repeated: bool) -> str:
    return part + ("*" if optional and repeated else "?" if optional else "+" if repeated else "")


def fold(symbols: list[str]) -> tuple[list[str], list[int]]:
    """The shape of a row of symbols, and for each symbol the part it is in."""
    parts: list[str] = []
    places: list[int] = []
    for symbol in symbols:
        if parts and bare(parts[-1]) == symbol:
            parts[-1] = symbol + "+"
        else:
            parts.append(symbol)
        places.append(len(parts) - 1)
    for width in range(2, LONGEST_GROUP + 1):
        folded, moved, at = [], [], 0
        names = [*map(bare, parts)]
        while at < len(parts):
            end = at + width
            while names[end : end + width] == names[at : at + width] and end + width <= len(parts):
                end += width
            if end > at + width and not any(name[0] == "(" for name in names[at : at + width]):
                moved += [len(folded)] * (end - at)
                folded.append(f"({' '.join(names[at : at + width])})+")
                at = end
            else:
                moved.append(len(folded))
                folded.append(parts[at])
                at += 1
        parts, places = folded, [moved[i] for i in places]
    return parts, places


def gather(parts: list[str], groups: list[str]) -> tuple[list[str], list[int]]:
    """The parts with those that form one of the groups put together, and where each
    went."""
    found, places, at = [], [], 0
    names = [*map(bare, parts)]
    members = [(group, group[1:-1].split(" ")) for group in groups]
    while at < len(parts):
        group, own = next(((g, m) for g, m in members if names[at : at + len(m)] == m), (parts[at], parts[at : at + 1]))
        places += [len(found)] * len(own)
        found.append(group)
        at += len(own)
    return found, places


def align(wrapper: list[str], shape: list[str]) -> tuple[list[str], list[int], list[int]]:
    """The wrapper that fits both, and where the parts of each went.

    Where the two differ, the part that comes up again sooner in the other decides
    which of them has something optional here."""
    groups = [[bare(part) for part in side if part[:1] == "("] for side in (shape, wrapper)]
    sides, moved = zip(*[gather(side, other) for side, other in zip((wrapper, shape), groups)])
    names = [[*map(bare, side)] for side in sides]
    known: list[dict[str, list[int]]] = [{}, {}]
    for side in (0, 1):
        for i, name in enumerate(names[side]):
            known[side].setdefault(name, []).append(i)
    at, joined, places = [0, 0], [], [[], []]

    def skip(side: int, count: int) -> None:
        for part in sides[side][at[side] : at[side] + count]:
            places[side].append(len(joined))
            joined.append(marked(bare(part), True, part[-1] in "+*"))
        at[side] += count

    def ahead(side: int) -> float:
        """How far the other side's next part is from here."""
        found = known[side].get(names[1 - side][at[1 - side]], [])
        i = bisect_left(found, at[side])
        return found[i] - at[side] if i < len(found) else float("inf")

    while at[0] < len(sides[0]) and at[1] < len(sides[1]):
        far = ahead(0), ahead(1)
        if far[0] == 0:
            parts = sides[0][at[0]], sides[1][at[1]]
            for side in (0, 1):
                places[side].append(len(joined))
                at[side] += 1
            joined.append(marked(bare(parts[0]), any(p[-1] in "?*" for p in parts), any(p[-1] in "+*" for p in parts)))
        elif min(far) == float("inf"):
            skip(0, 1)
            skip(1, 1)
        else:
            side = int(far[1] < far[0])
            skip(side, int(far[side]))
    for side in (0, 1):
        skip(side, len(sides[side]) - at[side])
    return joined, *[[places[side][i] for i in moved[side]] for side in (0, 1)]


@F.udf(T.StringType(), useArrow=False)
def _together(shapes: list[str]) -> str:
    """The wrapper of several shapes or wrappers."""
    return "\t".join(reduce(lambda wrapper, shape: align(wrapper, shape)[0], (s.split("\t") for s in sorted(shapes))))


@F.udf(T.ArrayType(T.IntegerType()), useArrow=False)
def _places(wrapper: str, shape: str) -> list[int]:
    return align(wrapper.split("\t"), shape.split("\t"))[2]


def _parsed(html: bytes | None) -> tuple[str, list[tuple[int, str]], list[int], list[str]]:
    """Shape, slots (part and symbol), the slot of each block, and the blocks."""
    found = [*blocks((html or b"").decode())]
    parts, places = fold([symbol for symbol, _ in found])
    slots: dict[tuple[int, str], int] = {}
    own = [slots.setdefault((place, symbol), len(slots)) for place, (symbol, _) in zip(places, found)]
    return "\t".join(parts), [*slots], own, [text for _, text in found]


_SLOT = {"slot": T.IntegerType(), "part": T.IntegerType(), "symbol": T.StringType(), "digest": T.LongType()}


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


@F.arrow_udf(_struct(shape=T.StringType(), slots=T.ArrayType(_struct(**_SLOT))))
def _shapes(pages: pa.Array) -> pa.Array:
    found = []
    for page in pages:
        shape, slots, own, texts = _parsed(page.as_py())
        digests = [xxhash.xxh3_64() for _ in slots]
        for slot, text in zip(own, texts):
            digests[slot].update(text.encode() + b"\n")
        found.append({"shape": shape, "slots": [
            {"slot": i, "part": part, "symbol": symbol, "digest": digest.intdigest() - (1 << 63)}
            for i, ((part, symbol), digest) in enumerate(zip(slots, digests))
        ]})
    slot = pa.struct({"slot": pa.int32(), "part": pa.int32(), "symbol": pa.string(), "digest": pa.int64()})
    return pa.array(found, pa.struct({"shape": pa.string(), "slots": pa.list_(slot)}))


@F.arrow_udf(_struct(shape=T.StringType(), own=T.ArrayType(T.IntegerType()), texts=T.ArrayType(T.StringType())))
def _texts(pages: pa.Array) -> pa.Array:
    found = [_parsed(page.as_py()) for page in pages]
    columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[2] for f in found], pa.list_(pa.int32()))]
    return pa.StructArray.from_arrays([*columns, pa.array([f[3] for f in found], pa.list_(pa.string()))], ["shape", "own", "texts"])


def site_wrappers(shapes: DataFrame) -> DataFrame:
    """The wrapper of each ``site`` from its different ``shape`` values.  Large sites
    are laid together in shares first."""
    shares = shapes.groupBy("site", (F.abs(F.hash("shape")) % SPREAD).alias("share")).agg(_together(F.collect_set("shape")).alias("shape"))
    return shares.groupBy("site").agg(_together(F.collect_list("shape")).alias("wrapper"))


def _kept_slots(pages: DataFrame) -> DataFrame:
    """For each ``site`` and ``shape``, which slots hold the main text."""
    slots = pages.select("site", _shapes("html").alias("page")).select("site", "page.shape", F.inline_outer("page.slots"))
    seen = slots.groupBy("site", "shape", "slot", "part", "symbol").agg(
        F.count("*").alias("pages"), F.min("digest").alias("low"), F.max("digest").alias("high")
    ).checkpoint()
    shapes = seen.select("site", "shape").distinct()
    wrappers = site_wrappers(shapes)
    placed = shapes.join(wrappers, "site").select("site", "shape", _places("wrapper", "shape").alias("places"))
    placed = seen.join(placed, ["site", "shape"]).withColumn("place", F.get("places", F.col("part"))).drop("places")
    forms = placed.groupBy("site", "place", "symbol").agg(
        ((F.min("low") == F.max("high")) & (F.sum("pages") >= LEAST_PAGES)).alias("form")
    )
    # Where nothing differs, the pages are copies and tell nothing about the form.
    plain = F.startswith("symbol", F.lit(PLAIN))
    copies = forms.where(plain).groupBy("site").agg(F.every("form").alias("copies"))
    told = placed.join(forms, ["site", "place", "symbol"]).join(copies, "site", "left")
    rank = F.substring("symbol", 1, 1)
    rank = F.when((rank == PLAIN) & F.col("form") & ~F.col("copies"), OUTSIDE).otherwise(rank)
    slot = F.struct(rank.alias("rank"), "slot")
    best = F.greatest(F.max(rank), F.lit(PLAIN))
    kept = told.groupBy("site", "shape").agg(F.collect_set(slot).alias("slots"), best.alias("best"))
    return kept.select("site", "shape", F.expr("transform(filter(slots, s -> s.rank = best), s -> s.slot)").alias("kept"))


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with the main text of each in ``text``, one line per block.

    Character references are decoded and white space within a block becomes one
    space.  A null or empty page, and one without any main text, has an empty text.
    Pages without a host in their ``url`` count as one site.  An input column named
    ``text`` is replaced.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    source = F.col(html).cast("binary")
    given = pages.select(F.struct("*").alias("row"), address_parts(F.col(url))[0].alias("site"), source.alias("html"))
    # A table of its own, so that Spark knows its size when it plans the join: a
    # small one is sent to the pages, and the pages needn't move.
    path = work_path(spark, "page_text", str(uuid.uuid4()))
    _kept_slots(given).write.parquet(path)
    read = given.select("row", "site", _texts("html").alias("page")).select("row", "site", "page.*")
    told = read.join(spark.read.parquet(path), ["site", "shape"], "left")
    kept = F.coalesce("kept", F.array().cast("array<int>"))
    text = F.array_join(F.filter("texts", lambda _, i: F.array_contains(kept, F.get("own", i))), "\n")
    others = [F.col("row")[c].alias(c) for c in pages.columns if c != "text"]
    return told.select("row", text.alias("text")).select(*others, "text")
