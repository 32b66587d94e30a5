"""Main text of web pages by two-pass block rules.

The first pass labels each block by its place in the page, link density and length. Stop words only
speak for a block, as no list has those of every language, and tables and code have none. The second
gives short blocks that stayed open the label of the nearest decided block in their container, and
keeps headings that text of the article follows.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shardforge.llm.shared import table

STOP_WORDS = frozenset(
    """a an and are as at be by for from has in is it of on or that the this to was were with
    au aux avec dans de des du elle en est et il la le les mais ou par pas pour que qui se sur un une
    auf das dem den der die ein eine er es für im ist mit nicht sich sie und von war zu
    como con del el los las más no para pero por se su una y""".split()
)
# A tag ends before the next one begins, except in quotes, so a page of unclosed tags is read in one pass.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title)\b[^<>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^<>]*+>",
    re.S | re.I,
)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
TRACKED = frozenset("article aside body button dialog div dl fieldset footer form head header html main menu nav ol section select table ul".split())
ASIDE = frozenset("aside button dialog footer head menu nav select".split())
MAIN = frozenset(("article", "main"))
CAPTIONED = frozenset(("figure", "figcaption"))
HREF = re.compile(r"\bhref\b", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ASIDE_NAME = re.compile(
    r"(?:class|id|role)\s*=\s*[\"']?(?:[^\"'>]*[\s_-])?(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer"
    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?=[\s\"'_>-]|$)",
    re.I,
)
REPLIES = re.compile(r"(?:class|id)\s*=\s*[\"']?(?:[^\"'>]*[\s_-])?(?:comments?|disqus)(?=[\s\"'_>-]|$)", re.I)
DENSE = re.compile(r"[\u1100-\u11ff\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\uf900-\ufaff\U00020000-\U0003ffff]")
SHORT, LONG, STOP_SHARE, LINK_SHARE = 70, 200, 0.2, 0.5


def kind(name: str, attributes: str) -> str:
    """What an element's tag and names say about the text in it."""
    if name in MAIN:
        return name
    if name in ASIDE:
        return "aside"
    named = name not in ("html", "body") and ASIDE_NAME.search(attributes)
    if name == "header":
        return "aside" if named else "header"
    if named and REPLIES.search(attributes):
        return "replies"
    return "named" if named or name == "form" else ""


def places(sizes: list[int], parents: list[int], kinds: list[str]) -> list[bool | None]:
    """Whether each container is part of the article; None where its place decides nothing.

    ``sizes`` holds the characters outside links that stand directly in each container. A form or a
    container with a telling name is set aside, unless it holds most of the page: layouts wrap whole
    pages in them. Replies can outgrow the article, so they count only where no other text is. An
    article or main element in a container set aside is main text again, an article only if none
    outside is larger: cards and replies are often marked as articles too.
    """
    total, plain = list(sizes), list(sizes)
    for c in range(len(kinds) - 1, 0, -1):
        if kinds[c] != "aside":
            total[parents[c]] += total[c]
            if kinds[c] not in ("named", "replies"):
                plain[parents[c]] += plain[c]
    out: list[bool | None] = [None]
    final, clear, rival = [False], [True], 0
    for c in range(1, len(kinds)):
        clear.append(clear[parents[c]] and kinds[c] not in ("aside", "named", "replies"))
        if clear[c] and kinds[c] in MAIN:
            rival = max(rival, plain[c])
    for c in range(1, len(kinds)):
        what, place, closed = kinds[c], out[parents[c]], final[parents[c]]
        if what == "aside" or what == "header" and place is None:
            place, closed = False, True
        elif what in MAIN and not closed:
            place = place is not False or what == "main" or total[c] > rival
        elif what in ("named", "replies"):
            most = 2 * total[c] > total[0] and (total[c] >= LONG or total[c] == total[0])
            place = place if most and (what == "named" or plain[0] < LONG and rival < SHORT) else False
        out.append(place)
        final.append(closed)
    return out


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    place: bool | None  # None where the place decides nothing
    home: int  # the container it stands in
    heading: bool
    card: bool  # one of the blocks inside a link, as in teasers of other pages


def blocks(page: str) -> tuple[list[Block], list[int]]:
    """The page's blocks, and the parent of each container; parents come before what they hold."""
    out: list[tuple[str, int, int, bool, bool]] = []
    parts: list[str] = []
    stack: list[tuple[str, int]] = [("", 0)]
    sizes, parents, kinds = [0], [0], [""]
    open_names: Counter[str] = Counter()
    linked, in_link, heading, last_break, at = 0, False, False, -1, 0
    inner = 0  # blocks opened since the current link began

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append((text, linked, stack[-1][1], heading, in_link and inner > 0))
            sizes[stack[-1][1]] += max(0, len(text) - linked)
        parts.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        text = page[at : token.start()]
        parts.append(text)
        linked += len(text) if in_link else 0
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        ends = bool(token[2])
        if name == "br":
            if last_break >= 0 and not page[last_break : token.start()].strip():
                close()
            parts.append(" ")
            last_break = at
        elif name in INLINE:
            if name == "a":
                in_link, inner = not ends and HREF.search(token[4]) is not None, 0
        else:
            close()
            heading = name in HEADINGS and not ends
            # A link lasts over the blocks inside it, until what holds it closes.
            if name in CAPTIONED or ends and not inner:
                in_link = False
            elif name not in VOID:
                inner += -1 if ends else 1
            if name in TRACKED and name not in VOID:
                if not ends:
                    sizes.append(0)
                    parents.append(stack[-1][1])
                    kinds.append(kind(name, token[4]))
                    stack.append((name, len(kinds) - 1))
                    open_names[name] += 1
                elif open_names[name]:
                    closed = None
                    while closed != name:
                        closed = stack.pop()[0]
                        open_names[closed] -= 1
    parts.append(page[at:])
    close()
    place = places(sizes, parents, kinds)
    return [Block(text, linked, place[home], home, heading, card) for text, linked, home, heading, card in out], parents


def size(text: str) -> int:
    """Length in letters of an alphabet: a character of a script that writes syllables or words counts as three."""
    return len(text) if text.isascii() else len(text) + 2 * len(DENSE.findall(text))


def stop_share(text: str) -> float:
    words = text.lower().split()
    return sum(word.strip(".,;:!?") in STOP_WORDS for word in words) / len(words)


def first_pass(found: list[Block], room: list[int]) -> list[bool | None]:
    """Labels by place, links and length; None for short blocks. ``room`` holds the text of each container."""
    labels = []
    for text, linked, label, home, heading, card in found:
        if card and label is not False:
            label = None if heading else False
        elif label is None:
            if linked > LINK_SHARE * len(text):
                label = None if heading and len(text) < LONG else False
            elif size(text) >= SHORT:
                label = room[home] >= LONG or stop_share(text) >= STOP_SHARE or None
        elif label and len(text) < SHORT and linked > 0.9 * len(text):
            label = None
        labels.append(label)
    return labels


def second_pass(found: list[Block], labels: list[bool | None], room: list[int], parents: list[int]) -> list[bool]:
    """Labels for the blocks that the first pass left open."""
    decided = [i for i, label in enumerate(labels) if label is not None]
    beside: list[list[int]] = [[] for _ in parents]
    for i in decided:
        if found[i].place is not False:
            beside[found[i].home].append(i)
    # What each container holds with all containers in it: text, decided blocks and kept blocks.
    held = [[room[c], len(near), sum(bool(labels[i]) for i in near)] for c, near in enumerate(beside)]
    for c in range(len(parents) - 1, 0, -1):
        held[parents[c]] = [a + b for a, b in zip(held[parents[c]], held[c])]
    scopes = [0]
    for c in range(1, len(parents)):
        scopes.append(c if held[c][0] >= LONG or held[c][1] else scopes[parents[c]])

    def nearest(i: int, among: list[int]) -> bool:
        k = bisect_left(among, i)
        near = among[max(0, k - 1) : k + 1]
        return any(labels[j] for j in near if abs(i - j) == min(abs(i - other) for other in near))

    # A page of only a few short lines has nothing to compare them with, and keeps them.
    any_text = held[0][0] >= LONG or held[0][2] > 0
    out = [bool(label) for label in labels]
    for i, block in enumerate(found):
        if labels[i] is not None or block.heading:
            continue
        if block.place:  # a link alone in its block, as in lists of tags
            k = bisect_left(decided, i)
            out[i] = bool(decided) and all(labels[j] for j in decided[max(0, k - 1) : k + 1])
        elif held[scopes[block.home]][2]:
            out[i] = nearest(i, beside[block.home] or decided)
        else:
            out[i] = held[scopes[block.home]][0] >= LONG or not any_text
    gap = LONG
    for i in range(len(found) - 1, -1, -1):
        if found[i].heading and labels[i] is None:
            out[i] = gap < LONG and not (found[i].card and i + 1 < len(found) and found[i + 1].card)
        elif found[i].place is not False:
            gap = 0 if out[i] else gap + size(found[i].text)
    return out


def main_text(page: str) -> str:
    """The article's blocks in page order, one per line."""
    found, parents = blocks(page)
    room = [0] * len(parents)
    for text, linked, place, home, _, _ in found:
        if place is None and linked <= LINK_SHARE * len(text):
            room[home] += size(text)
    labels = second_pass(found, first_pass(found, room), room, parents)
    return "\n".join(block.text for block, label in zip(found, labels) if label)


@F.pandas_udf(StringType())
def extract_text(pages: pd.Series) -> pd.Series:
    """Main text of each page; empty for null, for empty pages and where no block is part of an article."""
    return pages.map(lambda page: main_text(page or ""))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
