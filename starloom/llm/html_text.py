"""Main text of web pages by two passes of rules over their blocks.

The first pass decides blocks by where they stand, by the share of their
characters inside links, and by length and stop words. Blocks that are too
short to tell then take the label of the nearest decided block.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SHORT = 70
MOST_LINKED = 0.5
LEAST_STOP_WORDS = 0.1

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from has have he in is it not of on or she that the their they this to was we were
which will with you aber als am auch auf aus bei das dem den der des die ein eine einen einer es für hat ich im ist
mit nach nicht oder sich sie sind um und von war wie wird zu zum zur au aux avec ce ces cette dans de des du elle en
est et il ils je la le les mais ne nous ou par pas pour que qui sa se ses son sont sur un une vous al como con del
el ella ellos era esta este fue ha las lo los más no para pero por se sin sobre su sus una y
""".split())

#: Elements whose content is never text of the page.
_RAW = "script|style|noscript|template|iframe|svg|object"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<({_RAW})\b(?>[^>]*)>.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?>(?:\"[^\"]*\"|'[^']*'|[^'\">])*))>"
    r"|<[!?/a-zA-Z][^>]*(?:>|$)", re.DOTALL | re.IGNORECASE)
_INLINE = frozenset("""
a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike
strong sub sup time tt u var wbr
""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_LEFT_OUT = frozenset("head title nav footer aside form button fieldset select textarea dialog menu".split())
_MAIN = frozenset(["article", "main"])
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
#: Words in class, id or role that mark a part of the page as no article text.
_MARKS = frozenset("""
ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices
overlay pagination popup promo promotion related replies reply respond search share sharing sidebar signup social
sponsor sponsored subscribe subscription toolbar widget widgets
""".split())
#: Words that turn such a name into a remark on the layout, as in "no-sidebar".
_REMARKS = frozenset("has have is no non not with without".split())
_HREF = re.compile(r"\bhref\s*=", re.IGNORECASE)
_LINK_TAG = re.compile(r"<(/?)a(?=[\s/>])", re.IGNORECASE)
_COMMENTS = frozenset(["comment", "comments", "disqus", "replies", "reply"])
_PAGE_HEADS = frozenset(["banner", "header", "masthead"])


def _left_out(tag: str, attributes: str, in_main: bool) -> bool:
    given = " ".join("".join(filter(None, m.groups())) for m in _NAMES.finditer(attributes)).lower().split()
    names = {w for words in (re.split(r"[^a-z0-9]+", name) for name in given) if not _REMARKS & set(words) for w in words}
    if tag in ("html", "body", *_MAIN):
        return bool(names & _COMMENTS) and tag == "article"
    return (tag in _LEFT_OUT or bool(names & _MARKS) or bool(_HIDDEN.search(attributes))
            or not in_main and (tag == "header" or bool(names & _PAGE_HEADS)))


def _blocks(page: str) -> list[tuple[str, int, bool, int]]:
    """Text, characters inside links, whether a left-out part holds it, and the number of its article (0: none)."""
    blocks: list[tuple[str, int, bool, int]] = []
    stack: list[tuple[str, bool, int]] = [("", False, 0)]
    open_tags: Counter[str] = Counter()
    pieces: list[str] = []
    in_link, link_ends, linked, articles, at = False, True, 0, 0, 0
    spans: list[bool] = []  # spans open in this block, and whether they are left out

    def close() -> None:
        nonlocal linked, in_link
        in_link = in_link and link_ends
        if text := " ".join(html.unescape("".join(pieces)).split()):
            blocks.append((text, linked, *stack[-1][1:]))
        pieces.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        text = page[at : token.start()]
        at = token.end()
        if not any(spans):
            pieces.append(text)
            linked += len(text) if in_link else 0
        tag = (token[3] or "").lower()
        if tag in _INLINE or not tag:
            if tag == "a":
                in_link = not token[2] and bool(_HREF.search(token[4]))
                following = _LINK_TAG.search(page, at) if in_link else None
                link_ends = following is not None and bool(following[1])  # else it is over with its block
            elif tag == "br":
                pieces.append(" ")
            elif tag == "span" and token[2]:
                del spans[-1:]
            elif tag == "span":
                spans.append(_left_out(tag, token[4], bool(stack[-1][2])))
            continue
        close()
        if token[2]:
            spans.clear()
            while open_tags[tag] and (ended := stack.pop()[0]):
                open_tags[ended] -= 1
                if ended == tag:
                    break
        elif tag not in _VOID and not token[4].endswith("/"):
            if tag == "body":
                del stack[1:]  # a head that was never closed ends here
                open_tags.clear()
            _, left_out, article = stack[-1]
            if tag in _MAIN and not article:
                articles += 1
                article = articles
            if tag not in ("p", "li", "tr", "td", "th", "dt", "dd", "option") or token[4]:
                stack.append((tag, left_out or any(spans) or _left_out(tag, token[4], bool(article)), article))
                open_tags[tag] += 1
    if not any(spans):
        pieces.append(page[at:])
    close()
    return blocks


def _other_script(text: str) -> bool:
    """Whether most letters are of a script that none of the stop words is written in."""
    return sum(c > "\u024f" and c.isalpha() for c in text) * 2 > sum(map(str.isalpha, text))


def _first_pass(text: str, linked: int, left_out: bool, article: int) -> bool | None:
    """True for article text, False for the rest of the page, None where the block alone cannot tell."""
    if left_out or linked > MOST_LINKED * len(text):
        return False
    if len(text) < SHORT:
        return None
    words = [w.strip(".,;:!?\"'()").lower() for w in text.split()]
    if article or _other_script(text) or sum(w in STOP_WORDS for w in words) >= LEAST_STOP_WORDS * len(words):
        return True
    return None


def main_text(page: str) -> str:
    """Article text of an HTML page: one line per block, white space inside a block turned into one space.

    Blocks inside an article or main element only look for decided blocks in
    the same element, and count as text if there are none. Where stop words
    find no text at all, the page is in another language, and length decides.
    """
    blocks = _blocks(page)
    labels = [_first_pass(*b) for b in blocks]
    if True not in labels:
        labels = [True if label is None and len(b[0]) >= SHORT else label for label, b in zip(labels, blocks, strict=True)]
    decided = [i for i, label in enumerate(labels) if label is not None]
    kept, following = [], 0
    for i, (text, _, _, article) in enumerate(blocks):
        while following < len(decided) and decided[following] < i:
            following += 1
        label = labels[i]
        if label is None:
            near = [decided[k] for k in (following - 1, following) if 0 <= k < len(decided)]
            if article:
                near = [k for k in near if blocks[k][3] == article and not blocks[k][2]]
            nearest = min((abs(k - i) for k in near), default=0)
            label = any(labels[k] for k in near if abs(k - i) == nearest) if near else bool(article)
        if label:
            kept.append(text)
    return "\n".join(kept)


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.fillna("").map(main_text)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    pages needs page_id, url and html; other columns are ignored. A null or
    empty page, or one without article text, has an empty text. Rows that
    repeat are pages of their own, and an empty table gives no rows. Returns
    one row per row of pages: page_id, url, text and n_chars.
    """
    return pages.select("page_id", "url", _main_text("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
