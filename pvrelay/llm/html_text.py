"""Main text of web pages by two passes of rules over text blocks.

The first pass judges each block alone by its length, its share of common function words and its
share of linked text.  Blocks too short to judge then take the verdict of the nearest decided
blocks around them.  In a language whose function words are not known, length and links decide.
Markup that names its purpose, such as navigation or a comment list, settles
its blocks beforehand, unless such a name only describes the layout around the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvrelay.config import ship_package, spread_for_python
from pvrelay.llm.html_tags import scan_tags

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i in is it its not of on or
    she that the their they this to was were which will with you
    aber als am auch auf aus bei das dass dem den der des die ein eine er es für im ist mit nicht
    sich sie sind und von war wie zu
    au aux avec ce ces dans de du elle en est et il je la le les mais ne nous par pas pour que qui
    se son sur un une
    al como con del el ella esta las lo los más no para pero por se su sus una y""".split()
)

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("nav footer aside form button menu dialog".split())
_ASIDE_ROLES = re.compile(r"\brole\s*=\s*[\"']?(?:navigation|banner|contentinfo|complementary|search|dialog)\b", re.I)
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|"
    r"popup|modal|sidebar|side|menu|nav|navbar|navigation|breadcrumbs?|header|masthead|footer|comments?|"
    r"replies|reply|disqus|share|social|related|newsletter|subscribe|login|search|widget)(?=$|[\s_-])",
    re.I,
)
# Of these names, the ones whose elements hold long text that is not the article's.
_OTHER_TEXTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|cookies?|consent|popup|modal|comments?|"
    r"replies|reply|disqus|related|newsletter|subscribe)(?=$|[\s_-])",
    re.I,
)
_NAMES = re.compile(r"\b(?:class|id)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

SHORT = 70
LONG = 200
MANY_STOP_WORDS = 0.30
FEW_STOP_WORDS = 0.12
MANY_LINKS = 0.33
# Elements named against their text, one inside the other, beyond which more names add nothing.
DEEPEST_NAMES = 50
# Characters that stand for a syllable or a word.
_WIDE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")


@dataclass
class Named:
    """An element whose class or id speaks against its text."""

    other_texts: bool
    wraps_article: bool = False


@dataclass
class Block:
    """Text between block-level tags."""

    parts: list[str] = field(default_factory=list)
    linked: int = 0
    aside: bool = False
    article: bool = False
    heading: bool = False
    named: tuple[Named, ...] = ()
    known_language: bool = True

    @cached_property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())

    @cached_property
    def stop_words(self) -> float:
        """Share of common function words."""
        words = self.text.lower().split()
        return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)

    @cached_property
    def size(self) -> int:
        """Length in letters, of which a wide character stands for three."""
        return len(self.text) + 2 * len(_WIDE.findall(self.text))

    @property
    def is_linked(self) -> bool:
        return self.linked > MANY_LINKS * len(self.text)

    def is_prose(self, least: int) -> bool:
        if self.size < least or self.is_linked:
            return False
        return self.stop_words >= MANY_STOP_WORDS or not self.known_language


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    return name in _ASIDE or name == "header" and not in_article or _ASIDE_ROLES.search(attributes) is not None


def _named(name: str, attributes: str) -> Named | None:
    if name in ("body", "html", "main", "article"):
        return None
    names = [m[1].strip("\"'") for m in _NAMES.finditer(attributes)]
    if not any(map(_ASIDE_NAMES.search, names)):
        return None
    return Named(any(map(_OTHER_TEXTS.search, names)))


def _settle_names(blocks: list[Block]) -> None:
    """Set blocks aside by the names around them, except by those of elements that wrap the article."""

    def against(block: Block) -> list[Named]:
        return [n for n in block.named if not n.wraps_article]

    for block in blocks:
        if not block.aside and against(block) and block.is_prose(LONG):
            for element in reversed(against(block)):
                if element.other_texts:
                    break
                element.wraps_article = True
    free = [b for b in blocks if not b.aside and not against(b)]
    if len(free) < len(blocks) and not any(b.article or _first_pass(b) for b in free):
        # Names speak against all text there is: those with the fewest of them around wrap the article.
        prose = [b for b in blocks if not b.aside and b.is_prose(SHORT)]
        fewest = min((len(against(b)) for b in prose), default=0)
        prose = [b for b in prose if len(against(b)) == fewest]
        if sum(len(b.text) for b in prose) >= LONG:
            for element in [n for b in prose for n in against(b)]:
                element.wraps_article = True
    for block in blocks:
        block.aside = block.aside or bool(against(block))


def _judge_language(blocks: list[Block]) -> None:
    """Tell all blocks whether the page's longest text has function words that are known."""
    longest = max((b for b in blocks if not b.is_linked), key=lambda b: b.size, default=None)
    if longest is not None and longest.size >= LONG and longest.stop_words < FEW_STOP_WORDS:
        for block in blocks:
            block.known_language = False


def split_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, without markup."""
    blocks, block = [], Block()
    open_tags: list[tuple[str, bool, Named | None]] = []  # name, and what sets its content aside
    inside: list[Named] = []
    aside = links = article = 0
    article_found = False
    open_names: Counter[str] = Counter()
    at = 0
    for tag in scan_tags(page):
        if tag.start > at:
            text = page[at : tag.start]
            block.parts.append(text)
            block.linked += len(text.strip()) if links else 0
        at, name, closing = tag.end, tag.name, tag.closing
        if not name:
            continue
        if name not in _INLINE:
            if block.parts:
                blocks.append(block)
            block = Block()
        if name == "a":
            links = 0 if closing else 1
        elif closing:
            if open_names[name]:
                while open_tags:
                    last, set_aside, named = open_tags.pop()
                    open_names[last] -= 1
                    aside -= set_aside
                    if named:
                        inside.pop()
                    article -= last in ("article", "main")
                    if last == name:
                        break
        elif name not in _VOID and name not in ("p", "li"):
            set_aside = _is_aside(name, tag.attributes, article > 0)
            named = None if set_aside or len(inside) >= DEEPEST_NAMES else _named(name, tag.attributes)
            open_tags.append((name, set_aside, named))
            open_names[name] += 1
            aside += set_aside
            if named:
                inside.append(named)
            if name in ("article", "main"):
                article += 1
                # Later ones may be comments or teasers of other articles.
                if name == "main" or not article_found and not aside:
                    for element in inside:
                        element.wraps_article = True
                    article_found = article_found or name == "article"
        elif _is_aside(name, tag.attributes, article > 0):
            block.aside = True
        elif name not in _INLINE and (own := _named(name, tag.attributes)):
            block.named = (own,)
        if name not in _INLINE:
            block.aside = block.aside or aside > 0
            block.named = (*inside, *block.named)
            block.article = article > 0
            block.heading = not closing and re.fullmatch("h[1-6]", name) is not None
    block.parts.append(page[at:])
    blocks = [b for b in [*blocks, block] if b.text]
    _judge_language(blocks)
    _settle_names(blocks)
    return blocks


def _first_pass(block: Block) -> bool | None:
    """True for main text, False for other text, None if the block is too short to tell."""
    text = block.text
    if block.aside:
        return False
    if block.is_linked:
        return False
    if block.size < SHORT or block.heading:
        return None
    if not block.known_language:
        return True if block.size >= LONG else None
    stop = block.stop_words
    if stop >= MANY_STOP_WORDS or stop >= FEW_STOP_WORDS and (len(text) >= LONG or block.article):
        return True
    return None if block.article or stop >= FEW_STOP_WORDS else False


def _nearest(decided: list[bool]) -> list[list[int]]:
    """For each place the nearest decided ones before and after it, as far as there are any."""
    sides: list[list[int]] = [[] for _ in decided]
    for places in (range(len(decided)), range(len(decided) - 1, -1, -1)):
        last = None
        for i in places:
            if last is not None:
                sides[i].append(last)
            if decided[i]:
                last = i
    return sides


def main_text(page: str | None) -> str:
    """The article's blocks in page order, joined by one space; empty if there is none."""
    blocks = split_blocks(page or "")
    verdicts = [_first_pass(b) for b in blocks]
    around = _nearest([v is not None for v in verdicts])
    # Blocks set aside by their markup say nothing about an article's own blocks.
    around_own = _nearest([v is not None and not b.aside for b, v in zip(blocks, verdicts, strict=True)])
    kept = []
    for i, (block, verdict) in enumerate(zip(blocks, verdicts, strict=True)):
        if verdict is None:
            sides = [(abs(j - i), not verdicts[j]) for j in (around_own if block.article else around)[i]]
            verdict = not min(sides)[1] if sides else block.article or len(blocks) == 1
            if block.heading and (i + 1 < len(blocks)) and any(not far for _, far in sides):
                verdict = True
        if verdict:
            kept.append(block.text)
    return " ".join(kept)


def extract_main_text(
    df: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url"), text_col: str = "text"
) -> DataFrame:
    """The ``keep`` columns and ``text_col``, the main text of each whole page.

    A null or empty page, or one without an article, gives an empty text.  Every row gives one
    row, repeated or not; other columns are dropped.  An empty table gives an empty result.
    """
    ship_package(df.sparkSession)
    given = df.select(*keep, F.col(html_col).alias("_page"))

    def extract(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                columns = {c: part.column(c) for c in keep}
                columns[text_col] = pa.array([main_text(p) for p in part.column("_page").to_pylist()], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in given.schema if f.name != "_page")
    return spread_for_python(given).mapInArrow(extract, f"{kinds}, {text_col} string")
