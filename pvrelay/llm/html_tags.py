"""The tags of a web page, found in one pass whose time grows with the page alone."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

# Elements whose content is no markup: it ends at their own end tag, or with the page.
_PLAIN_CONTENT = frozenset("script style title textarea iframe".split())
# Elements without text for readers, as long as they are closed at all.
_HIDDEN = frozenset("noscript template svg object select".split())
_NAME = re.compile(r"<(/?)([a-zA-Z][\w:-]*)")
_ATTRIBUTES = re.compile(r"(?>[^<>\"']+|\"[^\"]*\"|'[^']*')*+")
_NO_QUOTES = re.compile(r"[^<>]*+")
_END_TAGS = {n: re.compile(rf"</{n}(?![\w:-])[^>]*>?", re.I) for n in _PLAIN_CONTENT | _HIDDEN}


class Tag(NamedTuple):
    """``page[start:end]``: a tag or, with an empty name, markup and content that readers don't see."""

    start: int
    end: int
    name: str = ""
    closing: bool = False
    attributes: str = ""


def scan_tags(page: str) -> Iterator[Tag]:
    """All tags in page order; what lies between them is text.

    Scripts and the like are skipped up to their own end tag, whatever they hold.  A ``<`` that
    starts no tag, or whose tag another ``<`` interrupts, is text.  Once a quote is never closed,
    quotes stop counting for the rest of the page, so nothing is searched twice.
    """
    at, attributes, unclosed = 0, _ATTRIBUTES, set()
    while (start := page.find("<", at)) >= 0:
        at = start + 1
        if page.startswith("<!--", start):
            end = page.find("-->", start + 2)
            at = end + 3 if end >= 0 else len(page)
            yield Tag(start, at)
            continue
        if page.startswith(("<!", "<?"), start):
            end = _NO_QUOTES.match(page, start + 2).end()
            if page.startswith(">", end):
                at = end + 1
                yield Tag(start, at)
            continue
        found = _NAME.match(page, start)
        if not found:
            continue
        end = attributes.match(page, found.end()).end()
        if page.startswith(("'", '"'), end):
            attributes = _NO_QUOTES
            end = attributes.match(page, found.end()).end()
        if not page.startswith(">", end):
            continue
        at = end + 1
        name, closing = found[2].lower(), bool(found[1])
        if closing or name not in _END_TAGS or name in unclosed:
            yield Tag(start, at, name, closing, page[found.end() : end])
            continue
        close = _END_TAGS[name].search(page, at)
        if close:
            at = close.end()
        elif name in _PLAIN_CONTENT:
            at = len(page)
        else:
            unclosed.add(name)
        yield Tag(start, at)
