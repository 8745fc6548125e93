"""Classify HTML elements by their class and id names.

Each name is split into whole words, and the last word determines the element type: `site-footer`
is a footer, but `legal-status` is a status, and `shareholders` does not match `share`.
"""

import re
from enum import IntEnum
from functools import lru_cache
from itertools import permutations
from typing import NamedTuple

# Keywords that sites commonly use to name page regions.
CONTENT_WORDS = "article content entry main post story".split()
COMMENT_WORDS = "comment comments disqus".split()
BOILERPLATE_WORDS = """
    ad ads adsense advert advertisement advertising alert aside banner breadcrumb breadcrumbs
    consent cookie cookies copyright foot footer gdpr login masthead menu modal nav navigation
    newsletter notice pager pagination popup promo recommended related respond share sharing
    sidebar signup social sponsor sponsored subscribe teaser toolbar topbar widget widgets
""".split()
HEADER_WORDS = "hdr head header top".split()

# Words that are as likely to name an article section as boilerplate.
AMBIGUOUS_WORDS = (
    "discussion feedback legal replies reply response responses search side".split()
)

# Words that only describe an element's layout or position.
LAYOUT_WORDS = """
    area articles bar block body bottom box buttons col column container inner item items left links
    list outer panel posts right section slot stories text thread title unit wrap wrapper
""".split()

_STRONG_BOILERPLATE_WORDS = frozenset(BOILERPLATE_WORDS + COMMENT_WORDS)
_NEUTRAL_WORDS = frozenset(LAYOUT_WORDS + CONTENT_WORDS + HEADER_WORDS)
# Two keywords may be concatenated without a separator, e.g. `mainmenu` or `adslot`.
_COMPOUND_WORDS = {
    first + second: (first, second)
    for first, second in permutations(
        sorted(_STRONG_BOILERPLATE_WORDS | _NEUTRAL_WORDS), 2
    )
}
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class BoilerplateSignal(IntEnum):
    """How strongly a name indicates that its element is boilerplate."""

    NONE = 0
    HINT = 1  # contains a boilerplate or ambiguous word: `related-work`
    HEAD = 2  # the last non-neutral word is boilerplate: `user-comments`, `has-sidebar`
    WHOLE = 3  # all non-neutral words are boilerplate: `sidebar`, `ad-slot`


class NameClassification(NamedTuple):
    """The strongest boilerplate signal among an element's names, plus category flags."""

    claim: BoilerplateSignal
    comments: bool
    content: bool
    header: bool


def split_name(name: str) -> list[str]:
    """Split a name into lowercase words on digits, punctuation and camelCase boundaries."""
    return [word.lower() for word in _WORD.findall(name)]


@lru_cache(maxsize=1 << 14)
def read_names(names: str) -> NameClassification:
    """Classify whitespace-separated names, such as the value of a class attribute."""
    word_lists = [
        [
            part
            for word in split_name(name)
            for part in _COMPOUND_WORDS.get(word, (word,))
        ]
        for name in names.split()
    ]
    signals = [_classify_words(words) for words in word_lists]
    all_words = {word for words in word_lists for word in words}
    unflagged_words = {
        word
        for words, signal in zip(word_lists, signals)
        if not signal
        for word in words
    }
    return NameClassification(
        max(signals, default=BoilerplateSignal.NONE),
        comments=not all_words.isdisjoint(COMMENT_WORDS),
        content=not unflagged_words.isdisjoint(CONTENT_WORDS),
        header=not unflagged_words.isdisjoint(HEADER_WORDS),
    )


def _classify_words(words: list[str]) -> BoilerplateSignal:
    non_neutral = [word for word in words if word not in _NEUTRAL_WORDS]
    if non_neutral and non_neutral[-1] in _STRONG_BOILERPLATE_WORDS:
        return (
            BoilerplateSignal.WHOLE
            if _STRONG_BOILERPLATE_WORDS.issuperset(non_neutral)
            else BoilerplateSignal.HEAD
        )
    has_hint = any(
        word in _STRONG_BOILERPLATE_WORDS or word in AMBIGUOUS_WORDS
        for word in non_neutral
    )
    return BoilerplateSignal.HINT if has_hint else BoilerplateSignal.NONE
