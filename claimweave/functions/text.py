"""Column expressions that turn claim text into tokens.

All of these are built-in Spark expressions (regular expressions, string
functions and higher-order array functions), so they run in the JVM next to
the data and never leave it for Python.

Pipeline, in the order the weighting and embedding jobs apply it::

    strip_punctuation -> trim_whitespace -> tokenize -> keep_words -> remove_stop_words
"""

from __future__ import annotations

import string
import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ .
# Java's \p{Punct} is exactly this set; non-ASCII punctuation is not in it.
ASCII_PUNCTUATION = string.punctuation
PUNCTUATION_PATTERN = r"\p{Punct}"

# White space trimmed from both ends of a text: every code point Python's
# str.isspace accepts (29 characters, from U+0009 to U+3000).  U+200B and
# U+FEFF are not among them.
WHITESPACE = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace())

# Token separators: space, tab, line feed, vertical tab, form feed, carriage
# return.  Each single occurrence splits, so runs give empty tokens.
SEPARATOR_PATTERN = r"[ \t\n\x0B\f\r]"

# A token is a word when its first character is an ASCII letter.
WORD_PATTERN = r"^[a-zA-Z]"

# Spark ML's default English stop words (StopWordsRemover, "english"), 181
# words in the order Spark lists them.  Entries with an apostrophe never match
# cleaned tokens, because punctuation is deleted before stop words are removed.
ENGLISH_STOP_WORDS = tuple("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself
    she her hers herself it its itself they them their theirs themselves what which who whom
    this that these those am is are was were be been being have has had having do does did doing
    a an the and but if or because as until while of at by for with about against between into
    through during before after above below to from up down in out on off over under again
    further then once here there when where why how all any both each few more most other some
    such no nor not only own same so than too very s t can will just don should now i'll you'll
    he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're
    they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't
    doesn't didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's
    how's let's ought that's there's what's when's where's who's why's would
""".split())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_stop_words(language: str = "english") -> tuple[str, ...]:
    """Spark ML's default stop-word list for ``language``.

    English is held here so that no JVM call is needed; other languages are
    loaded from Spark ML.
    """
    if language == "english":
        return ENGLISH_STOP_WORDS
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def strip_punctuation(text: Column | str) -> Column:
    """Delete (not replace) every ASCII punctuation character; null stays null."""
    return F.regexp_replace(_col(text), PUNCTUATION_PATTERN, "")


def trim_whitespace(text: Column | str) -> Column:
    """Trim the 29 white-space characters from both ends, keeping inner breaks."""
    return F.btrim(_col(text), F.lit(WHITESPACE))


def clean_text(text: Column | str) -> Column:
    """Punctuation deleted, then trimmed; null counts as the empty text."""
    return trim_whitespace(strip_punctuation(F.coalesce(_col(text), F.lit(""))))


def tokenize(text: Column | str) -> Column:
    """Lower-case, then split at every single separator character.

    Adjacent separators give empty tokens and ``''`` gives ``['']``, so the
    number of tokens is one more than the number of separators.
    """
    return F.split(F.lower(_col(text)), SEPARATOR_PATTERN, -1)


def _is_word(token: Column) -> Column:
    """Whether a token matches ``WORD_PATTERN``, by byte order: much faster than a regular expression for each token."""
    return ((token >= "a") & (token < "{")) | ((token >= "A") & (token < "["))


def keep_words(tokens: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Keep tokens whose start matches ``pattern`` (an ASCII letter by default)."""
    return F.filter(_col(tokens), _is_word if pattern == WORD_PATTERN else lambda t: t.rlike(pattern))


def _is_stop_word(token: Column, words: Iterable[str] | None) -> Column:
    return F.lower(token).isin([w.lower() for w in (default_stop_words() if words is None else words)])


def remove_stop_words(tokens: Column | str, words: Iterable[str] | None = None) -> Column:
    """Drop tokens equal, ignoring case, to a stop word; order and repeats stay.

    This filters token by token, unlike ``array_except``, which would also
    remove repeated tokens.
    """
    return F.filter(_col(tokens), lambda t: ~_is_stop_word(t, words))


def claim_tokens(text: Column | str) -> Column:
    """Unfiltered tokens: cleaned, lower-cased and split (the embedding input)."""
    return tokenize(clean_text(text))


def word_tokens(text: Column | str, stop_words: Iterable[str] | None = None) -> Column:
    """Tokens used for weighting: claim tokens that are words and not stop words."""
    return F.filter(claim_tokens(text), lambda t: _is_word(t) & ~_is_stop_word(t, stop_words))


def count_empty(tokens: Column | str) -> Column:
    """Number of empty tokens in an array."""
    return F.size(F.filter(_col(tokens), lambda t: t == F.lit("")))
