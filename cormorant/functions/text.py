"""Tokenizers and stop-word lists for the corpus statistics jobs.

Two tokenizers are offered because the corpus jobs use two different rules:

* ``word_tokens``: lower-case, then every maximal run of ASCII letters, digits and
  underscores is a token ("Don't" -> don, t; "café" -> caf).
* ``letter_tokens``: delete everything except ASCII letters and white space, lower-case,
  split at white space ("Don't" -> dont; "well-known" -> wellknown; "42" vanishes).

Both are single regular-expression calls, so they stay inside whole-stage code
generation with no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark MLlib's default English stop list (StopWordsRemover.loadDefaultStopWords("english")),
# 181 words in their published order. Words with an apostrophe can never match a
# letter token, because apostrophes are deleted before stop words are removed.
DEFAULT_STOP_WORDS: tuple[str, ...] = tuple(
    """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his
    himself she her hers herself it its itself they them their theirs themselves what
    which who whom this that these those am is are was were be been being have has had
    having do does did doing a an the and but if or because as until while of at by for
    with about against between into through during before after above below to from up
    down in out on off over under again further then once here there when where why how
    all any both each few more most other some such no nor not only own same so than too
    very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd you'd
    he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've you've
    they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't
    wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's
    ought that's there's what's when's where's who's why's would
    """.split()
)

# The twelve titles the custom bigram job adds to the stop list.
TITLE_STOP_WORDS: tuple[str, ...] = (
    "mr", "mrs", "lady", "miss", "sir", "lord",
    "countess", "duke", "king", "queen", "prince", "princess",
)

# Java-regex classes (Spark evaluates regular expressions with java.util.regex).
WORD_RUN = "[a-z0-9_]+"
# ASCII white space as the letter tokenizer defines it: space, tab, LF, VT, FF, CR.
NOT_LETTER_OR_SPACE = r"[^A-Za-z \t\n\x0B\f\r]"
LETTER_RUN = "[a-z]+"


def word_tokens(text: Column) -> Column:
    """Ordered word tokens of ``text``; null text gives an empty array."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(WORD_RUN), 0),
        F.array().cast("array<string>"),
    )


def letter_tokens(text: Column) -> Column:
    """Ordered letter-only tokens of ``text``; null text gives an empty array.

    After the deletion step only letters and white space remain, so the tokens of a
    white-space split are exactly the maximal letter runs.
    """
    kept = F.lower(F.regexp_replace(text, NOT_LETTER_OR_SPACE, ""))
    return F.coalesce(
        F.regexp_extract_all(kept, F.lit(LETTER_RUN), 0),
        F.array().cast("array<string>"),
    )


def stop_list(extra: tuple[str, ...] | list[str] = ()) -> list[str]:
    """The default stop list plus ``extra``, without repeats, in first-seen order."""
    return list(dict.fromkeys([*DEFAULT_STOP_WORDS, *extra]))


def remove_words(tokens: Column, words: list[str] | tuple[str, ...]) -> Column:
    """Drop every element of ``tokens`` found in ``words``, keeping order and repeats.

    Spark looks a long literal list up in a hash set; unlike ``array_except`` this keeps
    repeated tokens.
    """
    return F.filter(tokens, lambda t: ~t.isin(*words)) if words else tokens


def content_tokens(text: Column, extra: tuple[str, ...] | list[str] = ()) -> Column:
    """Letter tokens of ``text`` without the default stop words and ``extra``."""
    return remove_words(letter_tokens(text), stop_list(extra))


def is_blank(text: Column) -> Column:
    """True for empty text or text made only of ASCII white space; null for null."""
    return F.regexp_replace(text, r"[ \t\n\x0B\f\r]", "") == F.lit("")
