"""Column expressions for post text: cleaning, tokens, lengths and words.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.bind import let

# The cleaning steps, applied in this order to lower-cased text. Each deletes
# every match and inserts nothing; \w and \s are ASCII-only (Java regex).
CLEANING_PATTERNS = [
    r"\n",                                    # line feeds
    r"rt\s+@\w+",                             # retweet markers
    r"\s+@\w+",                               # mentions with leading space
    r"@\w+",                                  # any other mention
    r"\s+#\w+",                               # hashtags with leading space
    r"#\w+",                                  # any other hashtag
    r"(?:https?|http?)://[\w/%.-]+",          # links
    r"(?:https?|http?)://[\w/%.-]+\s+",       # links with trailing space
    r"(?:https?|http?)//[\w/%.-]+\s+",        # links missing the colon
    r"(?:https?|http?)//[\w/%.-]+",
    r"[^ 'a-zA-Z0-9,.?!]",                    # every other symbol
]

# Characters outside the Basic Multilingual Plane (most emoji).
NON_BMP = r"[\x{10000}-\x{10FFFF}]"

# Sentence boundary: spaces that follow '.', '?' or '!'.
SENTENCE_BREAK = r"(?<=[.?!]) +"

# Words of a scored sentence: runs of a-z, 0-9 and apostrophe.
SENTENCE_WORD = r"[a-z0-9']+"

# Words for keyword tracking: runs of Unicode letters, digits and underscore.
TRACKING_WORD = r"[\p{L}\p{Nd}_]+"

# Separator for stop-word removal: runs of anything but ASCII word characters.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Lower-case the text and delete markers, mentions, tags, links and symbols."""
    out = F.lower(_col(text))
    for pattern in CLEANING_PATTERNS:
        out = F.regexp_replace(out, pattern, "")
    return out


def tokenize(cleaned: Column | str) -> Column:
    """Split cleaned text at single spaces.

    '' gives [''], text of only spaces gives [], otherwise trailing spaces are
    dropped and leading or inner empty tokens are kept.
    """
    def cut(c: Column) -> Column:
        stripped = F.rtrim(c)
        return (F.when(c == "", F.array(F.lit("")))
                .when(stripped == "", F.array().cast("array<string>"))
                .otherwise(F.split(stripped, " ", -1)))
    return let(_col(cleaned), cut)


def strip_non_bmp(text: Column | str) -> Column:
    """Delete code points above U+FFFF and keep every other character."""
    return F.regexp_replace(_col(text), NON_BMP, "")


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units: supplementary characters count twice."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("int")


def tracking_words(text: Column | str) -> Column:
    """The lower-cased word runs of a raw text, as keyword tracking sees them."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TRACKING_WORD), F.lit(0))


def remove_stop_words(cleaned: Column | str, stop_words: Iterable[str]) -> Column:
    """Cut at non-word runs, drop empty pieces and stop words, re-join with spaces."""
    stops = F.array(*[F.lit(w) for w in sorted(set(stop_words))]).cast("array<string>")
    pieces = F.split(_col(cleaned), NON_WORD_RUN, -1)
    kept = F.filter(pieces, lambda p: (p != "") & ~F.array_contains(stops, p))
    return F.array_join(kept, " ")


def sentences(cleaned: Column | str) -> Column:
    """The sentences of cleaned text, trimmed, with empty pieces dropped."""
    pieces = F.split(_col(cleaned), SENTENCE_BREAK, -1)
    return F.filter(F.transform(pieces, lambda s: F.trim(s)), lambda s: s != "")


def sentence_words(sentence: Column | str) -> Column:
    return F.regexp_extract_all(_col(sentence), F.lit(SENTENCE_WORD), F.lit(0))


def explode_elements(df, array_col: str, *keep: str, alias: str = "element", with_pos: bool = False):
    """One row per array element, keeping ``keep`` columns; empty or null arrays give no rows.

    Uses the outer form plus a null filter: the plain form makes Spark infer a
    "non-empty" filter that it places below the projection, which would copy
    the expression producing the array (such as text cleaning) into it.
    """
    if with_pos:
        out = df.select(*keep, F.posexplode_outer(array_col).alias("pos", alias))
        return out.where(F.col("pos").isNotNull())
    out = df.select(*keep, F.explode_outer(array_col).alias(alias))
    return out.where(F.col(alias).isNotNull())
