"""Text normalization and tokenization, as JVM-side column expressions.

Cleaning lower-cases with Unicode full case mapping, turns LF and '|' into
spaces, deletes CR and commas, and pads '<' and '>' with a space so markup
becomes separate tokens. Tokens are the pieces between single whitespace
characters: runs of separators leave empty tokens, trailing ones are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character class of the token separators: space, tab, LF, VT, FF, CR.
WS_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Lower-case ``text``; LF and '|' become spaces; CR and ',' are deleted;
    '>' becomes '> ' and '<' becomes ' <'. Null stays null."""
    lowered = F.translate(F.lower(_col(text)), "\n|\r,", "  ")
    spaced = F.replace(lowered, F.lit(">"), F.lit("> "))
    return F.replace(spaced, F.lit("<"), F.lit(" <"))


def tokenize(cleaned: Column | str, drop_empty: bool = False) -> Column:
    """Split at every single whitespace character, dropping trailing empty
    tokens, or all empty ones with ``drop_empty``. Null, empty and blank text
    give an empty array."""
    c = _col(cleaned)
    trimmed = F.regexp_replace(c, WS_CLASS + "+\\z", "")
    empty = F.array().cast("array<string>")
    tokens = F.split(trimmed, WS_CLASS, -1)
    if drop_empty:
        tokens = F.filter(tokens, lambda t: t != F.lit(""))
    return F.when(c.isNull() | (trimmed == F.lit("")), empty).otherwise(tokens)


def strip_ws(piece: Column) -> Column:
    """Remove leading and trailing whitespace characters from a string."""
    return F.regexp_replace(piece, "^" + WS_CLASS + "+|" + WS_CLASS + "+\\z", "")


def _clean_tag_list(pieces: Column) -> Column:
    trimmed = F.transform(pieces, strip_ws)
    return F.array_distinct(F.filter(trimmed, lambda t: t != F.lit("")))


def split_corpus_tags(tags: Column | str) -> Column:
    """Stored tag string -> list: split at '|', trim, drop empties and repeats,
    keep first-appearance order and case. Null gives an empty list."""
    c = _col(tags)
    empty = F.array().cast("array<string>")
    return F.when(c.isNull(), empty).otherwise(_clean_tag_list(F.split(c, "\\|", -1)))


def split_query_tags(tags: Column | str) -> Column:
    """Request tag list -> clean list: each element split at ',', trimmed,
    empties and repeats dropped, order and case kept. Null gives []."""
    c = _col(tags)
    empty = F.array().cast("array<string>")
    pieces = F.flatten(F.transform(c, lambda t: F.split(t, ",", -1)))
    return F.when(c.isNull(), empty).otherwise(_clean_tag_list(pieces))
