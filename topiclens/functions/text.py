"""Byte/text conversion and the word tokenizer, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(col: Column | str) -> Column:
    """Bytes to text; each ill-formed UTF-8 sequence becomes one U+FFFD.

    Replacement follows the Unicode "maximal subpart" practice, so ``61 FF``
    gives ``a`` followed by U+FFFD. NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def encode_utf8(col: Column | str) -> Column:
    """Text to UTF-8 bytes; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("binary")


def is_valid_utf8(col: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (NULL for NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.is_valid_utf8(c.cast("string"))


# A word is a maximal run of ASCII letters, digits and underscore, taken after
# lower-casing with the full Unicode mapping (so U+0130 gives "i" and the
# Kelvin sign gives "k").
WORD_PATTERN = "[a-z0-9_]+"


def tokens(text: Column | str) -> Column:
    """Array of lower-case word tokens of ``text``.

    Rules: tokens are the runs of ``[a-z0-9_]`` in order; when the lower-cased
    text starts with another character and holds a run, an empty token comes
    first; an empty text gives one empty token; text made only of separators,
    or NULL, gives none.
    """
    t = F.lower(F.col(text) if isinstance(text, str) else text)
    words = F.regexp_extract_all(t, F.lit(WORD_PATTERN), 0)
    return (
        F.when(t.isNull(), F.array().cast("array<string>"))
        .when(t == "", F.array(F.lit("")))
        .when(F.size(words) == 0, F.array().cast("array<string>"))
        .when(t.rlike("^[a-z0-9_]"), words)
        .otherwise(F.concat(F.array(F.lit("")), words))
    )
