"""Text column expressions: lines, tokenizers and query cleaning.

Every function here maps Columns to Columns built from Spark built-ins, so the
jobs that use them stay inside whole-stage code generation and never ship rows
to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns (Java regex syntax, evaluated by the JVM).
# A line break is CR LF, a lone CR or a lone LF.
LINE_BREAK = r"\r\n|\r|\n"
# One break at the very end of the text; \z, because $ also matches before a final LF.
FINAL_BREAK = r"(?:\r\n|\r|\n)\z"
# Letter tokens of the index and score jobs: runs of ASCII letters.
ASCII_LETTERS = r"[a-zA-Z]+"
# Characters the word-count tokenizer deletes: Unicode punctuation and symbols.
PUNCT_OR_SYMBOL = r"[\p{P}\p{S}]"
# Word-count pieces: split only at space, tab, LF, CR and form feed (not at NBSP).
NON_SPACE = r"[^ \t\n\r\f]+"
# Words of the full-text analyzer: letter words with inner apostrophes, dots or
# colons, digit groups with inner separators, or underscores. The possessive
# quantifiers keep the JVM from recursing deeply on very long letter runs.
STANDARD_WORD = (
    r"(?:[\p{L}\p{M}]+(?:['’.:][\p{L}\p{M}]+)*+"
    r"|\p{Nd}+(?:['’.,;]\p{Nd}+)*+"
    r"|_)++"
)
# Leading or trailing Unicode White_Space (includes NBSP, ideographic space, NEL).
EDGE_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
# Leading or trailing ASCII blanks (space, tab, CR, LF, VT, FF).
EDGE_BLANKS = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z"
# The byte-order mark some files start with.
BOM = "\ufeff"

MAX_QUERY_CHARS = 200


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(text: Column | str) -> Column:
    """Remove one leading U+FEFF, leaving the rest of the text untouched."""
    return F.regexp_replace(col(text), "^" + BOM, "")


def split_lines(text: Column | str) -> Column:
    """array<string> of the lines of a text, without their breaks.

    One final break is dropped first, so 'a\\n' is one line and '\\n' one blank
    line; blank lines inside the text are kept. Empty or null text has no lines.
    """
    t = col(text)
    lines = F.split(F.regexp_replace(t, FINAL_BREAK, ""), LINE_BREAK, -1)
    return F.when(t.isNull() | (t == ""), F.array().cast("array<string>")).otherwise(lines)


def letter_runs(text: Column | str) -> Column:
    """array<string> of maximal ASCII letter runs, case kept ('Straße' -> Stra, e)."""
    return F.regexp_extract_all(col(text), F.lit(ASCII_LETTERS), 0)


UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def lower_letter_runs(text: Column | str) -> Column:
    """ASCII letter runs, lower-cased; the tokens of the TF-IDF jobs.

    translate maps only A-Z to a-z and leaves every other character (İ, the
    Kelvin sign, ...) in place, so the runs found afterwards are exactly the
    runs of the original text, lower-cased, without a per-token lambda.
    """
    return F.regexp_extract_all(F.translate(col(text), UPPER_ASCII, LOWER_ASCII), F.lit("[a-z]+"), 0)


def word_count_tokens(text: Column | str) -> Column:
    """Tokens of the word-count job.

    Deletes every punctuation and symbol character, lower-cases with the full
    Unicode mapping and splits at space, tab, LF, CR and form feed, so
    "Don't re-use 3.14" gives dont, reuse, 314.
    """
    cleaned = F.lower(F.regexp_replace(col(text), PUNCT_OR_SYMBOL, ""))
    return F.regexp_extract_all(cleaned, F.lit(NON_SPACE), 0)


def normalise_word_count_term(word: Column | str) -> Column:
    """A stop-list entry spelled the way word_count_tokens spells tokens."""
    cleaned = F.lower(F.regexp_replace(col(word), PUNCT_OR_SYMBOL, ""))
    return F.regexp_replace(cleaned, EDGE_WHITE_SPACE, "")


def standard_words(text: Column | str) -> Column:
    """Words of the full-text analyzer, lower-cased, in text order.

    "Don't re-use 3.14" gives don't, re, use, 3.14. Positions are the array
    indexes (0-based once exploded with posexplode).
    """
    return F.transform(F.regexp_extract_all(col(text), F.lit(STANDARD_WORD), 0), lambda t: F.lower(t))


def trim_white_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode White_Space (F.trim removes spaces only)."""
    return F.regexp_replace(col(text), EDGE_WHITE_SPACE, "")


def clean_query(query: Column | str) -> Column:
    """The query a search answers, or null when the search form rejects it.

    Edge white space is removed; null, empty and over-200-character queries
    become null.
    """
    q = trim_white_space(query)
    return F.when(F.length(q).between(1, MAX_QUERY_CHARS), q)


def query_rejection(query: Column | str) -> Column:
    """Why the search form rejects a query: missing, empty, too_long, or null if valid."""
    raw = col(query)
    q = trim_white_space(raw)
    return (
        F.when(raw.isNull(), F.lit("missing"))
        .when(F.length(q) == 0, F.lit("empty"))
        .when(F.length(q) > MAX_QUERY_CHARS, F.lit("too_long"))
    )


# A finite decimal number as exported by score writers: 0.25, -0.0, 1.0E-4, 3.500e-05.
DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def finite_decimal(text: Column | str) -> Column:
    """double value of a finite decimal literal, else null (Infinity, NaN, words)."""
    t = col(text)
    v = t.try_cast("double")
    ok = t.rlike(DECIMAL_NUMBER) & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(ok, v)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def code_points(text: Column | str) -> Column:
    """Number of Unicode code points of a string."""
    return F.length(col(text)).cast("bigint")
