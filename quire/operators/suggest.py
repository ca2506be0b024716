"""'Did you mean': the closest indexed term to each unanswered query.

Candidates share a key with the query, so no query is compared with every
term; the exact Levenshtein distance then decides. Short terms use a deletion
neighbourhood: two strings within edit distance k share a string obtained by
deleting at most k characters from each. Its size grows with the square of the
length, so long terms are cut into k + 1 segments instead: k edits leave one of
them whole, moved by at most k places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DISTANCE = 2
SHORT = 12  # characters of the longest term that is looked up by deletions


def deletion_variants(word: Column) -> Column:
    """array<string>: the word and every string made by deleting one or two characters."""
    n = F.length(word)
    idx = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))

    def drop(w: Column, i: Column) -> Column:
        return F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.lit(1 << 20)))

    ones = F.transform(F.filter(idx, lambda i: i <= n), lambda i: drop(word, i))
    twos = F.flatten(
        F.transform(
            F.filter(idx, lambda i: i <= n),
            lambda i: F.transform(
                F.filter(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda j: (j >= i) & (j <= n - 1)),
                lambda j: drop(drop(word, i), j),
            ),
        )
    )
    return F.array_distinct(F.concat(F.array(word), ones, twos))


def _segment_start(length: Column, number: Column) -> Column:
    return F.floor(length * number / (MAX_DISTANCE + 1)).cast("int")


def _segment_key(word: Column, length: Column, number: Column, shift: Column) -> Column:
    """What `word` holds where segment `number` of a term of that length stands, moved by `shift` places."""
    start = _segment_start(length, number)
    size = _segment_start(length, number + 1) - start
    return F.concat_ws(" ", length, number, F.substring(word, start + shift + 1, size))


def term_keys(term: Column) -> Column:
    """array<string>: the keys under which an indexed term is found."""
    numbers = F.sequence(F.lit(0), F.lit(MAX_DISTANCE))
    segments = F.transform(numbers, lambda i: _segment_key(term, F.length(term), i, F.lit(0)))
    return F.when(F.length(term) <= SHORT, deletion_variants(term)).otherwise(segments)


def query_keys(query: Column) -> Column:
    """array<string>: keys that hold one of every term within MAX_DISTANCE of the query."""
    n, none = F.length(query), F.array().cast("array<string>")
    shifts = F.sequence(F.lit(-MAX_DISTANCE), F.lit(MAX_DISTANCE))
    numbers = F.sequence(F.lit(0), F.lit(MAX_DISTANCE))
    lengths = F.filter(F.transform(shifts, lambda d: n + d), lambda length: length > SHORT)
    segments = F.flatten(F.transform(lengths, lambda length: F.flatten(F.transform(
        numbers, lambda i: F.transform(
            F.filter(shifts, lambda d: _segment_start(length, i) + d >= 0), lambda d: _segment_key(query, length, i, d)
        )
    ))))
    deletions = F.when(n <= SHORT + MAX_DISTANCE, deletion_variants(query)).otherwise(none)
    return F.array_distinct(F.concat(deletions, segments))


def did_you_mean(unmatched: DataFrame, dfreq: DataFrame, min_chars: int = 3) -> DataFrame:
    """query, suggestion, distance, df for lower-cased unanswered queries within distance 2.

    Ties break on larger df, then smaller term.
    """
    qs = (
        unmatched.select(F.lower("query").alias("query"))
        .where(F.length("query") >= min_chars)
        .distinct()
    )
    qv = qs.select("query", F.explode(query_keys(F.col("query"))).alias("v"))
    tv = dfreq.select("term", "df", F.explode(term_keys(F.col("term"))).alias("v"))
    pairs = (
        qv.join(tv, "v")
        .where(F.abs(F.length("query") - F.length("term")) <= MAX_DISTANCE)
        .select("query", "term", "df")
        .distinct()
    )
    scored = pairs.withColumn("distance", F.levenshtein("query", "term")).where(F.col("distance") <= MAX_DISTANCE)
    best = scored.groupBy("query").agg(
        F.min_by(F.struct("distance", "term", "df"), F.struct("distance", -F.col("df"), "term")).alias("b")
    )
    return best.select(
        "query", F.col("b.term").alias("suggestion"), F.col("b.distance").cast("int").alias("distance"), F.col("b.df")
    )
