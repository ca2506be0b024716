"""An index for scripts written without spaces.

A run of such characters has no word breaks to index by, so every two
neighbours form a term. A word stands where all its pairs do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import col
from quire.operators.index import line_store

SCRIPTS = ["Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"]
# The prolonged sound mark belongs to two scripts, so it is named by itself.
UNSPACED = "".join(f"\\p{{Is{s}}}" for s in SCRIPTS) + "\\u30FC"


def unspaced_runs(text: Column | str) -> Column:
    """array<struct<start, run>>: the longest runs of these characters, and where they start."""
    pieces = F.regexp_extract_all(col(text), F.lit(f"[{UNSPACED}]++|[^{UNSPACED}]++"), 0)
    none = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,run:string>>").alias("runs"))

    def add(found: Column, piece: Column) -> Column:
        run = F.struct(found["end"].alias("start"), piece.alias("run"))
        runs = F.when(F.regexp_like(piece, F.lit(f"^[{UNSPACED}]")), F.array_append(found["runs"], run)).otherwise(found["runs"])
        return F.struct((found["end"] + F.length(piece)).alias("end"), runs.alias("runs"))

    return F.aggregate(pieces, none, add)["runs"]


def character_pairs(run: Column | str) -> Column:
    """Each two neighbouring characters of a run; a single character by itself."""
    characters = F.regexp_extract_all(col(run), F.lit("(?s)."), 0)
    n = F.size(characters)
    pairs = F.zip_with(F.slice(characters, 1, F.greatest(n - 1, F.lit(0))), F.slice(characters, 2, n), lambda a, b: F.concat(a, b))
    return F.when(n < 2, characters).otherwise(F.slice(pairs, 1, n - 1))


def character_pair_index(docs: DataFrame) -> DataFrame:
    """term, doc_path, line_no, doc_name, freq, positions (characters from 0 in the line) of every pair."""
    lines = line_store(docs).where(F.regexp_like("content", F.lit(f"[{UNSPACED}]")))
    runs = lines.select("doc_path", "line_no", "name", F.explode(unspaced_runs("content")).alias("r"))
    pairs = runs.select("doc_path", "line_no", "name", "r.start", F.posexplode(character_pairs("r.run")).alias("place", "term"))
    return pairs.groupBy("term", "doc_path", "line_no", F.col("name").alias("doc_name")).agg(
        F.count("*").alias("freq"), F.sort_array(F.collect_list(F.col("start") + F.col("place"))).alias("positions")
    )


def find_unspaced_words(words: DataFrame, postings: DataFrame) -> DataFrame:
    """word, doc_path, line_no, doc_name, starts: every line that holds a word, from the stored index alone.

    `words` (word) are made of the indexed characters; others are not found.
    """
    asked = words.select("word").distinct().where(F.regexp_like("word", F.lit(f"^[{UNSPACED}]+$")))
    long = asked.where(F.length("word") > 1).withColumn("pairs", character_pairs("word"))
    places = long.select("word", F.size("pairs").alias("n_pairs"), F.posexplode("pairs").alias("place", "term"))
    at = postings.select("term", "doc_path", "line_no", "doc_name", F.explode("positions").alias("at"))
    where = ["word", "doc_path", "line_no", "doc_name", "start"]
    found = at.join(places, "term").withColumn("start", F.col("at") - F.col("place")).groupBy(*where, "n_pairs").agg(F.count("*").alias("n"))
    # A single character begins a pair, ends one, or stands alone.
    in_term = at.select("doc_path", "line_no", "doc_name", F.posexplode(F.regexp_extract_all("term", F.lit("(?s)."), 0)).alias("place", "word"), "at")
    single = in_term.join(asked.where(F.length("word") == 1), "word").withColumn("start", F.col("at") + F.col("place")).select(*where).distinct()
    starts = found.where(F.col("n") == F.col("n_pairs")).select(*where).unionByName(single)
    return starts.groupBy("word", "doc_path", "line_no", "doc_name").agg(F.sort_array(F.collect_list("start")).alias("starts"))
