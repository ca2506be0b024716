"""quire: keyword search and text statistics over document collections, on Spark.

The library turns raw folder deliveries of text files into a current document
table and builds, as plain DataFrame transformations, the artefacts a keyword
search engine needs: word counts, line-number inverted indexes, TF-IDF scores,
a ranked index, a stored line table with positional field postings, and batch
or streaming answers to logged search queries with snippets and highlighting.

Subpackages
-----------
functions   Column expressions: line splitting, tokenizers, query cleaning.
sources     Readers and writers: corpus deliveries, manifests, score files,
            the search log, text exports.
operators   DataFrame -> DataFrame jobs: counts, indexes, scores, search,
            duplicates, log analytics, approximate summaries, models.
plans       End-to-end jobs that read a folder of tables and return results.
streaming   Structured Streaming versions of the corpus and log jobs.
"""

__version__ = "0.1.0"
