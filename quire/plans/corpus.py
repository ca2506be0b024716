"""Corpus jobs: current documents, lines, counts, TF-IDF and the ranked index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import trim_white_space
from quire.operators import character_pairs, counts, index, lines, ranking, terms
from quire.operators import files as files_ops
from quire.session import as_table
from quire.sources import corpus, sinks
from quire.sources.tables import load


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current document table built from the corpus deliveries."""
    return corpus.current_documents(load(spark, tables_dir, "corpus_files"))


def ingest_corpus_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_path, doc_name, text, n_bytes, modified_at of every current document."""
    return documents(spark, tables_dir)


def number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_path, line_no, line of every current document."""
    return lines.number_lines(documents(spark, tables_dir))


def grep_lines(spark: SparkSession, tables_dir: str, pattern: str = "e-?mail") -> DataFrame:
    """doc_path, line_no, line of lines matching a case-insensitive regex."""
    return lines.grep_lines(documents(spark, tables_dir), pattern)


def boilerplate_lines(spark: SparkSession, tables_dir: str, min_docs: int = 5) -> DataFrame:
    """Line values recurring in at least min_docs documents."""
    return lines.boilerplate_lines(documents(spark, tables_dir), min_docs)


def tfidf_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term, doc_path, doc_name, n, tf, df, tfidf."""
    return terms.tfidf_scores(documents(spark, tables_dir))


def inverse_doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term, df, n_docs, idf."""
    return terms.inverse_doc_frequency(documents(spark, tables_dir))


def term_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term, cf, df, max_n, share."""
    return terms.term_statistics(documents(spark, tables_dir))


def doc_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_path, doc_len, n_lines, n_chars."""
    return terms.doc_lengths(documents(spark, tables_dir))


def build_ranked_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term, rank, doc_path, doc_name, tf, tfidf."""
    return ranking.ranked_index(documents(spark, tables_dir))


def doc_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_path, term_rank, term, tfidf: ten best terms per document."""
    return ranking.doc_top_terms(documents(spark, tables_dir))


def document_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_path, n_terms, norm, vector."""
    return ranking.document_vectors(documents(spark, tables_dir))


def corpus_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term, n: words after deleting punctuation and symbols and lower-casing."""
    return counts.word_count(documents(spark, tables_dir))


def word_count_without_stop_words(spark: SparkSession, tables_dir: str, list_name: str = "long") -> DataFrame:
    """term, n: the word count without the words of a stop-word list."""
    stops = load(spark, tables_dir, "stop_words")
    return counts.word_count_without_stop_words(documents(spark, tables_dir), stops, list_name)


def inverted_index_colon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term, entry in the '[name: 1  2 ]' layout."""
    return index.render_index(documents(spark, tables_dir), "colon")


def inverted_index_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term, entry in the '[ name 1  2 ]' layout."""
    return index.render_index(documents(spark, tables_dir), "space")


def catalog_and_map_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term, entry in the '{name=[1, 2]}' layout."""
    return index.render_index(documents(spark, tables_dir), "map")


def line_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term, doc_path, doc_name, line_nos: the flat line-number index."""
    return index.line_postings(documents(spark, tables_dir))


def full_text_line_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """field, term, doc_path, line_no, freq, positions over the stored lines."""
    return index.full_text_line_index(documents(spark, tables_dir))


def stopword_field_postings(spark: SparkSession, tables_dir: str, list_name: str = "long") -> DataFrame:
    """full_text_line_index without the terms of a stop-word list."""
    stops = counts.stop_list(load(spark, tables_dir, "stop_words"), list_name, lambda w: F.lower(trim_white_space(w)))
    return index.remove_stop_words(index.full_text_line_index(documents(spark, tables_dir)), stops)


def character_pair_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of every two neighbouring characters of scripts written without spaces."""
    return character_pairs.character_pair_index(documents(spark, tables_dir))


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: documents, quarantined, lines, letter tokens, vocabulary, characters."""
    files = load(spark, tables_dir, "corpus_files")
    return counts.corpus_summary(corpus.current_documents(files), corpus.quarantined_paths(files))


def text_anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document flags: BOM, break kinds, final break, tabs, NBSP, non-ASCII, letters."""
    return files_ops.text_anomaly_report(corpus.delivered_documents(load(spark, tables_dir, "corpus_files")))


def colliding_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_name, n_docs, n_collections for names shared by several documents."""
    return files_ops.colliding_file_names(documents(spark, tables_dir))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_path, group_id, group_size for documents with identical text."""
    return files_ops.exact_duplicate_documents(documents(spark, tables_dir))


def file_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per path delivery history over all rows of the deliveries."""
    return files_ops.file_version_history(load(spark, tables_dir, "corpus_files"))


def late_file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries outdated on arrival."""
    return files_ops.late_file_versions(load(spark, tables_dir, "corpus_files"))


def export_word_count(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write 'term TAB n' lines in code-point order of term."""
    sinks.write_key_value(corpus_word_count(spark, tables_dir), "term", "n", out_dir)


def export_inverted_index(spark: SparkSession, tables_dir: str, out_dir: str, layout: str = "colon") -> None:
    """Write 'term TAB entry' lines of the chosen layout in term order."""
    sinks.write_key_value(index.render_index(documents(spark, tables_dir), layout), "term", "entry", out_dir)


def export_catalog_and_map_index(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the catalog ('name TAB path', name then path order), then the map-layout index."""
    docs = documents(spark, tables_dir)
    sinks.write_key_value(index.catalog(docs), "doc_name", "doc_path", f"{out_dir}/catalog", ["doc_name", "doc_path"])
    sinks.write_key_value(index.render_index(docs, "map"), "term", "entry", f"{out_dir}/index")


def store_documents(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the current document table and the quarantine of unreadable paths."""
    files = load(spark, tables_dir, "corpus_files")
    sinks.write_table(corpus.current_documents(files), f"{out_dir}/documents")
    sinks.write_table(corpus.quarantined_paths(files), f"{out_dir}/quarantine")


def store_ranked_index(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Store the ranked table (term, rank order) and its 'term/doc_name/tfidf' export."""
    ranked = ranking.ranked_index(as_table(documents(spark, tables_dir)))
    ranking.store_ranked_index(ranked, f"{out_dir}/ranked")
    stored = ranked.sparkSession.read.parquet(f"{out_dir}/ranked")
    sinks.write_slash_file(stored, f"{out_dir}/ranked_text")


def store_line_index(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Store the line table, its field postings and the flat line postings."""
    docs = as_table(documents(spark, tables_dir))
    sinks.write_table(index.line_store(docs), f"{out_dir}/lines")
    sinks.write_table(index.full_text_line_index(docs), f"{out_dir}/field_postings")
    index.store_line_postings(index.line_postings(docs), f"{out_dir}/line_postings")
