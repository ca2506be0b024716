"""End-to-end jobs: read a folder of raw tables, return (or write) results.

Each public function takes (spark, tables_dir), where tables_dir holds one
Parquet file per raw table (corpus_files.parquet, search_requests.parquet, ...).
"""
