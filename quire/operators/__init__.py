"""DataFrame -> DataFrame jobs over current documents, search logs and files."""
