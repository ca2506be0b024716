"""Readers and writers: raw tables, text folders, manifests, score files, exports."""
