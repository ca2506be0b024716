"""Reading a corpus folder and its catalog from files a test writes."""

import os
from quire.sources import folders, manifests


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_read_manifest_folder(spark, scratch):
    d = f"{scratch}/manifests"
    os.makedirs(d)
    write(f"{d}/m1.tsv", "# catalog\n1.txt\t/corpus/a/f/1.txt\r\n\nbad line\n 2.txt \t /corpus/a/f/2.txt \n")
    entries = manifests.catalog_entries(folders.read_manifests(spark, d)).collect()
    assert sorted((r.manifest_name, r.line_no, r.doc_name, r.doc_path) for r in entries) == [
        ("m1.tsv", 2, "1.txt", "/corpus/a/f/1.txt"), ("m1.tsv", 5, "2.txt", "/corpus/a/f/2.txt")]
    bad = manifests.invalid_manifest_lines(folders.read_manifests(spark, d)).collect()
    assert [(r.line_no, r.raw_line) for r in bad] == [(4, "bad line")]
