"""Text exports written to a fresh folder and read back, order included."""

import glob
import os
from quire.sources import score_files

SCHEMA = "doc_path string, doc_name string, text string"
DOCS = [
    ("/c/a/f/1.txt", "1.txt", "Zeta alpha\nalpha Beta"),
    ("/c/a/g/a b,c.txt", "a b,c.txt", "beta zeta\nZeta"),
]


def read_parts(folder):
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            lines.extend(f.read().splitlines())
    return lines


def test_read_line_files_keeps_names(spark, scratch):
    folder = f"{scratch}/files"
    os.makedirs(folder)
    names = ["a b.txt", "a+b-c.txt", "a,b.txt"]
    for n in names:
        with open(os.path.join(folder, n), "w", encoding="utf-8") as f:
            f.write("one\ntwo\n")
    got = sorted((r.file_name, r.line_no, r.raw_line) for r in score_files.read_line_files(spark, folder).collect())
    assert got == sorted((n, i, t) for n in names for i, t in ((1, "one"), (2, "two")))
