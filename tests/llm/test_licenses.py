"""Licence scans against word-by-word search, and templates copied in part."""

import random
import re

from quire.llm.licenses import NAMES, TEMPLATES, Automaton, scan_licenses


def plain(text):
    w = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return sorted((i, label) for name, label in NAMES.items() for i in range(len(w)) if w[i : i + len(name.split())] == name.split())


def test_names_and_passages(spark):
    r = random.Random(5)
    parts = ["MIT", "license", "License,", "apache", "general public", "General", "public", "of the", "x", "é", "\n", "licenseé", "the software is"]
    texts = [" ".join(r.choice(parts) for _ in range(r.randrange(60))) for _ in range(400)] + ["", None, "mit\x00license", "word " * 60000 + "mit license"]
    copied = len(texts)
    texts += ["intro words " + t + " more" for t in TEMPLATES.values()]
    texts.append(TEMPLATES["bsd"].replace("provided", "given"))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, names string")
    rows = {x.doc_id: x for x in scan_licenses(docs).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        assert sorted((n.start, n.label) for n in rows[i].names) == plain(t)
    for i, label in enumerate([*TEMPLATES, "bsd"]):
        (span,) = rows[copied + i].spans
        assert span.label == label and span.covered > 0.9
    assert not any(rows[i].spans for i in range(copied))
    assert scan_licenses(docs.limit(0)).collect() == []


def test_name_of_one_word(spark):
    docs = spark.createDataFrame([(1, "xyzzy Unlicense plugh"), (2, "unlicense"), (3, "xyzzy")], "doc_id long, text string")
    rows = scan_licenses(docs, names={"unlicense": "Unlicense", "mit license": "MIT"}).collect()
    assert {x.doc_id: [tuple(n) for n in x.names] for x in rows} == {1: [("Unlicense", 1)], 2: [("Unlicense", 0)], 3: []}


def test_automaton_finds_every_run():
    r = random.Random(8)
    lists = [[r.randrange(3) for _ in range(n)] for n in (2, 3, 40, 40)]
    automaton = Automaton(lists, 2)
    doc = [r.randrange(4) for _ in range(3000)]
    names, runs = automaton.matches(doc, 3)
    assert sorted(names) == sorted((i, k) for k in (0, 1) for i in range(len(doc)) if doc[i : i + len(lists[k])] == lists[k])
    for end, n, state in runs:
        for t, place in automaton.ends[state].items():
            assert lists[t][place - n : place] == doc[end - n : end]
