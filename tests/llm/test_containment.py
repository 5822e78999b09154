"""Benchmark and license search against a brute-force window search."""

import os
import re

from tributary.llm import decontamination, licenses

PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon phi chi psi omega"


def plain_shares(docs, items, width=5):
    """Share of each item's shingles anywhere in a document."""
    cut = lambda t: [tuple(w[i:i + width]) for w in [re.findall(r"[^\W_]+", (t or "").lower())] for i in range(len(w) - width + 1)]
    held = {d: set(cut(t)) for d, t in docs}
    return {(d, i): len(set(cut(t)) & held[d]) / len(set(cut(t))) for i, t in items if cut(t) for d in held}


def test_documents_that_hold_benchmark_items(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, items = (spark.read.parquet(f"{folder}/{n}.parquet").select(f"{k}_id", "text").collect() for n, k in (("documents", "doc"), ("benchmark", "item")))
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.leaked_items(spark, folder).collect()}
    expected = {k: v for k, v in plain_shares(docs, items).items() if v >= 0.8}
    assert expected and found.keys() == expected.keys()


def test_odd_rows_and_edited_passages(spark):
    filler = " ".join(f"word{i}" for i in range(3000))
    edited = PASSAGE.replace("omega", "end").upper().replace(" ", ", ")
    half = " ".join(PASSAGE.split()[:12])
    rows = [(1, f"{filler} {edited} {filler}", "x"), (2, f"{filler} {half} {filler} {half}", "x"), (3, None, "x"), (4, "", None),
            (1, f"{filler} {edited} {filler}", "x"), (None, PASSAGE, "x"), (5, "short", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, item_id string")
    items = spark.createDataFrame([(7, PASSAGE), (8, None), (9, "word5 word6"), (7, PASSAGE)], "item_id int, text string")
    found = decontamination.find_contained(docs, items)
    assert sorted((str(r.doc_id), r.item_id) for r in found.collect()) == [("1", 7), ("None", 7)]
    kept = decontamination.without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert decontamination.find_contained(docs.limit(0), items).count() == 0
    assert decontamination.without_leaks(docs, items.limit(0)).count() == len(rows)


def test_license_notices(spark):
    # Made up for the test.
    rows = [(1, "Intro text.\nReleased under the MIT License.\nMore"), (2, "all rights, reserved; licensed under CC BY-NC 4.0"),
            (3, "The MIT press released a license"), (4, None), (5, "Licensed under the Apache License, Version 2.0.")]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (2, "CC-BY-NC-4.0"), (2, "reserved"), (5, "Apache-2.0")]


def test_licenses_that_differ_in_a_word(spark):
    # Made up for the test.
    work, program = "This work is licensed under the GNU {}.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published"
    texts = {1: (work.format("General Public License, version 3"), {"GPL-3.0"}), 2: (work.format("General Public License, version 2"), {"GPL-2.0"}),
             3: (program.format("Affero General Public License"), {"AGPL"}), 4: (program.format("Lesser General Public License"), {"LGPL"}),
             5: (program.format("General Public License"), {"GPL"}), 6: (work.format("General Public License"), {"GPL"}),
             7: (" ".join(work.format(f"General Public License, version {n}") for n in (2, 3)), {"GPL-2.0", "GPL-3.0"})}
    rows = [(100 * n + before, "word " * before + text) for n, (text, _) in texts.items() for before in range(9)]
    found = {n: set() for n, _ in rows}
    for r in licenses.find_notices(spark.createDataFrame(rows, "doc_id int, text string")).collect():
        found[r.doc_id].add(r.license)
    assert found == {n: texts[n // 100][1] for n, _ in rows}
