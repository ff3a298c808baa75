"""Language, toxicity and licence models: held-out accuracy, and forward-backward by enumeration."""

from itertools import product

import numpy as np

from conftest_rows import ROWS
from keyflow.llm import language, licences, toxicity


def test_marginals_equal_enumeration_and_blocks_do_not_show():
    rng = np.random.default_rng(3)
    emissions, transitions = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    weight = np.zeros((5, 3))
    for path in product(range(3), repeat=5):
        steps = sum(transitions[a, b] for a, b in zip(path[:-1], path[1:], strict=True))
        start = np.exp(transitions[:, path[0]]).sum()
        weight[range(5), path] += start * np.exp(steps + emissions[range(5), path].sum())
    found, _ = language.marginals(emissions, np.array([0, 5]), transitions)
    assert np.allclose(found, weight / weight.sum(axis=1, keepdims=True))
    long = rng.normal(size=(1000, 3))
    whole, _ = language.marginals(long, np.array([0, 1000]), transitions)
    parts, _ = language.marginals(np.concatenate([long, long[:7]]), np.array([0, 0, 1000, 1007]), transitions)
    assert np.allclose(whole, parts[:1000])
    assert np.isclose(whole.sum(), 1000)


def test_languages(spark, data_root, docs, no_docs):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.document_languages(table).join(table.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    right = [r.lang == r.lang_pred for r in found.collect()]
    assert len(right) > 100 and np.mean(right) > 0.97
    # None of these has a label to learn from.
    assert {r.lang_pred for r in language.document_languages(docs).collect()} == {"und"}
    assert language.document_languages(no_docs).isEmpty()
    odd = language.document_languages(docs.drop("lang").selectExpr("*", "if(doc_id = 0, 'en', null) as lang")).collect()
    assert len(odd) == len(ROWS)
    assert {r.doc_id for r in odd if r.lang_pred == "und"} == {4, 5, 6}


def test_misspelled_terms_and_quotations():
    automaton = toxicity.build(["rascal", "cad", "snoll*"])
    texts = ["You rascal!", "rasscal rascl racsal rxscal", "cad cat", "snollish", "He wrote \"rascal\" there.", None, "", "RASCAL"]
    row, code, quoted = toxicity.matches(texts, automaton)
    found = sorted(zip(row.tolist(), code.tolist(), quoted.tolist(), strict=True))
    assert found == [(0, 0, False), (1, 1, False), (1, 1, False), (1, 1, False), (2, 2, False), (3, 4, False), (4, 0, True), (7, 0, False)]


def test_misspelled_words_of_a_stem():
    terms = toxicity.chosen_terms([("rasc*", 30), ("rascal", 10), ("rascals", 10), ("rascally", 10)])
    row, code, _ = toxicity.matches(["rascality", "rqscals", "raascal", "rural"], toxicity.build(terms))
    assert terms[0] == "rasc*" and set(row.tolist()) == {0, 1, 2}
    assert (code[row == 0] == 0).all()


def test_terms_of_other_scripts():
    # Words for a rascal or the like in Russian, Greek, Arabic, Vietnamese and Hindi.
    terms = ["негодяй", "κάθαρμα", "محتال", "thằng*", "बदमाश"]
    texts = ["Ты НЕГОДЯЙ!", "негодяи", "«κάθαρμα»", "يا محتال،", "Thằng kia", "बदमाश।", "хороший день"]
    row, code, _ = toxicity.matches(texts, toxicity.build(terms))
    assert sorted(zip(row.tolist(), code.tolist(), strict=True)) == [(0, 0), (1, 1), (2, 2), (3, 4), (4, 6), (5, 8)]


def test_toxicity(spark, data_root, docs, no_docs):
    table, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    found = toxicity.toxicity_scores(table, labels).join(labels, "doc_id").where("held_out").collect()
    toxic = [r.predicted for r in found if r.toxic == 1]
    clean = [r.predicted for r in found if r.toxic == 0]
    assert np.mean(toxic) > 0.9 and np.mean(clean) < 0.02
    assert {r.score for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity.toxicity_scores(docs, labels).count() == len(ROWS)
    assert toxicity.toxicity_scores(no_docs, labels).isEmpty()


def test_licences(spark, docs, no_docs):
    # Documents made up for the test.
    rows = [
        (1, "Some story.\nReleased under the MIT License.\nThe end."),
        (2, "Licensed under the Apache License, Version 2.0.\nThis work is licensed under the GNU General Public License, version 3."),
        (3, "The driver showed a license to the officer and drove on."),
        (4, "word " * 500 + "Licensed under CC BY-NC 4.0. " + "word " * 500),
    ]
    more = spark.createDataFrame(rows, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    found = {r.doc_id: [n.family for n in r.notices] for r in licences.licence_notices(more).collect() if r.notices}
    assert found == {1: ["mit"], 2: ["apache", "gpl"], 4: ["cc-by-nc"]}
    assert licences.licence_notices(no_docs).isEmpty()


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""


def test_wrapped_licences_and_several_on_a_line(spark):
    # Documents made up around the usual texts of the licences.
    rows = [
        (1, f"A tool for sailors.\n\n{MIT}\n\nThe end."),
        (2, f"Copyright of nobody\n{BSD}\n"),
        (3, "word " * 40 + "Licensed under CC BY-NC 4.0. " + "word " * 40 + "Released under the MIT License. " + "word " * 40),
    ]
    found = {r.doc_id: r.notices for r in licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: [n.family for n in own] for i, own in found.items()} == {1: ["mit"], 2: ["bsd"], 3: ["cc-by-nc", "mit"]}
    assert found[1][0].text.startswith("Permission is hereby") and found[2][0].text == BSD


def test_notices_without_a_template(spark):
    # Notices made up for the test, and the usual text of the ISC licence.
    rows = [
        (1, "SPDX-License-Identifier: MIT"),
        (2, "Some story.\nLicensed under the Eclipse Public License, version 2.0\nThe end."),
        (3, "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
        (4, "SPDX-License-Identifier: Zlib"),
        (5, "He sailed on with the general public behind him."),
    ]
    found = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [n.family for n in r.notices] for r in found} == {1: ["mit"], 2: ["unknown"], 3: ["isc"], 4: ["unknown"], 5: []}
