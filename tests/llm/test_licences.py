"""Test licence detection on held-out text and against scores computed directly from the model."""

import random
import re

import numpy as np
import pytest

from parcelworks.llm.licences import (
    find_licence_paragraphs,
    scan_licences,
    train_licence_model,
)
from parcelworks.sources.literal import create_local_df
from tests.llm.made_up import make_documents_df, generate_text
from tests.support import assert_same_rows, get_physical_plan

# These notices and their copyright holders are fictional test data.
HELD_OUT = {
    "This plugin is released under the MIT License, see the file COPYING.": "MIT",
    "// spdx-license-identifier: mit": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except so.': "Apache",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Widgets is licensed under the GNU Lesser General Public License, version 3.": "LGPL",
    "The server is distributed under the GNU Affero General Public License, version 3.": "AGPL",
    "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": "BSD",
    "Our fonts are available under the Mozilla Public License 2.0.": "MPL",
    "Photo by Jo Example, licensed under CC BY 4.0.": "CC-BY",
    "Text is licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "The slides are licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This is free and unencumbered code released into the public domain.": "public-domain",
    "© 2019 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "You need a license to fish here, and the general rules are public.": "unknown",
    "They reserved all of the tables, which is within their rights.": "unknown",
    "An Apache helicopter flew under the bridge near MIT.": "unknown",
    "The new version was released under the old name.": "unknown",
}

# Opening paragraphs of the MIT and BSD licences with their usual line wrapping. The copyright holders are fictional.
WRAPPED_MIT = """Copyright (c) 2020 Jo Example

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
WRAPPED_BSD = """Copyright (c) 2020, Example Ltd.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer."""


@pytest.fixture(scope="module")
def model():
    return train_licence_model()


def test_classifies_held_out_notices_without_false_positives(spark, model):
    rng = random.Random(7)
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 30, 'the', 'of')}\n{text}\n{generate_text(rng, 9)}",
        )
        for doc_id, text in enumerate(HELD_OUT)
    ]
    licences_df = scan_licences(make_documents_df(spark, rows), model)
    assert dict(licences_df.select("doc_id", "licence").collect()) == dict(
        enumerate(HELD_OUT.values())
    )
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD", get_physical_plan(licences_df)
    )


def test_probabilities_and_overlaps_match_reference_calculation(spark, model):
    expected = []
    for doc_id, text in enumerate(HELD_OUT):
        words = re.findall("[a-z0-9]+", text.lower())
        ngrams = {
            *words,
            *(f"{a} {b}" for a, b in zip(words, words[1:])),
        } & model.weights.keys()
        exp_logits = np.exp(
            np.sum([model.biases, *(model.weights[ngram] for ngram in ngrams)], axis=0)
        )
        family, probability = model.classes[exp_logits.argmax()], float(
            exp_logits.max() / exp_logits.sum()
        )
        if family != "unknown" and probability >= model.min_probability:
            overlap = max(
                len(ngrams & set(template)) / len(template)
                for template in model.templates[family]
            )
            expected.append((doc_id, 0, family, probability, overlap, overlap >= 0.85))
    findings_df = find_licence_paragraphs(
        make_documents_df(spark, list(enumerate(HELD_OUT))), model, min_overlap=0.85
    )
    assert_same_rows(findings_df.collect(), expected)
    assert {row[-1] for row in expected} == {True, False}


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n * "])
def test_hard_wrapped_licences_are_confirmed(spark, model, line_break):
    texts = [
        WRAPPED_MIT,
        WRAPPED_BSD,
        f"{WRAPPED_MIT}\n\n\n{WRAPPED_BSD}",
        WRAPPED_BSD.replace("\n\n", "\n"),
    ]
    rows = [
        (doc_id, text.replace("\n", line_break)) for doc_id, text in enumerate(texts)
    ]
    mit, bsd, combined, compact_bsd = (
        scan_licences(make_documents_df(spark, rows), model).orderBy("doc_id").collect()
    )
    assert (mit.licence, bsd.licence, compact_bsd.licence) == ("MIT", "BSD", "BSD")
    confirmed = [
        (finding.paragraph, finding.family)
        for finding in combined.findings
        if finding.confirmed
    ]
    assert confirmed == [(2, "MIT"), (14, "proprietary"), (16, "BSD")]


def test_handles_edge_case_rows(spark, model):
    mit_notice = "Released under the MIT License."
    proprietary_notice = "All rights reserved."
    long_text = (
        generate_text(random.Random(8), 50_000, "the", "license")
        + "\n" * 3
        + mit_notice
    )
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, mit_notice),
        (4, mit_notice),
        (4, "none"),
        (None, proprietary_notice),
        (5, f"{proprietary_notice}\n{mit_notice}"),
    ]
    licences_df = scan_licences(make_documents_df(spark, rows), model).selectExpr(
        "doc_id", "families", "findings.paragraph"
    )
    expected = [
        (1, [], []),
        (2, [], []),
        (3, ["MIT"], [3]),
        (4, ["MIT"], [0]),
        (4, ["MIT"], [0]),
        (4, [], []),
    ]
    assert_same_rows(
        licences_df.collect(),
        [*expected, (None, ["proprietary"], [0]), (5, ["MIT", "proprietary"], [0, 1])],
    )
    assert scan_licences(make_documents_df(spark, []), model).collect() == []


def test_wording_learned_from_labels_is_unconfirmed_without_template_match(spark):
    training_rows = [
        (f"Note {i}: for staff eyes only", "proprietary") for i in range(60)
    ]
    training_df = create_local_df(
        spark,
        [*training_rows, (None, "MIT"), ("x", "no such family")],
        "text string, family string",
    )
    (row,) = scan_licences(
        make_documents_df(spark, [(1, "For staff eyes only!")]),
        train_licence_model(training_df),
    ).collect()
    assert row.licence == "unknown"
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("proprietary", False)
    ]
