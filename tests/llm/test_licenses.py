import pytest

from smeltery.llm.licenses import scan_licenses, train_license_model
from smeltery.session import small_frame
from tests.comparison import tuples
from tests.llm.texts import DOCUMENTS_SCHEMA, TextGenerator

# Synthetic sentences that are not among the training templates.
HELD_OUT = {
    "Our toolkit is distributed under the MIT license, see the file COPYING.": "MIT",
    "Copyright 2021 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "The code comes under the terms of the GNU Lesser General Public License v2.1.": "LGPL",
    "You may share it under the GNU General Public License (any version).": "GPL",
    "The server is published under the GNU Affero General Public License.": "AGPL",
    "Photo by Ann Lee, licensed under CC BY-SA 2.0": "CC-BY-SA",
    "Text is available under CC BY-NC 2.5": "CC-BY-NC",
    "The data set is licensed under CC BY 4.0.": "CC-BY",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    " * Redistribution and use in source and binary forms, with or without": "BSD",
    "# of this software and associated documentation files (the Software), to deal": "MIT",
    "This work is licensed under the Purple Elephant License.": "unknown",
    "She studied under the best teachers at MIT and got a pilot's license.": "unknown",
    "All human rights are reserved for the general public.": "unknown",
    "Der Zug fährt mit Apache nach Hause.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(11)
    stopwords = "the a of and is this to in under it for with mit".split()
    lines = [
        " ".join([generator.text(9), *generator.choices(stopwords, k=6)])
        for _ in range(300)
    ]
    lines += ["Released under the MIT License"] * 99
    return train_license_model(
        small_frame(spark, list(enumerate(lines)), DOCUMENTS_SCHEMA)
    )


def test_classifies_held_out_statements_and_labels_hard_negatives_unknown(frame, model):
    scanned_df = scan_licenses(
        frame(list(enumerate(HELD_OUT)), DOCUMENTS_SCHEMA), model
    )
    assert (
        dict(
            zip(
                HELD_OUT,
                (row[1] for row in tuples(scanned_df, "doc_id", "license")),
                strict=True,
            )
        )
        == HELD_OUT
    )


def test_detects_statements_made_of_common_words(frame):
    generator = TextGenerator(13)
    # Synthetic non-license lines that share words with the license statements.
    negatives = [
        "see the LICENSE file",
        "Tee mit Milch",
        "released today",
        "under it",
        "all seats reserved",
        "rights",
    ]
    lines = [f"{generator.text(9)} {line}" for line in negatives * 50]
    model = train_license_model(frame(list(enumerate(lines)), DOCUMENTS_SCHEMA))
    expected = {
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "proprietary",
    }
    expected |= dict.fromkeys(negatives, "unknown")
    scanned_df = scan_licenses(
        frame(list(enumerate(expected)), DOCUMENTS_SCHEMA), model
    )
    assert tuples(scanned_df, "doc_id", "license") == list(enumerate(expected.values()))


def test_scans_every_paragraph_of_long_text(frame, model):
    generator = TextGenerator(12)
    text = "\n".join(
        [
            "All rights reserved.",
            *[generator.text(20)] * 999,
            f"{generator.text(900)} under the ISC License",
        ]
    )
    result = scan_licenses(frame([(1, text)], DOCUMENTS_SCHEMA), model).first()
    assert [(finding.paragraph, finding.family) for finding in result.findings] == [
        (0, "proprietary"),
        (1000, "ISC"),
    ]
    assert result.families == ["ISC", "proprietary"]


def test_prediction_without_a_similar_template_is_not_reported(frame, model):
    docs_df = frame(
        [(1, "We discussed what Mozilla Public means, and MPL 2 too")], DOCUMENTS_SCHEMA
    )
    assert scan_licenses(docs_df, model, min_similarity=0).first().license == "MPL"
    assert scan_licenses(docs_df, model).first().license == "unknown"


def test_edge_case_rows_are_scanned_independently(odd_docs, model):
    docs_df = odd_docs.fillna({"text": "All rights reserved."}).union(odd_docs)
    expected_df = docs_df.selectExpr(
        "doc_id", "IF(text LIKE 'All rights%', 'proprietary', 'unknown')"
    )
    assert tuples(scan_licenses(docs_df, model), "doc_id", "license") == tuples(
        expected_df
    )


def test_trains_on_custom_templates_with_empty_corpus(frame, no_docs):
    model = train_license_model(no_docs, [("house", "For use inside Example Ltd only")])
    assert scan_licenses(no_docs, model).isEmpty()
    docs_df = frame([(1, "Draft, for use inside Example Ltd only!")], DOCUMENTS_SCHEMA)
    assert scan_licenses(docs_df, model).first().license == "house"
