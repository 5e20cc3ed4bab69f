"""Tests for licence notices, SPDX tags and SPDX expressions. The notices are synthetic and grant no licence."""

import pytest

from tests.llm.corpora import create_documents_df
from tickledger.llm.licenses import (
    ATTRIBUTION,
    CLOSED,
    COPYLEFT,
    FREE,
    WEAK_COPYLEFT,
    evaluate_spdx_expression,
    scan_licenses,
)


@pytest.mark.parametrize(
    "expression, restriction, labels",
    [
        ("MIT OR GPL-3.0-only", ATTRIBUTION, "gpl mit"),
        ("MIT and GPL-2.0+", COPYLEFT, "gpl mit"),
        ("CC0-1.0 OR MIT AND GPL-3.0", FREE, "cc0 gpl mit"),
        ("GPL-3.0 AND MIT OR CC0-1.0", FREE, "cc0 gpl mit"),
        ("(CC0-1.0 OR MIT) AND GPL-3.0", COPYLEFT, "cc0 gpl mit"),
        (
            "MIT AND GPL-2.0 WITH Classpath-exception-2.0 AND ISC",
            WEAK_COPYLEFT,
            "gpl isc mit",
        ),
        ("CC-BY-NC-4.0 OR LicenseRef-Ours", CLOSED, "cc-by-nc unknown"),
        ("Apache-2.0 applies to this file", ATTRIBUTION, "apache"),
        pytest.param(
            "(" * 5000 + "MIT" + ")" * 5000, ATTRIBUTION, "mit", id="deeply nested"
        ),
    ],
)
def test_evaluates_spdx_expressions(expression, restriction, labels):
    assert evaluate_spdx_expression(expression) == (restriction, set(labels.split()))


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "OR MIT",
        "MIT AND",
        "(MIT",
        "()",
        "MIT OR OR ISC",
        "(MIT) WITH x",
        "MIT WITH (x)",
        "a WITH b WITH c",
    ],
)
def test_malformed_spdx_expressions_return_none(expression):
    assert evaluate_spdx_expression(expression) is None


def test_detects_notices_and_tags_with_word_offsets(spark):
    texts = [
        "See the GNU Lesser General\nPublic_License.",
        "é /* SPDX-License-Identifier: (MIT OR GPL-2.0-only) */\n<!-- spdx-license-identifier: MPL-2.0 -->",
        "SPDX-License-Identifier: MIT AND\nGPL-2.0",
        "Submit license, MIT licenses, émit license.",
        "mit license MIT LICENSE",
    ]
    lgpl, tagged, malformed, unmatched, repeated = (
        scan_licenses(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(notice.word, notice.label) for notice in lgpl.notices] == [
        (3, "lgpl"),
        (4, "gpl"),
    ]
    assert list(map(tuple, tagged.tags)) == [
        (1, "(MIT OR GPL-2.0-only)", True, 0.25),
        (10, "MPL-2.0", True, 0.5),
    ]
    assert [notice.word for notice in repeated.notices] == [0, 2]
    assert [
        (row.licenses, row.restriction) for row in (lgpl, tagged, malformed, unmatched)
    ] == [
        (["gpl", "lgpl"], WEAK_COPYLEFT),
        (["gpl", "mit", "mpl"], WEAK_COPYLEFT),
        (["unknown"], CLOSED),
        ([], FREE),
    ]
