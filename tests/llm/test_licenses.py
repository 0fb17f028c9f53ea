import random
import textwrap

import pytest
from pyspark.sql.functions import lit

from foldwise.llm.license_templates import TEMPLATES
from foldwise.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text

MIT_GRANT = next(template for name, template in TEMPLATES if name == "MIT")


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner()


def names(scanner, text):
    return [finding.license for finding in scanner.scan(text)]


def test_identifies_each_template_embedded_in_other_text(scanner):
    rng = random.Random(0)
    for name, template in TEMPLATES * 10:
        commented = textwrap.indent(textwrap.fill(template.upper(), 50), " * ")
        before, after = (
            generate_text(rng, rng.randint(0, 300), rng.choice(list(SYLLABLES)))
            for _ in range(2)
        )
        assert names(scanner, f"{before}\n{commented}\n{after}") == [name]


def test_detects_short_notice_among_stopwords_shared_with_long_templates(scanner):
    rng = random.Random(1)
    for _ in range(100):
        filler = " ".join(
            rng.choices("the of to and that is with as xx yy zz".split(), k=150)
        )
        assert names(scanner, f"{filler}.\nReleased under the MIT License.") == ["MIT"]


def test_matching_template_ranks_first_by_bytes_saved(scanner):
    bytes_saved, name, _ = scanner.ranking(
        tuple(MIT_GRANT.lower().replace(",", "").split())
    )[0]
    assert name == "MIT" and bytes_saved > 100


def test_reports_missing_and_added_words(scanner):
    (finding,) = scanner.scan(
        MIT_GRANT.replace("any person", "any student").replace("merge, ", "")
    )
    assert (finding.license, finding.missing, finding.added) == (
        "MIT",
        ["person", "merge"],
        ["student"],
    )


@pytest.mark.parametrize(
    "text",
    [
        "The driving licence office has moved, and human rights matter.",
        "Licensed under the Apache License, Version 1.1.",
        "This is not released under the MIT License.",
        MIT_GRANT.replace("is hereby granted", "is not hereby granted"),
    ],
)
def test_rejects_near_misses(scanner, text):
    assert names(scanner, text) == []


@pytest.mark.parametrize(
    "text, name",
    [
        (
            "// SPDX-License-Identifier: LGPL-2.1-or-later\n#include <stdio.h>",
            "LGPL-2.1",
        ),
        ("# SPDX-License-Identifier: CC-BY-NC-SA-4.0", "CC-BY-NC-SA-4.0"),
        (
            "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
            "CC-BY-SA-3.0",
        ),
        ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"),
    ],
)
def test_identifies_spdx_tags_and_versioned_notices(scanner, text, name):
    assert names(scanner, text) == [name]


def test_reports_each_notice_occurrence_once(scanner):
    text = (
        "All rights reserved. Licensed under CC BY-NC 4.0. Code under the MIT License.\n"
        * 40
    )
    assert (
        names(scanner, text)
        == ["LicenseRef-All-Rights-Reserved", "CC-BY-NC-4.0", "MIT"] * 40
    )


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    long_text = f"{generate_text(random.Random(1), 50_000, 'fr')} İ Released under the MIT License."
    docs = documents(
        spark, [(None, long_text), (None, long_text), *enumerate(EDGE_CASE_TEXTS)]
    ).withColumn("findings", lit(0))
    first, second, *rest = scan_licenses(docs).collect()
    assert first == second and [
        long_text[finding.start : finding.end] for finding in first.findings
    ] == ["under the MIT License"]
    assert [row.findings for row in rest] == [[]] * len(EDGE_CASE_TEXTS)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_custom_templates_require_trigger_keyword(spark):
    custom_templates = [("Own", "Share this as you please.")]
    docs = documents(spark, [(1, "Note: share this as you please!")])
    with pytest.raises(ValueError):
        scan_licenses(docs, custom_templates)
    assert (
        scan_licenses(docs, custom_templates, ["share"]).first().findings[0].license
        == "Own"
    )
