"""Tests for licence detection. The copyright holders and the custom licence are fictional."""

import textwrap
from importlib.metadata import distribution

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST, settings
from zonelake.llm import licence_texts
from zonelake.llm.licence_scan import read_catalog, scan_licences
from zonelake.llm.licence_texts import MIT, RIGHTS_RESERVED
from zonelake.llm.queries import document_licences

BSD_3 = licence_texts.BSD.format(third_clause=licence_texts.BSD_THIRD_CLAUSE)


def collect_licence_findings(spark, texts, catalog=None):
    findings = collect_by_id(scan_licences(corpus(spark, texts), catalog))
    return [
        (findings[doc_id].licences, findings[doc_id].is_licence_text)
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST])
def test_full_text_match_ignores_formatting_and_spelling_variants(spark, joins):
    spelling_variant = MIT.replace("sublicense", "sub-licence").replace(" and ", " & ")
    variants = [
        f"MIT License\n\nCopyright (c) 2021 Example Author\n\n{MIT}",
        f"The MIT Licence (MIT)\r\n© 1999-2004 Someone\r\n{MIT.upper()}",
        textwrap.indent(textwrap.fill(spelling_variant.replace('"', "”"), 30), " * "),
        MIT.replace("HOLDERS", "OWNERS"),
    ]
    bulleted_bsd = BSD_3.replace("1.", "*").replace("2.", "*").replace("3.", "*")
    with settings(spark, joins):
        findings = collect_licence_findings(
            spark,
            [*variants, f"Copyright 2020 X\nAll rights reserved.\n{bulleted_bsd}"],
        )
    assert findings == [(["MIT"], True)] * len(variants) + [(["BSD-3-Clause"], True)]


def test_detects_apache_licence_with_or_without_completed_appendix(spark):
    (licence_file,) = (
        file for file in distribution("pyarrow").files if file.name == "LICENSE.txt"
    )
    apache_text = licence_file.read_text().partition("-" * 20)[0]
    texts = [
        apache_text.replace("[yyyy]", "2031 Example"),
        apache_text.partition("APPENDIX")[0],
    ]
    assert collect_licence_findings(spark, texts) == [(["Apache-2.0"], True)] * 2


def test_detects_embedded_headers_and_notices(spark):
    header = textwrap.indent(textwrap.fill(licence_texts.APACHE_HEADER, 50), "# ")
    texts = [
        f"# Copyright 2024 Example Ltd\n#\n{header}\n#\nimport os",
        f"{EDGE_CASE_TEXTS[-1]}\n// SPDX-License-Identifier: MPL-2.0\nreleased under CC-BY-SA 4.0",
    ]
    assert collect_licence_findings(spark, texts) == [
        (["Apache-2.0"], False),
        (["CC-BY-SA-4.0", "MPL-2.0"], False),
    ]


def test_ignores_mentions_altered_terms_and_edge_case_texts(spark):
    texts = [
        "It is not released under the MIT License.",
        MIT.replace("free of charge", "for a fee"),
        "Copyright 2020 Nobody",
        generate_prose(0, 300),
        *EDGE_CASE_TEXTS,
    ]
    assert collect_licence_findings(spark, texts) == [([], False)] * len(texts)


def test_each_known_text_matches_only_its_own_licence(spark):
    licences, texts = zip(*licence_texts.iter_known_licence_texts())
    assert collect_licence_findings(spark, texts) == [
        ([licence], True) for licence in licences
    ]


def test_reads_custom_catalog_from_directory(spark, tmp_path):
    for name, text in {"Tea-1.0": "Use it,\n\nand send tea.", "Blank": "--"}.items():
        (tmp_path / f"{name}.txt").write_text(text)
    findings = collect_licence_findings(
        spark, ["USE IT & SEND TEA", MIT, ""], read_catalog(spark, str(tmp_path))
    )
    assert findings == [(["Tea-1.0"], True), ([], False), ([], False)]


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_input(spark):
    documents = with_conflicting_columns(corpus(spark, [MIT, MIT, MIT], [1, 1, None]))
    findings = collect_by_id(scan_licences(documents))
    assert {doc_id: row.licences for doc_id, row in findings.items()} == {
        1: ["MIT"],
        None: ["MIT"],
    }
    assert scan_licences(corpus(spark, [])).isEmpty()


def test_detects_notices_in_sample(spark, sample_dir, sample_texts):
    licence_by_phrase = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "GNU General": "GPL-3.0",
        "All rights reserved": RIGHTS_RESERVED,
        "MIT License": "MIT",
    }
    findings = collect_by_id(document_licences(spark, sample_dir))
    assert any(row.licences for row in findings.values())
    for doc_id, text in sample_texts.items():
        assert findings[doc_id].licences == [
            licence for phrase, licence in licence_by_phrase.items() if phrase in text
        ]
