"""Test that licence detection tolerates formatting changes but rejects altered terms."""

import textwrap

from staymart.llm.licence_texts import APACHE_HEADER, BSD_2, BSD_3, MIT
from staymart.llm.licences import (
    catalogue,
    load_common_licences,
    read_licence_files,
    scan_licences,
)
from tests.compare import physical_plan
from tests.llm.rows import EDGE_CASE_TEXTS, documents, generate_text

MIT_TEXT = "\n\n".join(MIT)

# The copyright holders are fictitious.
FULL_TEXT_CASES = [
    ("MIT", f"MIT License\n\nCopyright (c) 2031 Nobody\n\n{MIT_TEXT}\n"),
    (
        "MIT",
        f"© 1999 Someone Else\r\n{MIT_TEXT.upper().replace('SUBLICENSE', 'sub-licence')}",
    ),
    (
        "MIT",
        textwrap.indent(textwrap.fill(MIT_TEXT.replace(" and to", " & to"), 37), " * "),
    ),
    ("BSD-2-Clause", f"Copyright 2020 Nobody\nAll rights reserved.\n\n{BSD_2[0]}"),
    (
        "BSD-3-Clause",
        BSD_3[0].replace("\n1.", "\n (a)").replace("\nHOLDER OR", "\nOWNER OR"),
    ),
    (
        "Apache-2.0",
        textwrap.indent("\n\n".join(APACHE_HEADER).replace("http", "https"), "# "),
    ),
]
EMBEDDED_LICENCE_CASES = [
    (
        "GPL-3.0",
        f"{generate_text(1, 50)}\nThis work is licenced under the GNU General Public Licence v3.0",
    ),
    ("MIT", f"{generate_text(2, 50)}\n\n{MIT_TEXT}\n\n{generate_text(3, 50)}"),
    (
        "CC-BY-NC-4.0",
        "Released under the MIT License.\nwords\nLicensed under CC BY-NC 4.0.",
    ),
    ("ISC", f"{generate_text(4, 100_000)}\n// SPDX-License-Identifier: ISC"),
]
NO_LICENCE_TEXTS = [
    *EDGE_CASE_TEXTS,
    MIT_TEXT.replace("free of charge", "for a fee"),
    "It was never released under the MIT License.",
    "Copyright 2020 Nobody",
]


def test_detects_licences_without_python_udfs(spark):
    cases = [
        *FULL_TEXT_CASES,
        *EMBEDDED_LICENCE_CASES,
        *((None, text) for text in NO_LICENCE_TEXTS),
    ]
    rows = [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    docs_df = documents(spark, [*rows, rows[0], (None, "All rights reserved.")])
    scanned_df = scan_licences(docs_df, catalogue(load_common_licences(spark)))
    by_id = {row.doc_id: row for row in scanned_df.collect()}
    assert [by_id[n].licence for n in range(len(cases))] == [
        licence for licence, _ in cases
    ]
    assert {n for n in range(len(cases)) if by_id[n].is_licence_text} == set(
        range(len(FULL_TEXT_CASES))
    )
    assert by_id[len(FULL_TEXT_CASES) + 2].licences == ["CC-BY-NC-4.0", "MIT"]
    assert (by_id[None].family, len(by_id)) == ("proprietary", len(cases) + 1)
    assert not any(
        keyword in physical_plan(scanned_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_each_digest_maps_to_one_licence(spark):
    entries = set(catalogue(load_common_licences(spark)).collect())
    assert len({row.digest for row in entries}) == len(entries)


def test_custom_catalogue_and_empty_input(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Use it, but\nbring it back.")
    (tmp_path / "Blank.txt").write_text("---")
    catalogue_df = catalogue(read_licence_files(spark, str(tmp_path)))
    scanned_df = scan_licences(
        documents(spark, [(1, "USE IT but bring it back"), (2, "")]), catalogue_df
    )
    assert dict(scanned_df.select("doc_id", "licence").collect()) == {
        1: "House-1.0",
        2: None,
    }
    assert scan_licences(documents(spark, []), catalogue_df).collect() == []
