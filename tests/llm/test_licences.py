"""Tests for licence detection. All copyright holders are fictional."""

import re
import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from postmart.llm.licences import scan_licences
from postmart.llm.licences.long_texts import FULL_TEXT_DIGESTS, NO_APPENDIX_DIGESTS
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import make_df, get_executed_plan

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Debian-based systems install the published texts of the long licences here.
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")


def body(licence):
    """Return a licence's text without its copyright line."""
    return (
        (files("postmart.llm.licences") / f"texts/{licence}.txt")
        .read_text()
        .split("\n", 2)[2]
    )


def test_matches_reformatted_licences_but_not_modified_terms(spark):
    mit, bsd = body("MIT"), body("BSD-3-Clause")
    commented = textwrap.indent(textwrap.fill(mit, 44), " * ").replace("\n", "\r\n")
    bulleted = re.sub(r"(?m)^\d\.", "*", bsd).replace(
        "COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR"
    )
    cases = [
        (f"MIT License\n\nCopyright (c) 2020 Jo Example\n\n{mit}", ["MIT"], True),
        (f"/* © 2001 Example Ltd\n{commented} */", ["MIT"], True),
        (
            mit.upper().replace("SUBLICENSE", "sub-licence").replace(" AND ", " & "),
            ["MIT"],
            True,
        ),
        (
            f"Copyright 1999 Example.\nAll rights reserved.\n{bulleted}",
            ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
            True,
        ),
        (body("BSD-2-Clause"), ["BSD-2-Clause"], True),
        (body("Apache-2.0").replace("http:", "https:"), ["Apache-2.0"], True),
        (mit.replace("free of charge", "for a fee"), [], False),
        (
            f"{generate_text(1, 100_000)}\nreleased under the MIT licence",
            ["MIT"],
            False,
        ),
        (
            f"Licensed under\nCC BY-NC 4.0.\n \n{generate_text(2, 9)}",
            ["CC-BY-NC-4.0"],
            False,
        ),
        (
            "Text\nCopyright 2020 Example. All rights reserved.",
            [ALL_RIGHTS_RESERVED],
            False,
        ),
        ("It is not released under the MIT License.", [], False),
    ]
    rows = [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    result_df = scan_licences(
        make_documents_df(spark, [*rows, rows[0], (None, mit), *EDGE_CASE_ROWS])
    )
    assert not re.search("Python|Arrow", get_executed_plan(result_df))
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    expected += [
        expected[0],
        (None, ["MIT"], True),
        *((row[0], [], False) for row in EDGE_CASE_ROWS),
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_detects_multi_paragraph_licences_embedded_in_documents(choppy_spark):
    names = [
        path.name[:-4] for path in (files("postmart.llm.licences") / "texts").iterdir()
    ]
    mit, header = body("MIT"), textwrap.indent(
        body("Apache-2.0"), "# ", lambda line: True
    )
    cases = [(body(name), [name]) for name in names if name != "MPL-2.0"]
    cases += [
        (f"{mit}\n{generate_text(3, 9)}\n\n{body('ISC')}\n{mit}", ["ISC", "MIT"]),
        (f"#!/bin/sh\n{header}echo done", ["Apache-2.0"]),
        ("\n".join(mit.split()), ["MIT"]),
        (mit.replace("shall be included", "may be included"), []),
        (mit.replace("\n\n", "\n\nNot for sale.\n\n", 1), []),
        (f"{mit.strip()} Except on Sundays.", []),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    rows = [
        (n, f"{generate_text(1, 40)}\n\n{text}\n\n{generate_text(2, 40)}")
        for n, (text, _) in cases_with_ids
    ]
    result_df = scan_licences(make_documents_df(choppy_spark, rows))
    assert sort_rows(result_df.collect()) == sort_rows(
        (n, licences, False) for n, (_, licences) in cases_with_ids
    )


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="this system has no licence texts"
)
def test_matches_long_licences_verbatim_with_placeholders_filled_or_without_appendix(
    spark,
):
    def read_system_licence(licence):
        name = re.sub(r"(\.0)?-only|-1\.0-Perl", "", licence)
        return (SYSTEM_LICENCES_DIR / name).read_text()

    end_marker = "END OF TERMS AND CONDITIONS"
    cases = [(licence, read_system_licence(licence)) for licence in FULL_TEXT_DIGESTS]
    cases += [
        (licence, read_system_licence(licence).split(end_marker)[0] + end_marker)
        for licence in NO_APPENDIX_DIGESTS
    ]
    for holder in ("2020 Jo Example", "{yyyy} {name of copyright owner}"):
        filled_text = read_system_licence("Apache-2.0").replace(
            "[yyyy] [name of copyright owner]", holder
        )
        cases.append(("Apache-2.0", filled_text))
    docs = make_documents_df(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    )
    for row, (licence, _) in zip(
        sorted(scan_licences(docs).collect()), cases, strict=True
    ):
        assert row.is_licence_text and licence in row.licences

    rows = [
        (n, f"{generate_text(1, 9)}\n\n{text}\n\n{generate_text(2, 9)}")
        for n, (_, text) in enumerate(cases)
    ]
    # MPL 1.1 has a standalone "All Rights Reserved" line, which is detected as a separate notice.
    expected_licences = [
        [ALL_RIGHTS_RESERVED, licence] if licence == "MPL-1.1" else [licence]
        for licence, _ in cases
    ]
    expected = [(n, licences, False) for n, licences in enumerate(expected_licences)]
    assert sort_rows(
        scan_licences(make_documents_df(spark, rows)).collect()
    ) == sort_rows(expected)


def test_detects_custom_licence_embedded_in_document(spark):
    terms = "Déjà vu\n\nDo as you like.\n\nAll rights reserved."
    licences_df = make_df(
        spark, "licence_id string, text string", [{"licence_id": "Own", "text": terms}]
    )
    docs = make_documents_df(spark, [(1, f"日本語\n\n{terms}\n\nThe end")])
    assert sort_rows(scan_licences(docs, licences_df).collect()) == [
        (1, ["Own"], False)
    ]


def test_handles_custom_licence_list_and_empty_inputs(spark):
    schema = "licence_id string, text string"
    licences_df = make_df(
        spark,
        schema,
        [{"licence_id": "Own", "text": "Do as you like."}, {"licence_id": "X"}],
    )
    docs = make_documents_df(spark, [(1, "DO AS\nYOU LIKE"), (2, "")])
    assert sort_rows(scan_licences(docs, licences_df).collect()) == [
        (1, ["Own"], True),
        (2, [], False),
    ]
    assert (
        scan_licences(docs, make_df(spark, schema, []))
        .filter("is_licence_text")
        .collect()
        == []
    )
    assert scan_licences(make_documents_df(spark, [])).collect() == []
