"""Licence lookup. The owners and the house licence are made up for the tests."""

import re
import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from hoopcast.llm.license_catalog import ALL_RIGHTS_RESERVED, read_catalog
from hoopcast.llm.licenses import scan_licenses
from hoopcast.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    generate_text,
    with_colliding_columns,
)

CATALOG_SCHEMA = "license string, text string"
# Debian-based systems store the official texts of the long licenses here.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def full_text(spdx_id: str) -> str:
    return (files("hoopcast.llm") / "license_texts" / f"{spdx_id}.txt").read_text(
        encoding="utf-8"
    )


def test_license_texts_match_exactly_after_normalization(spark):
    mit, bsd, apache = map(full_text, ("MIT", "BSD-3-Clause", "Apache-2.0"))
    header = textwrap.indent(apache.replace("http:", "https:"), "// ")
    reformatted_bsd = re.sub(r"(?m)^\d\.", " *", bsd).replace("HOLDER OR", "OWNER OR")
    expected = {
        f"MIT License\r\n\r\nCopyright (c) 2020-2024 Nobody\r\n\r\n{mit}": (
            ["MIT"],
            "text",
        ),
        textwrap.fill(mit.upper().replace("LICENSE", "LICENCE"), 30): (["MIT"], "text"),
        mit.replace(" and ", " & ").replace('"', "“"): (["MIT"], "text"),
        f"© 1999 Nobody. All rights reserved.\n{reformatted_bsd}": (
            ["BSD-3-Clause"],
            "text",
        ),
        full_text("BSD-2-Clause"): (["BSD-2-Clause"], "text"),
        f"// Copyright 2021 Nobody\n{header}": (["Apache-2.0"], "text"),
        mit.replace("without restriction", "with restriction"): ([], None),
        f"{mit}\nOnly for good.": ([], None),
        f"{generate_text(0, 50)}\n\nReleased under the\nMIT License.\n\nMore.": (
            ["MIT"],
            "paragraph",
        ),
        f"{generate_text(0, 90_000)}\nLicensed under CC BY-NC 4.0.\nAll rights reserved.": (
            ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED],
            "line",
        ),
        "x = 1\n# SPDX-License-Identifier: GPL-2.0": (["GPL-2.0"], "line"),
        "Copyright 2020 Nobody. Licensed under the GPLv3.": (["GPL-3.0"], "text"),
        "This work is not licensed under the MIT License.": ([], None),
        **dict.fromkeys(EDGE_CASE_TEXTS, ([], None)),
    }
    docs = with_colliding_columns(
        documents(spark, enumerate(expected)), "license", "digest"
    )
    scanned = scan_licenses(docs)
    assert_no_python_udfs(scanned)
    assert [row[1:] for row in scanned.orderBy("doc_id").collect()] == list(
        expected.values()
    )


def test_holder_placeholder_accepts_name_but_not_extra_terms(spark):
    bsd = " ".join(full_text("BSD-3-Clause").replace("\n\n", "|").split()).replace(
        "|", "\n\n"
    )
    with_holder = bsd.replace(
        "name of the copyright holder", "name of Nobody & Co., Ltd."
    )
    with_holder = with_holder.replace(
        "SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS", "SHALL NOBODY"
    )
    assert "Nobody & Co." in with_holder and "SHALL NOBODY" in with_holder
    with_extra_terms = with_holder.replace(
        "Ltd.", "who also forbids any commercial use of this work by anyone,"
    )
    scanned = scan_licenses(documents(spark, [(1, with_holder), (2, with_extra_terms)]))
    assert sorted(scanned.collect()) == [(1, ["BSD-3-Clause"], "text"), (2, [], None)]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="needs the system's licence texts"
)
def test_stored_digests_match_official_long_license_texts(spark):
    spdx_ids = {"Apache-2.0": "Apache-2.0", "GPL-3": "GPL-3.0", "MPL-2.0": "MPL-2.0"}
    expected = {
        (SYSTEM_LICENSES_DIR / name).read_text(): [spdx_id]
        for name, spdx_id in spdx_ids.items()
    }
    apache = next(iter(expected))
    expected[apache.partition("APPENDIX")[0].replace("\n", "\r\n")] = ["Apache-2.0"]
    expected[apache.replace("[yyyy] [name of copyright owner]", "2021 Nobody")] = [
        "Apache-2.0"
    ]
    expected[apache.replace("irrevocable", "revocable")] = []
    scanned = scan_licenses(documents(spark, enumerate(expected))).orderBy("doc_id")
    assert [row.licenses for row in scanned.collect()] == list(expected.values())


def test_reads_catalog_from_directory(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Use it well.\n\nShare it too.\n")
    (tmp_path / "notes.md").write_text("Not a licence.")
    docs = documents(spark, [(1, "use it well, share it too"), (2, "Not a licence.")])
    scanned = scan_licenses(docs, read_catalog(spark, str(tmp_path)))
    assert sorted(scanned.collect()) == [(1, ["House-1.0"], "text"), (2, [], None)]


def test_supports_custom_catalog_too_large_to_broadcast(spark):
    entries = [
        ("House", "Use it well."),
        ("House", "use it, well"),
        (None, "x"),
        ("Blank", "..."),
    ]
    docs = documents(
        spark, [*[(1, "USE IT WELL")] * 2, (None, "x"), (None, ""), (2, "")]
    )
    scanned = scan_licenses(
        docs, create_small_df(spark, entries, CATALOG_SCHEMA), broadcast_digests=0
    )
    assert dict(scanned.drop("scope").collect()) == {1: ["House"], None: [], 2: []}


def test_handles_empty_catalog_and_empty_input(spark):
    empty_catalog = create_small_df(spark, [], CATALOG_SCHEMA)
    assert scan_licenses(documents(spark, [(1, "x")]), empty_catalog).collect() == [
        (1, [], None)
    ]
    assert scan_licenses(documents(spark, []), empty_catalog).collect() == []
