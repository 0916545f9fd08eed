import textwrap
from pathlib import Path

import pytest

from tests.helpers import assert_rows, collect_dicts
from tests.llm.builders import documents, make_text
from tickerlake.llm.license_texts import LICENSES, License
from tickerlake.llm.licenses import build_license_digests, scan_licenses

LICENSE_TEXTS = {entry.license_id: entry.texts[0] for entry in LICENSES if entry.texts}
MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]
NO_LICENSE_RESULT = ([], "unknown", None)

CASES = {
    "exact": (MIT, (["MIT"], "permissive", "text")),
    "title and copyright": (
        f"MIT License\n\nCopyright (c) 2031 A. Person\n{MIT}",
        (["MIT"], "permissive", "text"),
    ),
    "case and punctuation": (
        MIT.upper().replace('"', "“").replace(",", " ;"),
        (["MIT"], "permissive", "text"),
    ),
    "spelling": (
        MIT.replace("sublicense", "sub-licence").replace(" and ", " & "),
        (["MIT"], "permissive", "text"),
    ),
    "a narrow comment": (
        "\r\n * ".join(textwrap.wrap(MIT, 17)),
        (["MIT"], "permissive", "text"),
    ),
    "bullets and owners": (
        "© 2031 Someone. All rights reserved.\n"
        + BSD.replace("\n2.", "\n*").replace("HOLDER OR", "OWNER OR"),
        (["BSD-3-Clause"], "permissive", "text"),
    ),
    "a named holder": (
        BSD.replace("the copyright holder", "Made Up Ltd.").replace(
            "THE COPYRIGHT HOLDER", "MADE UP\nLTD"
        ),
        (["BSD-3-Clause"], "permissive", "text"),
    ),
    "a named author": (
        LICENSE_TEXTS["ISC"].replace("THE AUTHOR", "A. PERSON"),
        (["ISC"], "permissive", "text"),
    ),
    "a header over code": (
        textwrap.indent(MIT, "# ") + "print(1)",
        (["MIT"], "permissive", "notice"),
    ),
    "a bundle": (
        f"One part:{BSD}Another part:{MIT}",
        (["BSD-3-Clause", "MIT"], "permissive", "notice"),
    ),
    "one clause more": (
        BSD.replace("\nTHIS SOFTWARE IS", "\n4. Not for sale.\n\nTHIS SOFTWARE IS"),
        NO_LICENSE_RESULT,
    ),
    "one clause fewer": (
        LICENSE_TEXTS["BSD-2-Clause"],
        (["BSD-2-Clause"], "permissive", "text"),
    ),
    "one word changed": (
        MIT.replace("hereby granted", "not granted"),
        NO_LICENSE_RESULT,
    ),
    "a notice": (
        f"{make_text(1)}\nLicenced under the Apache Licence v2.0",
        (["Apache-2.0"], "permissive", "notice"),
    ),
    "two notices": (
        "Released under the MIT License.\nLicensed under CC BY-NC 4.0.",
        (["CC-BY-NC-4.0", "MIT"], "noncommercial", "notice"),
    ),
    "a header paragraph": (
        f"{make_text(2)}\n{LICENSE_TEXTS['GPL-3.0']}\n{make_text(3)}",
        (["GPL-3.0"], "copyleft", "notice"),
    ),
    "reserved": (
        "x\nAll rights reserved.",
        (["LicenseRef-All-Rights-Reserved"], "proprietary", "notice"),
    ),
    "yet granted": (
        "x\nAll rights reserved.\nSPDX-License-Identifier: ISC",
        (["ISC"], "permissive", "notice"),
    ),
    "an article": ("x\nAvailable under a GPL v3", (["GPL-3.0"], "copyleft", "notice")),
    "a mere mention": (
        "This is not released under the MIT License.\nMit.",
        NO_LICENSE_RESULT,
    ),
    "very long": (
        make_text(4, 100_000) + "\nLicensed under MIT",
        (["MIT"], "permissive", "notice"),
    ),
    "empty": ("", NO_LICENSE_RESULT),
    "null": (None, NO_LICENSE_RESULT),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(CASES.values())]
    return collect_dicts(scan_licenses(documents(spark, rows + [(None, MIT)] * 2)))


@pytest.mark.parametrize("name", CASES)
def test_detects_expected_licenses(scanned, name):
    [row] = [row for row in scanned if row["doc_id"] == list(CASES).index(name)]
    assert (row["license_ids"], row["category"], row["scope"]) == CASES[name][1]


def test_preserves_duplicate_rows_with_null_id(scanned):
    assert [row["license_ids"] for row in scanned if row["doc_id"] is None] == [
        ["MIT"]
    ] * 2


def test_matches_custom_license_by_digest(spark):
    [scan] = scan_licenses(
        documents(spark, [(1, f"{make_text(5)} copyright owner")])
    ).collect()
    custom_license = License(
        "LicenseRef-Own", "copyleft", digests=(scan.canonical_sha256,)
    )
    docs = documents(
        spark, [(1, f"{make_text(5).upper()} Copyright\nOwner."), (2, make_text(6))]
    )
    assert_rows(
        scan_licenses(docs, [custom_license]).select("doc_id", "category"),
        [(1, "copyleft"), (2, "unknown")],
    )


def test_stored_digests_match_published_license_texts(spark):
    license_dir = Path("/usr/share/common-licenses")
    files = {
        entry.license_id: file
        for entry in LICENSES
        for file in (
            license_dir / entry.license_id,
            license_dir / entry.license_id.removesuffix(".0"),
        )
        if entry.digests and file.exists()
    }
    if not files:
        pytest.skip("this system keeps no copies of the common licences")
    result_df = scan_licenses(
        documents(spark, list(enumerate(file.read_text() for file in files.values())))
    )
    expected = [(doc_id, license_id, "text") for doc_id, license_id in enumerate(files)]
    assert_rows(
        result_df.selectExpr("doc_id", "array_join(license_ids, ',')", "scope"),
        expected,
    )


def test_digests_are_unique_across_licenses(spark):
    assert (
        build_license_digests(spark)
        .distinct()
        .groupBy("digest")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_handles_empty_input(spark):
    assert_rows(scan_licenses(documents(spark, [])), [])
