import re
import textwrap
from pathlib import Path

import pytest

from snaptide.llm.known_licenses import (
    LICENSE_TEXTS,
    load_known_licenses,
    read_licenses,
)
from snaptide.llm.licenses import scan_licenses
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, to_tuples

# The copyright holders in these texts are fictional.
APACHE_HEADER = textwrap.indent(
    "Copyright 2021 Example Works\n" + LICENSE_TEXTS["Apache-2.0"],
    " * ",
    lambda line: True,
)
BSD_VARIANT = (
    LICENSE_TEXTS["BSD-3-Clause"]
    .replace("COPYRIGHT HOLDER", "COPYRIGHT\nOWNER")
    .replace('"AS IS"', "“as is”")
)
LICENSE_CASES = [
    (
        "MIT License\n\nCopyright (c) 2024 Jo Example\n" + LICENSE_TEXTS["MIT"],
        ["MIT"],
        "permissive",
        True,
    ),
    (
        textwrap.fill(
            LICENSE_TEXTS["MIT"].upper().replace("SUBLICENSE", "sub-licence"), 20
        ),
        ["MIT"],
        "permissive",
        True,
    ),
    (
        "© 1999 Example\r\nAll rights reserved.\r\n" + BSD_VARIANT,
        ["BSD-3-Clause"],
        "permissive",
        True,
    ),
    (LICENSE_TEXTS["BSD-2-Clause"], ["BSD-2-Clause"], "permissive", True),
    (
        re.sub(r"\d\. ", "  - ", LICENSE_TEXTS["BSD-3-Clause"]),
        ["BSD-3-Clause"],
        "permissive",
        True,
    ),
    (
        f"/*\n{APACHE_HEADER.replace('http:', 'https:')} */",
        ["Apache-2.0"],
        "permissive",
        True,
    ),
    (LICENSE_TEXTS["MIT"].replace("and/or sell", "but not sell"), [], None, False),
    (
        f"{generate_text(150_000, 1)}\nRELEASED under the M.I.T. licence!",
        ["MIT"],
        "permissive",
        False,
    ),
    (
        "Intro\n\nLicensed under the GNU General\nPublic License, version 3.\n\nEnd",
        ["GPL-3.0"],
        "copyleft",
        False,
    ),
    (
        "Licensed under CC BY-NC 4.0.\n// License: MIT\nLicense: MIT",
        ["CC-BY-NC-4.0", "MIT"],
        "non-commercial",
        False,
    ),
    (
        "A story.\nAll rights reserved.",
        ["LicenseRef-All-Rights-Reserved"],
        "reserved",
        False,
    ),
    ("It is not released under the MIT License.", [], None, False),
    ("Copyright 2020 Example", [], None, False),
    ("", [], None, False),
    (None, [], None, False),
]

# Debian-based distributions ship the full texts of the long licenses under these file names.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
LONG_LICENSES = "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-2.1 LGPL-3 MPL-1.1 MPL-2.0".split()


def test_license_matching_ignores_formatting_but_not_wording_changes(spark):
    expected = [(doc_id, *case) for doc_id, case in enumerate(LICENSE_CASES)]
    expected += [
        expected[0],
        (0, *LICENSE_CASES[3]),
        (None, *LICENSE_CASES[3]),
        (None, *LICENSE_CASES[-1]),
    ]
    assert_same_rows(
        scan_licenses(documents(spark, [row[:2] for row in expected])), expected
    )


def test_each_built_in_text_matches_only_its_own_license(spark):
    known_licenses = to_tuples(load_known_licenses(spark))
    result = scan_licenses(
        documents(spark, enumerate(text for *_, text in known_licenses))
    )
    assert_same_rows(
        result.select("licenses", "text"),
        [([name], text) for name, _, text in known_licenses],
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="this system has no folder of licence texts",
)
def test_long_licenses_match_with_or_without_appendix_but_not_when_amended(spark):
    expected = []
    for name in LONG_LICENSES:
        text, spdx_id = (SYSTEM_LICENSES_DIR / name).read_text(), (
            name if "." in name else f"{name}.0"
        )
        terms_only = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        with_copyright = text.replace(
            "[yyyy] [name of copyright owner]", "2021 Example Works"
        )
        reformatted = text.upper().replace("LICENSE", "LICENCE").replace("\n", "\r\n")
        expected += [
            (variant, [spdx_id], True)
            for variant in (text, terms_only, with_copyright, reformatted)
        ]
        quoted_notices = ["LicenseRef-All-Rights-Reserved"] if name == "MPL-1.1" else []
        expected.append(
            (f"{text}\nNo commercial use is allowed.", quoted_notices, False)
        )
    result = scan_licenses(documents(spark, enumerate(text for text, *_ in expected)))
    assert_same_rows(
        result.select("doc_id", "licenses", "is_license_text"),
        [(doc_id, *row[1:]) for doc_id, row in enumerate(expected)],
    )


def test_reads_custom_licenses_from_directory(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text(
        "Use it in your organisation.\n\nShare & enjoy."
    )
    (tmp_path / "Blank.txt").write_text("...")
    docs = documents(
        spark, [(1, "use it in your organization; share and enjoy"), (2, "?")]
    )
    result = scan_licenses(docs, read_licenses(spark, str(tmp_path), "permissive"))
    assert_same_rows(result.select("doc_id", "licenses"), [(1, ["House-1.0"]), (2, [])])


def test_plan_uses_broadcast_join_and_no_python_udfs(spark, capsys):
    scan_licenses(documents(spark, [(1, "text")])).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow", "RDD"))
