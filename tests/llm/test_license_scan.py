"""License scanner tests. The files and their copyright holders are fictitious."""

import math
import textwrap

import pytest

from fleetgauge.llm import tables
from fleetgauge.llm.license_scan import scan_licenses
from fleetgauge.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    load_license_texts,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    stored,
)
from tests.support import values

NOTICES = dict(TEMPLATES)


def run_license_scan(spark, files, **options):
    rows = [(doc_id, text, None, path) for doc_id, (path, text) in enumerate(files)]
    return scan_licenses(documents(spark, rows), path_column="source", **options)


def make_source_with_header(notice):
    lines = [
        "Copyright 2020 Example Ltd. All rights reserved.",
        "",
        *textwrap.wrap(notice, 70),
    ]
    return "".join(f"# {line}\n" for line in lines) + "\nimport os\nprint(os.name)\n"


def test_detects_notices_at_any_position_and_ignores_mentions(spark):
    cases = [
        (spdx, f"{generate_text(1, 200)}\n{text}\n{generate_text(2)}")
        for spdx, text in TEMPLATES
    ]
    cases += [(spdx, make_source_with_header(text)) for spdx, text in NOTICES.items()]
    cases += [
        (
            "MIT",
            f"{generate_text(3)} Released under the MIT License. {generate_text(4)}",
        ),
        (
            None,
            "She lost her driving license, and asked the public for permission to cycle.",
        ),
        (None, "The MIT campus was released from a copyright dispute."),
    ]
    actual = values(
        run_license_scan(spark, [("file", text) for _, text in cases]),
        "doc_id",
        "license",
    )
    assert [spdx for _, spdx in actual] == [spdx for spdx, _ in cases]


def test_cosine_similarity_matches_hand_computed_value(spark):
    templates = [("A", "license alpha"), ("B", "license beta")]
    result = run_license_scan(
        spark, [("f", "License alpha alpha gamma")], templates=templates
    )
    common_idf = math.log(2)
    rare_idf = math.log(3)
    repeated_tf = 1 + math.log(2)
    norm_product = math.hypot(common_idf, rare_idf) * math.hypot(
        common_idf, repeated_tf * rare_idf, rare_idf
    )
    cosine = (common_idf**2 + repeated_tf * rare_idf**2) / norm_product
    assert values(result, "license", "cosine") == [
        ("A", pytest.approx(cosine, abs=1e-6))
    ]


def test_files_inherit_from_nearest_license_file(spark, split):
    files = {
        "LICENSE": (NOTICES["ISC"], "ISC", "LICENSE"),
        "top.txt": ("", "ISC", "LICENSE"),
        "a/COPYING": (NOTICES["GPL-3.0"], "GPL-3.0", "a/COPYING"),
        "a/LICENSE-MIT": (NOTICES["MIT"], "MIT", "a/LICENSE-MIT"),
        "a/b/license.md": (" \n", "GPL-3.0", "a/COPYING"),
        "a/b/license.py": ("import os", "GPL-3.0", "a/COPYING"),
        "a/b/own.py": (
            make_source_with_header(NOTICES["Apache-2.0"]),
            "Apache-2.0",
            "a/b/own.py",
        ),
        "./a//b/c/deep.py": (None, "GPL-3.0", "a/COPYING"),
        "ab/other.py": ("x", "ISC", "LICENSE"),
        None: ("x", None, None),
    }
    result = run_license_scan(
        spark, [(path, text) for path, (text, _, _) in files.items()]
    )
    expected = [
        (
            path,
            spdx,
            source,
            "none" if not spdx else "own" if source == path else "inherited",
        )
        for path, (_, spdx, source) in files.items()
    ]
    assert values(result, "path", "license", "declared_in", "origin") == sort_rows(
        expected
    )


def test_full_license_text_takes_precedence_over_title(spark):
    texts = load_license_texts()
    cases = [
        *texts.items(),
        # Synthetic variants of the published license texts.
        ("GPL-2.0", texts["GPL-2.0"].partition("END OF TERMS")[0]),
        ("LGPL-2.1", "Copyright Example Ltd.\n" + textwrap.fill(texts["LGPL-2.1"], 60)),
        ("AGPL-3.0", texts["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL")),
        ("MIT", f"{NOTICES['MIT']}\n\nBundled code:\n{texts['Apache-2.0']}"),
    ]
    files = [(f"{n}/COPYING", text) for n, (_, text) in enumerate(cases)]
    files += [(f"{n}/src/main.c", "int x;") for n in range(len(cases))]
    actual = values(run_license_scan(spark, files), "doc_id", "license")
    assert [spdx for _, spdx in actual] == [spdx for spdx, _ in cases] * 2


def test_unrecognized_license_blocks_inheritance_from_parent_directory(spark):
    files = {
        "LICENSE": NOTICES["MIT"],
        "vendor/LICENSE-1.0.txt": "Ask us.",
        "vendor/lib/closed.py": "x",
        "vendor/open/COPYRIGHT": "See the other file.",
        "vendor/open/LICENSE": NOTICES["ISC"],
        "vendor/open/free.py": "x",
        "vendor/own.py": make_source_with_header(NOTICES["Apache-2.0"]),
    }
    python_files_df = run_license_scan(spark, files.items()).filter("path LIKE '%.py'")
    assert values(python_files_df, "path", "license", "origin", "declared_in") == [
        ("vendor/lib/closed.py", None, "unrecognised", "vendor/LICENSE-1.0.txt"),
        ("vendor/open/free.py", "ISC", "inherited", "vendor/open/LICENSE"),
        ("vendor/own.py", "Apache-2.0", "own", "vendor/own.py"),
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_returns_one_result_per_input_row(spark, rows):
    result = scan_licenses(documents(spark, rows), path_column="key")
    assert values(result, "doc_id", "origin") == sort_rows(
        (doc_id, "none") for doc_id, _ in rows
    )


def test_detects_license_notices_in_sample(spark, sample_dir):
    spdx_by_phrase = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "General Public License": "GPL-3.0",
        "MIT License": "MIT",
        "rights reserved": ALL_RIGHTS_RESERVED,
    }
    expected = [
        (
            doc_id,
            next(
                (spdx for phrase, spdx in spdx_by_phrase.items() if phrase in text),
                None,
            ),
        )
        for doc_id, text in stored(sample_dir, "documents", "doc_id", "text")
    ]
    result = scan_licenses(tables.documents(spark, sample_dir), path_column="source")
    assert values(result, "doc_id", "license") == sorted(expected)
