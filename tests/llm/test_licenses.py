"""Tests for license detection by cosine similarity and inheritance from the nearest directory, on synthetic files."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest

from tabclass.llm.license_texts import ALL_RIGHTS_RESERVED, TEMPLATES
from tabclass.llm.licenses import UNRECOGNISED, LicenseTemplates, scan_licenses
from tests.helpers import assert_rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_edge_case_table,
    generate_text,
)

LICENSE_TEXTS = {name: text for name, text in TEMPLATES if len(text) > 150}

BSD_3_FILE = """Copyright (c) 2020, Jo Doe
All rights reserved.

Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:

 * Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

 * Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

 * Neither the name of Example Works nor the names of its contributors
   may be used to endorse or promote products derived from this software without
   specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT OWNER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""


def make_files_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, "doc_id LONG, path STRING, text STRING")


def run_license_detection(spark, texts, **options):
    result = scan_licenses(
        make_files_df(spark, [(None, text) for text in texts]), **options
    )
    return result.orderBy("doc_id").collect()


def test_identifies_every_template_embedded_in_prose(spark):
    rows = run_license_detection(
        spark,
        [
            f"{generate_text(1)}.\n\n{text}\n\n{generate_text(2)}"
            for _, text in TEMPLATES
        ],
    )
    assert [row.license for row in rows] == [name for name, _ in TEMPLATES]


def test_detects_realistic_headers_without_false_positives(spark):
    comment = textwrap.indent(
        textwrap.fill(" ".join(LICENSE_TEXTS["GPL-2.0"].split()), 50), " * "
    )
    expected = {
        f"/*\n * Copyright 2020 Jo Doe\n *\n{comment}\n */\nint main() {{}}": "GPL-2.0",
        f"Copyright Jo Doe. All rights reserved.\n\n{LICENSE_TEXTS['BSD-3-Clause']}": "BSD-3-Clause",
        f"{generate_text(1)}. LICENSED UNDER THE MIT LICENSE! {generate_text(2)}": "MIT",
        f"{LONG_TEXT}\nAll rights reserved": ALL_RIGHTS_RESERVED,
        "# SPDX-License-Identifier: Apache-2.0\nimport os": "Apache-2.0",
        "Wer kommt?\nMit.": None,
        "She lost her license under the bridge.": None,
        "MIT released version 3 of the work to the general public.": None,
    }
    assert [row.license for row in run_license_detection(spark, expected)] == list(
        expected.values()
    )


def test_multi_paragraph_license_is_matched_as_a_whole(spark):
    bsd_2_text = "\n\n".join(
        paragraph
        for paragraph in BSD_3_FILE.split("\n\n")
        if "Neither" not in paragraph
    )
    files = []
    for name, text in {"BSD-3-Clause": BSD_3_FILE, "BSD-2-Clause": bsd_2_text}.items():
        header = textwrap.indent(text, "# ", lambda line: True)
        files += [
            (f"{name}/LICENSE", text, name),
            (f"{name}/src/main.py", "pass", name),
        ]
        files += [(f"{name}.py", f"{header}\n{generate_text(1, 2000)}", name)]
    actual = scan_licenses(make_files_df(spark, [row[:2] for row in files])).select(
        "path", "license"
    )
    assert_rows(actual, [(path, name) for path, _, name in files])


def test_first_full_license_takes_precedence_over_bundled_licenses(spark):
    apache = max((text for name, text in TEMPLATES if name == "Apache-2.0"), key=len)
    texts = [
        f"{BSD_3_FILE}\nBundled works:\n\n{apache}",
        f"{apache}\nBundled works:\n\n{BSD_3_FILE}",
    ]
    assert [row.license for row in run_license_detection(spark, texts)] == [
        "BSD-3-Clause",
        "Apache-2.0",
    ]


def test_near_identical_licenses_are_distinguished_by_title(spark):
    full_texts = {name: text for name, text in TEMPLATES if len(text) > 10_000}
    # Synthetic inputs: the text of one license with the title of a related license.
    expected = {
        re.sub(
            "(?i)GNU General", "GNU Affero General", full_texts["GPL-3.0"]
        ): "AGPL-3.0",
        full_texts["CC-BY-SA-4.0"].replace(
            "-ShareAlike", "-NonCommercial"
        ): "CC-BY-NC-4.0",
        full_texts["CC-BY-SA-4.0"].replace("-ShareAlike", ""): "CC-BY-4.0",
    }
    assert [row.license for row in run_license_detection(spark, expected)] == list(
        expected.values()
    )


@pytest.mark.parametrize("min_cosine", [0.4, 0.8])
def test_pruning_preserves_all_matches(spark, min_cosine):
    template_texts = [
        ("A", "free to use and to copy"),
        ("B", "copy only with leave"),
        ("C", "use with care"),
    ]
    templates = LicenseTemplates(template_texts)
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices([*templates.idf, "x", "y"], k=rng.randint(1, 8)))
        for _ in range(400)
    ]

    def best_cosine(text):
        counts = Counter(re.findall(r"\w+", text))
        weights = {
            t: (1 + math.log(n)) * templates.idf.get(t, templates.unknown_idf)
            for t, n in counts.items()
        }
        max_dot = max(
            sum(w * vector.get(t, 0) for t, w in weights.items())
            for vector in templates.vectors
        )
        return (
            cosine
            if (cosine := max_dot / math.hypot(*weights.values())) >= min_cosine
            else None
        )

    rows = run_license_detection(
        spark, texts, templates=templates, min_cosine=min_cosine
    )
    assert [row.cosine for row in rows] == pytest.approx(
        [best_cosine(text) for text in texts]
    )


@pytest.mark.parametrize("is_huge", [False, True])
def test_inherits_from_nearest_license_file(spark, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    files = [
        ("app/LICENSE", LICENSE_TEXTS["MIT"], "MIT", "app/LICENSE"),
        ("app/main.py", "pass", "MIT", "app/LICENSE"),
        ("/app//a/b/deep.py", None, "MIT", "app/LICENSE"),
        ("app/license.py", "pass", "MIT", "app/LICENSE"),
        ("app/own.py", "Licensed under CC BY 4.0.", "CC-BY-4.0", "app/own.py"),
        (
            "app/lib/COPYING.txt",
            LICENSE_TEXTS["GPL-3.0"],
            "GPL-3.0",
            "app/lib/COPYING.txt",
        ),
        ("app/lib/LICENSE", "Ask us.", UNRECOGNISED, "app/lib/LICENSE"),
        ("app/lib/x/y.c", "", "GPL-3.0", "app/lib/COPYING.txt"),
        ("app/vendor/LICENCE.md", "Ask us.", UNRECOGNISED, "app/vendor/LICENCE.md"),
        ("app/vendor/z.c", "", UNRECOGNISED, "app/vendor/LICENCE.md"),
        ("apple/main.py", "pass", None, None),
        (None, "pass", None, None),
    ]
    actual = scan_licenses(make_files_df(spark, [row[:2] for row in files])).select(
        "path", "license", "origin_path"
    )
    assert_rows(actual, [(path, *expected) for path, _, *expected in files])


def test_edge_case_rows_and_empty_table(spark):
    license_df = make_files_df(spark, [("LICENSE", LICENSE_TEXTS["ISC"])])
    edge_case_df = make_edge_case_table(spark).selectExpr("*", "'same/path' AS path")
    result = scan_licenses(
        edge_case_df.unionByName(license_df, allowMissingColumns=True)
    )
    inherited = result.filter("origin = 'inherited'").select("doc_id", "license")
    assert_rows(inherited, [(doc_id, "ISC") for doc_id, _ in EDGE_CASE_ROWS])
    assert scan_licenses(make_files_df(spark, [])).collect() == []
