import itertools
import math
import textwrap
from collections import Counter

import pytest

from holdfast.llm.license_templates import TEMPLATES, UNKNOWN_LICENSE, FullText
from holdfast.llm.licenses import scan_licenses
from holdfast.runtime import create_small_df
from tests.llm.support import generate_text, sorted_tuples, with_conflicting_columns

FILES_SCHEMA = "doc_id long, path string, text string"


def wrap_license_text(name, prefix="", width=60):
    lines = textwrap.wrap(" ".join(TEMPLATES[name][-1].split()), width)
    return "\n".join(prefix + line for line in lines)


def test_header_takes_precedence_over_nearest_license_file(spark):
    mit = f"Copyright 2020 Nobody\n\nAll rights reserved.\n\n{wrap_license_text('MIT')}\n\n{generate_text(1, 300)}"
    header = f"# tool\n#\n{wrap_license_text('LGPL-3.0', '# ')}\nimport os"
    trailing_notice = (
        f"{generate_text(2, 30_000)}\nThis work is licensed under CC BY-NC 4.0."
    )
    cases = [
        ("r/LICENSE", mit, "MIT", "license_file", "r/LICENSE"),
        ("r/a/b/c.py", None, "MIT", "inherited", "r/LICENSE"),
        ("r/a/b/c.py", None, "MIT", "inherited", "r/LICENSE"),
        (
            "r/v/Copying.txt",
            wrap_license_text("GPL-2.0"),
            "GPL-2.0",
            "license_file",
            "r/v/Copying.txt",
        ),
        ("r/v/w/x.c", "", "GPL-2.0", "inherited", "r/v/Copying.txt"),
        ("r/v/y.py", header, "LGPL-3.0", "header", "r/v/y.py"),
        ("r/vv/z.c", "I lost my driving licence.", "MIT", "inherited", "r/LICENSE"),
        ("r/u/LICENSE", "Ask us.", "MIT", "inherited", "r/LICENSE"),
        ("rr/end.txt", trailing_notice, "CC-BY-NC-4.0", "header", "rr/end.txt"),
        ("rr/none.txt", generate_text(3, 50), None, None, None),
        (
            "top.go",
            "// SPDX-License-Identifier: MPL-2.0",
            "MPL-2.0",
            "header",
            "top.go",
        ),
        (None, "ALL RIGHTS RESERVED", "LicenseRef-Proprietary", "header", None),
        (None, None, None, None, None),
    ]
    files = create_small_df(
        spark, [(None, path, text) for path, text, *_ in cases], FILES_SCHEMA
    )
    result_df = scan_licenses(with_conflicting_columns(files, "license", "directory"))
    rows = result_df.select("path", "license", "evidence", "evidence_path").collect()
    assert sorted_tuples(rows) == sorted_tuples(
        (path, *expected) for path, _, *expected in cases
    )


def test_detects_wrapped_headers_across_file_types(spark):
    # The files and their copyright holder are synthetic test data.
    filler = textwrap.fill(generate_text(4, 400))
    layouts = {
        "plain.txt": f"{{}}\n\n{filler}",
        "docstring.py": f'"""{{}}\n"""\n{filler}',
        "page.html": f"<!--\n{{}}\n-->\n{filler}",
        "block.c": f"/*\n{{}} */\n{filler}".replace("\n", "\r\n"),
        "unbroken.txt": f"{filler}\n{{}}\n{filler}",
    }
    cases = [("LICENSE", wrap_license_text("ISC"), "ISC", "license_file")]
    for name, width, separator, layout in itertools.product(
        ["MIT", "BSD-3-Clause", "GPL-2.0", "GPL-3.0"], [20, 80], ["\n", "\n\n"], layouts
    ):
        header = f"Copyright 2020 Nobody\nAll rights reserved.{separator}{wrap_license_text(name, '  ', width)}"
        path = f"{name}/{width}/{len(separator)}/{layout}"
        cases.append((path, layouts[layout].format(header), name, "header"))
    wrapped_key_phrase = (
        "# This is free and unencumbered software released into the public\n# domain."
    )
    cases.append(("free.sh", wrapped_key_phrase, "Unlicense", "header"))
    files = create_small_df(
        spark, [(None, path, text) for path, text, *_ in cases], FILES_SCHEMA
    )
    rows = scan_licenses(files).select("path", "license", "evidence").collect()
    assert sorted_tuples(rows) == sorted_tuples(
        (path, *expected) for path, _, *expected in cases
    )


def detect_licenses(spark, texts, filename="LICENSE", **options):
    files = create_small_df(
        spark,
        [(n, f"{n}/{filename}", text) for n, text in enumerate(texts)],
        FILES_SCHEMA,
    )
    return [
        row.license for row in scan_licenses(files, **options).sort("doc_id").collect()
    ]


def test_full_text_detection_ignores_references_to_other_licenses(spark):
    # The copyright holders and the added clause are synthetic test data.
    full_texts = {
        name: variants[0]
        for name, variants in TEMPLATES.items()
        if isinstance(variants[0], FullText)
    }
    copyright_lines = "".join(
        f"Copyright (c) 20{n} {generate_text(n, 6)}\n" for n in range(10, 20)
    )
    cases = [
        (name, copyright_lines + textwrap.fill(text, 55))
        for name, text in full_texts.items()
    ]
    cases += [
        ("Apache-2.0", full_texts["Apache-2.0"].partition("END OF TERMS")[0]),
        (
            "BSD-3-Clause",
            full_texts["BSD-3-Clause"].replace("the copyright holder", "Nobody Ltd"),
        ),
        (
            UNKNOWN_LICENSE,
            full_texts["GPL-3.0"].upper().replace("GNU GENERAL", "GNU AFFERO GENERAL"),
        ),
        (
            UNKNOWN_LICENSE,
            f"{full_texts['MIT']}\nCommercial use is forbidden unless {generate_text(1, 30)}",
        ),
    ]
    names, texts = zip(*cases, strict=True)
    assert detect_licenses(spark, texts) == list(names)


def test_license_without_template_is_unknown_instead_of_closest_match(spark):
    missing = ["MPL-1.1", "LGPL-2.0", "GPL-1.0", "GFDL-1.3", "ISC"]
    remaining = {
        name: variants for name, variants in TEMPLATES.items() if name not in missing
    }
    texts = [TEMPLATES[name][0] for name in missing]
    assert detect_licenses(spark, texts, templates=remaining) == [
        UNKNOWN_LICENSE
    ] * len(missing)


def test_header_must_match_template_name_and_version(spark):
    cc_notice = "This work is licensed under a Creative Commons Attribution{} International License"
    headers = {
        cc_notice.format(" 4.0"): "CC-BY-4.0",
        cc_notice.format("-\nNoDerivatives 4.0"): "CC-BY-ND-4.0",
        cc_notice.format(" 3.0"): UNKNOWN_LICENSE,
        cc_notice.format("-NoDerivs 4.0"): UNKNOWN_LICENSE,
        "It is licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "Licensed under the Apache License, Version 1.1.": UNKNOWN_LICENSE,
        "Licensed under the Eclipse Public License, Version 2.0.": None,
    }
    assert detect_licenses(spark, headers, "page.html") == list(headers.values())


def test_cosine_matches_reference_tfidf_and_ties_break_by_name(spark):
    templates = {
        "b": ["open open licence terms"],
        "a": ["open open licence terms"],
        "c": ["shut"],
    }
    notice = "an open licence with open terms"

    def extract_terms(text):
        return [*text.split(), *itertools.pairwise(text.split())]

    template_texts = [variants[0] for variants in templates.values()]
    template_texts += [f"spdx license identifier {name}" for name in templates]
    doc_freq = Counter(
        term for text in template_texts for term in set(extract_terms(text))
    )

    def normalized_tfidf(text):
        vector = {
            term: (1 + math.log(n)) * (1 + math.log(7 / (1 + doc_freq[term])))
            for term, n in Counter(extract_terms(text)).items()
        }
        return Counter(
            {term: x / math.hypot(*vector.values()) for term, x in vector.items()}
        )

    cosine = sum(
        x * normalized_tfidf(template_texts[0])[term]
        for term, x in normalized_tfidf(notice).items()
    )
    files = create_small_df(
        spark, [(1, "LICENSE", notice), (2, "deep/down/file", "x")], FILES_SCHEMA
    )
    actual = (
        scan_licenses(files, templates, min_cosine=0.1)
        .select("license", "cosine")
        .collect()
    )
    assert actual == [("a", pytest.approx(cosine))] * 2


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(create_small_df(spark, [], FILES_SCHEMA)).collect() == []
