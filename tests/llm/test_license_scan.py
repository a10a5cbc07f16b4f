import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from closebook.llm.license_rules import SIGNATURES
from closebook.llm.license_scan import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted_by_id, prose

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc", "cc-by-nc-4"],
    "CC BY-SA 3.0": ["cc-by-sa-3"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd-4"],
    "https://creativecommons.org/licenses/by/2.5/": ["cc-by-2.5"],
    "the GNU Lesser General\n * Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3": ["agpl-3"],
    "Licensed under GPLv2 or later": ["gpl-2-or-later"],
    "the GNU General Public License as published by the Free Software Foundation, either\n"
    "# version 3 of the License, or (at your option) any later version.": [
        "gpl-3-or-later"
    ],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "MPL 2.0 or the ISC licence. Tous droits réservés.": [
        "all-rights-reserved",
        "isc",
        "mpl-2",
    ],
    "Licensed under the Llama 3.1 Community License": ["llama"],
    "CreativeML Open RAIL-M License": ["creativeml-openrail-m"],
    "Open Government Licence - Canada": ["ogl-canada"],
    "Datenlizenz Deutschland – Namensnennung": ["dl-de-by"],
    "Apache License v2.0 with LLVM Exceptions": ["apache-2", "llvm-exception"],
    "In place of a legal notice, here is a blessing:": ["blessing"],
    "This site may not be used to train generative AI.": ["no-ai-training"],
    "Все права защищены. Data mining is prohibited.": [
        "all-rights-reserved",
        "no-data-mining",
    ],
    "A llama, a falcon and an oak: training data for the Norwegian parliament.": [],
    "Licensed under the Frobnication Terms": ["unknown"],
    "This is not in the public domain, and is GPL-compatible.": [],
    "Apache 2.0 serves the site, mit freundlichen Grüßen.": [],
    "under the mİt license, thunder the mit licenses": [],
}


def reference_license_detections(text):
    """Brute-force reference: match all signatures with no prefilter and resolve overlaps pairwise."""
    words = re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")
    normalised_text = "".join(f"{word} " for word in words)
    detections = [
        (
            normalised_text.count(" ", 0, match.start()),
            normalised_text.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, signature in enumerate(SIGNATURES)
        for match in re.finditer(
            f"(?ai)(?<![^ ])(?:{signature.pattern}) ", normalised_text
        )
    ]

    def suppresses(other, candidate):
        priority_diff = (
            SIGNATURES[other[2]].priority - SIGNATURES[candidate[2]].priority
        )
        overlaps = other[0] < candidate[1] and candidate[0] < other[1]
        contains = other[0] <= candidate[0] and candidate[1] <= other[1]
        wins_tie = other[:2] != candidate[:2] or other[2] < candidate[2]
        return (priority_diff > 0 and overlaps) or (
            priority_diff == 0 and contains and wins_tie
        )

    def should_keep(candidate):
        return SIGNATURES[candidate[2]].pinned or not any(
            suppresses(other, candidate) for other in detections
        )

    return len(words), sorted(filter(should_keep, detections))


def test_notices_get_most_specific_label(spark):
    rows = collect_sorted_by_id(
        scan_licenses(documents(spark, [f"{prose(0)} {notice}" for notice in NOTICES]))
    )
    assert dict(zip(NOTICES, (row.labels for row in rows))) == NOTICES
    assert all((0 < row.score <= 1) if row.labels else row.score == 0 for row in rows)


def test_detections_match_brute_force_reference(spark):
    rng = random.Random(0)
    fragments = [
        *NOTICES,
        *"not licensed under the gnu lesser gpl 2 0 cc by nc mit license".split(),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(fragments, k=25)) for _ in range(60)),
    ]
    actual = [
        (
            row.n_words,
            sorted(
                (detection.start, detection.end, detection.rule)
                for detection in row.detections
            ),
        )
        for row in collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    ]
    assert actual == [reference_license_detections(text) for text in texts]


def test_detects_every_notice_in_long_text(spark):
    row = scan_licenses(documents(spark, ["CC BY-NC. " * 30_000])).first()
    assert [detection.start for detection in row.detections] == list(
        range(0, 90_000, 3)
    )


def test_every_pattern_match_contains_signature_keywords():
    @settings(
        max_examples=8,
        deadline=None,
        database=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(data=st.data())
    def check_keywords(signature, data):
        words = set(
            data.draw(st.from_regex(signature.pattern, fullmatch=True)).split(" ")
        )
        assert all(
            words & set(alternatives.split("|"))
            for alternatives in signature.keywords.split()
        )

    for signature in SIGNATURES:
        check_keywords(signature)
