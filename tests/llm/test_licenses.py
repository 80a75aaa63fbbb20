"""Tests for license scanning against a naive reference search. All notices are synthetic."""

import random
import re

from ordermill.llm.license_templates import LicenseTemplate
from ordermill.llm.licenses import scan_licenses
from ordermill.llm.queries import license_labels
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, lower
from tests.support import assert_same_rows, get_physical_plan, rows

LICENSE_FAMILIES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def compute_reference_license_scan(key, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    matches = [
        (start, label)
        for phrase, label in LICENSE_FAMILIES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        key,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_matches_license_family_names_as_consecutive_words(spark, tmp_path):
    rng = random.Random(10)
    vocab = "MIT mit License licensed APACHE General public license mİt émit - _ \n 2".split(
        " "
    )
    random_texts = [" ".join(rng.choices(vocab, k=40)) for _ in range(300)]
    records = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, "MIT-License;" * 30_000]),
        (None, "mit license"),
    ] * 2
    documents(spark, records).write.parquet(str(tmp_path / "documents.parquet"))
    result = license_labels(spark, str(tmp_path))
    actual = result.collect()
    assert_same_rows(
        [row[:6] for row in actual],
        [compute_reference_license_scan(*record) for record in records],
    )
    assert all(
        {*row.base_labels.split(",")} <= {*row.labels.split(",")} for row in actual
    )
    assert all(row.score == bool(row.labels) for row in actual)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))


def test_fuzzy_matches_require_word_order_and_key_phrases(spark):
    license_text = (
        "you may copy this fine work for any peaceful purpose without paying a fee"
    )
    templates = [
        LicenseTemplate("peace", license_text, ("peaceful purpose",)),
        LicenseTemplate("closed", "you may not copy this work"),
    ]
    texts = {
        1: f"Note: {license_text}.",
        2: "You may freely copy this work, for any peaceful purpose, without paying a fee.",
        3: license_text.replace("peaceful", "warlike"),
        4: "fee a paying without peaceful purpose any for work fine this copy may you",
        5: f"You may NOT copy this work; {license_text}",
    }
    scanned = scan_licenses(documents(spark, list(texts.items())), templates).collect()
    actual = {
        r.doc_id: [(m.start, m.label, m.coverage == 1) for m in r.matches]
        for r in scanned
    }
    assert actual == {
        1: [(1, "peace", True)],
        2: [(0, "peace", False)],
        3: [],
        4: [],
        5: [(0, "closed", True), (6, "peace", True)],
    }


def test_default_templates_distinguish_license_versions(spark):
    notices = {
        "Under the GNU General Public License, version 3.": {"gpl", "gpl-3.0"},
        "Licensed under the Apache License, Version 2.0.": {"apache", "apache-2.0"},
        "Licensed under CC BY-NC 4.0. All rights reserved.": {
            "cc-by-nc",
            "rights-reserved",
        },
        "A driving license for the general public.": set(),
    }
    scanned = sorted(
        scan_licenses(documents(spark, list(enumerate(notices)))).collect()
    )
    assert [{match.label for match in row.matches} for row in scanned] == list(
        notices.values()
    )
    assert rows(scan_licenses(documents(spark, []))) == []
