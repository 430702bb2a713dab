"""Tests that compare the license scan with exact pairwise containment. All notices are injected into synthetic text."""

import re
from random import Random

import pytest

from shelfcast.llm import queries
from shelfcast.llm.license_templates import LicenseTemplate, standard_templates
from shelfcast.llm.licenses import ScanSettings, find_license_matches, scan_licenses
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    has_same_rows,
    read_table_rows,
    with_conflicting_columns,
)


def get_shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_settings_meet_target_recall_for_all_piece_sizes_and_reject_too_few_hashes():
    settings = ScanSettings()
    for size in range(1, settings.piece_shingles + 1):
        rows_per_band = settings.band_rows(size)
        assert (
            settings.collision_chance(size, rows_per_band)
            >= 0.9999
            > settings.collision_chance(size, rows_per_band + 1)
        )
    with pytest.raises(ValueError):
        ScanSettings(hashes=16)


def test_retrieval_matches_exact_containment(spark):
    rng = Random(0)
    templates = [
        LicenseTemplate(f"L{size}", generate_text(-size, size))
        for size in (3, 4, 7, 12, 30, 90, 200)
    ]
    rows = []
    for i in range(200):
        words = rng.choice(templates).text.split()
        for _ in range(rng.randint(0, 1 + len(words) // 10)):
            words[rng.randrange(len(words))] = "changed"
        rows.append(
            (
                i,
                f"{generate_text(1000 + i, rng.randint(0, 40))} {',\n'.join(words).upper()} {generate_text(0, 9)}",
            )
        )
    containment_scores = [
        (
            doc_id,
            name,
            len(get_shingles(text) & get_shingles(template_text))
            / len(get_shingles(template_text)),
        )
        for doc_id, text in rows
        for name, template_text, _ in templates
    ]
    expected = [row for row in containment_scores if row[2] >= 0.8]
    assert has_same_rows(
        find_license_matches(documents(spark, rows), templates).collect(), expected
    )
    assert 50 < len(expected) < 200 and any(row[2] < 1 for row in expected)


def test_each_standard_template_matches_only_its_own_license(spark):
    templates = standard_templates()
    rows = [
        (100 + i, f"{generate_text(i, i)}. {template.text}\n{generate_text(1, 9)}")
        for i, template in enumerate(templates)
    ]
    expected = [(100 + i, [template.license]) for i, template in enumerate(templates)]
    dual_license_text = (
        "GNU General Public License version 2, or GNU General Public License version 3"
    )
    rows += [
        *make_edge_case_rows(),
        (20, f"{generate_text(0, 60_000)} All rights reserved"),
        (21, dual_license_text),
        (22, "all rights, MIT license"),
    ]
    expected += [
        *((doc_id, []) for doc_id, _ in make_edge_case_rows()),
        (20, ["All-Rights-Reserved"]),
    ]
    expected += [(21, ["GPL-2.0", "GPL-3.0"]), (22, [])]
    result_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows)), templates
    ).select("doc_id", "licenses")
    assert has_same_rows(result_df.collect(), expected)


def test_empty_documents_or_templates_return_no_matches(spark):
    assert scan_licenses(documents(spark, []), standard_templates()).collect() == []
    assert scan_licenses(
        documents(spark, [(1, "All rights reserved")]), []
    ).collect() == [(1, [], [])]


def test_finds_all_corpus_notices_without_false_positives(spark, medium_dir):
    license_phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license version 2 0",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0": "gnu general public license version 3",
        "MIT": "under the mit license",
    }
    texts = {
        row["doc_id"]: re.sub(r"[\W_]+", " ", row["text"].lower())
        for row in read_table_rows(medium_dir, "documents")
    }
    expected = {
        doc_id: ",".join(
            name for name in license_phrases if license_phrases[name] in text
        )
        for doc_id, text in texts.items()
    }
    assert (
        dict(
            queries.license_scan(spark, medium_dir)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )
    assert set(expected.values()) >= set(license_phrases)
