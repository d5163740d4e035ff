import re
import textwrap
from itertools import combinations_with_replacement, pairwise
from random import Random

import pytest

from smeltery.llm.license_templates import LICENSE_GRANTS, TEMPLATES
from smeltery.llm.licenses import SEGMENT_DELIMITERS, scan_licenses
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    replace_words,
    with_conflicting_columns,
)


def extract_bigrams(text):
    return list(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


def bigrams(text):
    return set(extract_bigrams(text))


def brute_force_window_matches(text, min_dice):
    text_bigrams = extract_bigrams(text)
    candidates = []
    matched_positions = set()
    for license_id, template in TEMPLATES:
        template_bigrams = bigrams(template)
        hit_positions = [
            pos for pos, bigram in enumerate(text_bigrams) if bigram in template_bigrams
        ]
        for start, end in combinations_with_replacement(hit_positions, 2):
            window = text_bigrams[start : end + 1]
            n_shared = len(template_bigrams & set(window))
            n_unmatched = sum(bigram not in template_bigrams for bigram in window)
            dice = (
                2
                * n_shared
                / (
                    max(n_shared + n_unmatched, len(template_bigrams))
                    + len(template_bigrams)
                )
            )
            candidates.append((-dice, license_id, start, end))
    for neg_dice, license_id, start, end in sorted(candidates):
        if -neg_dice >= min_dice and matched_positions.isdisjoint(
            range(start, end + 1)
        ):
            matched_positions.update(range(start, end + 1))
            yield license_id, -neg_dice


def brute_force_template_matches(text, min_dice):
    best_scores = {}
    for segment in {
        text,
        *(
            part
            for delimiter in SEGMENT_DELIMITERS
            for part in re.split(delimiter, text)
        ),
    }:
        segment_bigrams = bigrams(segment)
        neg_dice, license_id = min(
            (
                -2
                * len(segment_bigrams & bigrams(template))
                / (len(segment_bigrams) + len(bigrams(template))),
                license_id,
            )
            for license_id, template in TEMPLATES
        )
        if -neg_dice >= min_dice:
            best_scores[license_id] = max(best_scores.get(license_id, 0), -neg_dice)
    for license_id, dice in brute_force_window_matches(text, min_dice):
        best_scores[license_id] = max(best_scores.get(license_id, 0), dice)
    return sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruned_scan_matches_brute_force(spark, min_dice):
    rng, texts = Random(1), []
    for _ in range(80):
        statements = []
        for _, template in rng.sample(TEMPLATES[:40], 2):
            perturbed_words = replace_words(
                template.split(), *rng.sample(range(25), 2)
            )[rng.randint(0, 1) :]
            statements.append(
                " ".join(perturbed_words) + " " + generate_text(rng, rng.randint(0, 2))
            )
        texts.append(
            rng.choice(["\n", "\n\n", ". "]).join([generate_text(rng, 9), *statements])
        )
    result_rows = scan_licenses(
        documents(spark, enumerate(texts)), min_dice=min_dice
    ).collect()
    for row in result_rows:
        assert list(map(tuple, row.licenses)) == brute_force_template_matches(
            row.text, min_dice
        )
    assert any(row.licenses for row in result_rows)


def test_detects_licenses_in_edge_case_texts(spark):
    rng = Random(2)
    mit_header = textwrap.fill(
        LICENSE_GRANTS["MIT"], 60, initial_indent="# ", subsequent_indent="# "
    )
    expected = {
        None: None,
        "": None,
        "reserved": None,
        "The rights of the licensed pilot under the law.": None,
        "RELEASED  under the MIT Licence!": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the ISC License.\nLicensed under CC BY 4.0.": "CC-BY-4.0",
        f"# {generate_text(rng, 30)}\n#\n{mit_header}\n\n{generate_text(rng, 300)}": "MIT",
        generate_text(rng, 100_000)
        + ". All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in expected] * 2)
    )
    result_rows = scan_licenses(docs_df.withColumn("license", docs_df.text)).collect()
    assert {row.text: row.license for row in result_rows} == expected
    assert len(result_rows) == 2 * len(expected)
    assert all(
        row.dice == 1 if row.license else row.licenses == [] for row in result_rows
    )
    assert_conflicting_columns_preserved(result_rows)


def test_detects_licenses_across_lines_and_inside_sentences(spark):
    # The header and notices are synthetic test data.
    grant = textwrap.fill(LICENSE_GRANTS["LicenseRef-BSD-Family"], 70)
    clauses = textwrap.fill(generate_text(Random(3), 60), 70)
    expected = {
        f"All rights reserved.\n\n{grant}\n1. {clauses}": [
            ("LicenseRef-All-Rights-Reserved", 1),
            ("LicenseRef-BSD-Family", 1),
        ],
        "Our small parser is released under the MIT License and has no warranty": [
            ("MIT", 1)
        ],
        "As said, this work is licensed under the GNU General Public License, version 3, and so "
        "are all of its parts and its manual": [("GPL-3.0", 1)],
        "The code is licensed under the Apache Software License, Version 2.0, and the pictures "
        "are distributed under CC BY-NC 4.0 for now": [
            ("CC-BY-NC-4.0", 1),
            ("Apache-2.0", 0.8),
        ],
        "We hear that this work is licensed under the terms of a private contract": [],
    }
    result_rows = scan_licenses(documents(spark, enumerate(expected))).collect()
    assert {row.text: list(map(tuple, row.licenses)) for row in result_rows} == expected


def test_scan_plan_has_no_shuffle_or_python_udf(spark, sample_extract):
    result_df = scan_licenses(spark.read.parquet(f"{sample_extract}/documents.parquet"))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
