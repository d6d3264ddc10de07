"""License notices against a plain search for the phrases, and overlapping detections."""

from __future__ import annotations

import re

from halfstar.llm import licenses

TEXTS = [
    "Licensed under the Apache License, Version 2.0. All rights reserved.",
    "CC-BY\ncc by-nc 4.0, Cc  By. ACC BY no, cc bye no",
    "GNU General Public License, version 3 and the General  public-license",
    "all rights\nreserved all rights reserved, ALL RIGHTS RESERVED",
    "SPDX-License-Identifier: MIT",
    "Nothing here but é words … and “quotes”.",
    "", None, "the MIT License " * 5_000,
]


def phrases_of(text: str | None) -> tuple:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = []
    for phrase, label in licenses.PHRASES:
        own = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(own)] == own]
    at = [i for i, _ in found]
    return len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in found}))


def test_every_place_of_the_phrases_is_found(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x"), (None, TEXTS[0], "x")]
    spark.createDataFrame(rows, "doc_id long, text string, words string").write.parquet(f"{tmp_path}/documents.parquet")
    found = licenses.license_notices(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for row in found:
        told = row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]
        assert told == phrases_of(TEXTS[row["doc_id"] or 0])
        assert {*row["base_labels"].split(",")} - {""} <= {*row["labels"].split(",")}
        assert 0 <= row["score"] <= 1
    labels = {r["doc_id"]: r["labels"].split(",") for r in found}
    assert labels[0] == ["apache-2.0", "reserved"]
    assert "gpl-3" in labels[2] and "cc-by-nc-4.0" in labels[1] and labels[4] == ["mit"]
    assert labels[5] == [""]
    repeated = next(r for r in found if r["doc_id"] == 8)
    assert len(repeated["notices"]) == 5_000


def test_a_detection_within_a_better_one_is_dropped(spark):
    df = spark.createDataFrame([(1, "released under the GNU Lesser General Public License version 2.1")], "doc_id long, text string")
    notices = licenses.find_licenses(df).first()["notices"]
    assert [(n["label"], n["first"], n["end"]) for n in notices] == [("lgpl-2.1", 0, 11)]


def test_there_are_hundreds_of_rules_and_no_documents_are_no_rows(spark):
    assert len(licenses.rules()) > 300
    assert all(re.compile(pattern) for _, _, pattern, _ in licenses.rules())
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def variants(pattern) -> list[str]:
    """A text for every alternative of a parsed pattern, the others at their first."""
    parts = []
    for kind, value in pattern:
        match str(kind):
            case "LITERAL":
                parts.append([chr(value)])
            case "IN":
                parts.append([chr(v if str(k) == "LITERAL" else v[0]) for k, v in value])
            case "MAX_REPEAT":
                parts.append([v * max(value[0], 1) for v in variants(value[2])] + [""] * (value[0] == 0))
            case "SUBPATTERN":
                parts.append(variants(value[3]))
            case "BRANCH":
                parts.append([v for branch in value[1] for v in variants(branch)])
            case "ASSERT":
                parts.append([""])
            case _:
                raise ValueError(kind)
    first = [p[0] for p in parts]
    return ["".join(first)] + ["".join([*first[:i], v, *first[i + 1 :]]) for i, p in enumerate(parts) for v in p[1:]]


def test_every_match_of_a_rule_holds_its_keyword():
    for _, keyword, pattern, _ in licenses.rules():
        for text in variants(re._parser.parse(pattern)):
            assert re.fullmatch(pattern.removeprefix("(?<= )").removesuffix("(?= )"), text)
            assert keyword in text, (keyword, text)


def test_notices_are_found_without_other_keywords(spark):
    texts = {"It may not be copied.": "no-redistribution", "must not be\nreproduced": "no-redistribution",
             "CreativeML Open RAIL-M License": "openrail", "the Expat License": "mit"}
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: [n["label"] for n in r["notices"]] for r in licenses.find_licenses(df).collect()}
    assert found == {i: [label] for i, label in enumerate(texts.values())}


def test_very_many_notices(spark):
    df = spark.createDataFrame([(1, "the MIT License. " * 100_000)], "doc_id long, text string")
    notices = licenses.find_licenses(df).first()["notices"]
    assert [n["first"] for n in notices] == [*range(1, 300_000, 3)]
