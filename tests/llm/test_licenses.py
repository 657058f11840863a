import random
import re
from collections import Counter

import pytest

from clipwise.llm import licenses
from clipwise.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NAMES,
    LICENSE_NOTICES,
    Template,
)
from clipwise.session import configured
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    prose,
)


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance between ``pattern`` and any span of ``text``."""
    row = [0] * (len(text) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (pattern_word != text_word),
                )
            )
    return min(row)


def test_finds_all_occurrences_of_license_names(spark):
    texts = [
        "CC BY",
        "cc-by cc_by CC\nBY-nc cc cc by by",
        "mit licenses, submit license, émit license, mit\xa0license, MİT License",
        f"{prose(0, 20_000)} (Apache License, Version 2.0) GNU General Public. License! mit license",
        "the gnu general public",
        "license " + "mit license " * 500,
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(texts, 100),
        (101, texts[1]),
        (None, texts[0]),
        (None, texts[1]),
    ]
    names = [
        (template.label, words(template.wording))
        for template in BASE_PHRASES + LICENSE_NAMES
    ]
    expected = Counter()
    for doc_id, text in rows:
        doc_words = words(text)
        spans = (
            (start, start + len(name), label, name)
            for label, name in names
            for start in range(len(doc_words))
        )
        matches = [
            (start, stop, label)
            for start, stop, label, name in spans
            if doc_words[start:stop] == name
        ]
        expected[
            doc_id,
            len(doc_words),
            tuple((label, start, stop, 1.0) for start, stop, label in sorted(matches)),
        ] += 1
    actual = licenses.scan_licenses(
        documents(spark, rows, ("key", "matches", "n_words"))
    ).collect()
    assert (
        Counter(
            (row.doc_id, row.n_words, tuple(map(tuple, row.matches))) for row in actual
        )
        == expected
    )


def test_edited_notices_match_only_within_edit_distance_threshold(spark):
    rng, texts = random.Random(0), []
    for seed in range(150):
        # Apply random word substitutions, insertions and deletions to a notice.
        edited = words(rng.choice(LICENSE_NOTICES).wording)
        for _ in range(rng.randint(0, 9)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 1)] = ["zzz"] * rng.randint(0, 2)
        texts.append(" ".join([prose(seed, seed % 5), *edited, prose(-seed, seed % 7)]))

    expected = {}
    for doc_id, text in enumerate(texts):
        for notice in LICENSE_NOTICES:
            notice_words = words(notice.wording)
            if 5 * (
                edits := min_substring_edit_distance(notice_words, words(text))
            ) <= len(notice_words):
                expected[doc_id, notice.label] = 1 - edits / len(notice_words)
    actual = (
        licenses.scan_licenses(documents(spark, enumerate(texts)), LICENSE_NOTICES)
        .selectExpr("doc_id", "inline(matches)")
        .collect()
    )
    assert 50 < len(actual) == len(expected) < 140
    assert {(row.doc_id, row.label): row.similarity for row in actual} == expected


def test_requires_word_order_and_reports_each_occurrence(spark):
    template = Template("own", "a b c d e f g h i j", 0.8)
    rows = [
        (1, "f g h i j a b c d e"),
        (2, "x a b c d e y f g h i j a b c d e f g h i j"),
    ]
    actual = {
        row.doc_id: row.matches
        for row in licenses.scan_licenses(documents(spark, rows), [template]).collect()
    }
    assert actual == {1: [], 2: [("own", 1, 12, 0.9), ("own", 12, 22, 1.0)]}


def test_duplicate_rows_do_not_skew_verification(spark, without_broadcasts):
    docs = spark.range(3000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id", "'an MIT license' AS text"
    )
    with configured(spark, "spark.sql.adaptive.enabled", "false"):
        match_counts = collect_row_counts(
            licenses.scan_licenses(docs, BASE_PHRASES).selectExpr(
                "spark_partition_id()", "inline(matches)"
            )
        )
    assert {match[1:] for match in match_counts} == {("mit", 1, 3, 1.0)}
    assert match_counts.total() == 3000 and max(match_counts.values()) < 900


@pytest.mark.parametrize(
    "templates", [[], [Template("empty", "...")], [Template("loose", "a b", 0.0)]]
)
def test_rejects_empty_or_match_all_templates(spark, templates):
    with pytest.raises(ValueError):
        licenses.scan_licenses(documents(spark, []), templates)
