import numpy as np
import pytest
from pyspark.sql.functions import array_join

from farelake.llm.licences.classifier import LicenceClassifier
from farelake.llm.licences.notices import UNKNOWN, generate_labelled_paragraphs
from farelake.llm.licences.scan import train_default_classifier, scan_licences
from farelake.llm.queries import licence_findings
from tests.builders import make_dataframe
from tests.comparison import count_row_occurrences, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    collect_by_id,
    documents,
    prose,
    rows_of,
    with_conflicting_columns,
)

pytestmark = pytest.mark.concurrent


@pytest.fixture(scope="module")
def classifier(spark) -> LicenceClassifier:
    return train_default_classifier(spark)


def classify_licences(spark, classifier, texts) -> list[list[str]]:
    licences_by_id = collect_by_id(
        scan_licences(documents(spark, texts), classifier), "licences"
    )
    return [licences_by_id[doc_id] for doc_id in range(len(licences_by_id))]


def test_predicts_licence_family_of_held_out_paragraphs(spark, classifier):
    families, texts = zip(*generate_labelled_paragraphs(per_family=40, seed=5))
    expected = [[] if family == UNKNOWN else [family] for family in families]
    actual = classify_licences(spark, classifier, texts)
    assert np.mean([a == b for a, b in zip(actual, expected)]) >= 0.97


def test_detects_unseen_notice_wordings_and_ignores_incidental_mentions(
    spark, classifier
):
    expected_by_text = {
        "Our parser is released under the MIT license, so enjoy it.": ["MIT"],
        "# Licensed under the Apache\n# License, Version 2.0 (the License)": ["Apache"],
        "© 2020 SOME PRESS. ALL RIGHTS RESERVED": ["proprietary"],
        "Photos are licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC"],
        "Data: licensed under CC BY 4.0.\nCode is released under the GNU LGPL.": [
            "CC-BY",
            "LGPL",
        ],
        "It is licensed under the GNU Affero General Public License.": ["AGPL"],
        "He studied at MIT and holds a license to fly.": [],
        "Is GPL better than Apache? People argue about every license.": [],
        "Wir fahren mit dem Rad.": [],
        "Licensed under the Quux Community License.": [],
    }
    assert classify_licences(spark, classifier, expected_by_text) == list(
        expected_by_text.values()
    )


def test_prediction_without_matching_template_is_unconfirmed(spark, classifier):
    docs_df = documents(spark, ["Intro.\n\nReleased under the MIT License."])
    result_df = scan_licences(
        docs_df, classifier, [("MIT", "under the terms of something"), ("GPL", "")]
    )
    [notice] = collect_by_id(result_df, "notices")[0]
    assert notice.pop("confidence") > 0.9
    assert notice == {
        "paragraph": 1,
        "family": "MIT",
        "overlap": 0.25,
        "confirmed": False,
    }


def test_confidence_is_calibrated_to_label_frequency(spark):
    rows = [("X" if n % 5 else None, f"shared wording {n}") for n in range(1500)]
    rows += [(None, f"other talk {n}") for n in range(500)] + [(None, None)]
    model = LicenceClassifier.fit(
        make_dataframe(spark, "family string, text string", rows)
    )
    notices_by_id = collect_by_id(
        scan_licences(documents(spark, ["shared wording", "other talk"]), model),
        "notices",
    )
    assert (
        notices_by_id[0][0]["confidence"] == pytest.approx(0.8, abs=0.07)
        and not notices_by_id[1]
    )


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark, classifier):
    long_text = prose(1, 40_000) + "\nAll rights reserved."
    assert classify_licences(spark, classifier, [*EDGE_CASE_TEXTS, long_text]) == [
        []
    ] * 11 + [["proprietary"]]
    docs_df = with_conflicting_columns(
        rows_of(spark, [(None, "License: MIT License", None)] * 2)
    )
    result_df = scan_licences(docs_df, classifier).select(
        array_join("licences", ",").alias("all")
    )
    assert count_row_occurrences(result_df) == {("MIT",): 2}
    assert scan_licences(documents(spark, []), classifier).isEmpty()


def test_scan_plan_has_no_python_udfs_or_shuffle(spark, classifier, sample_dir):
    result_df = scan_licences(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), classifier
    )
    assert_native_plan(result_df)
    assert "Exchange" not in get_executed_plan(result_df)


def test_licence_findings_matches_notices_in_sample_data(spark, sample_dir):
    markers = {
        "Apache": "Apache L",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU G",
        "MIT": "MIT Lic",
    }
    markers["proprietary"] = "All rights reserved"
    texts = collect_by_id(spark.read.parquet(f"{sample_dir}/documents.parquet"), "text")
    expected = {
        doc_id: ",".join(family for family in markers if markers[family] in text)
        for doc_id, text in texts.items()
    }
    assert collect_by_id(licence_findings(spark, sample_dir), "licences") == expected
