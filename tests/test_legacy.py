"""Legacy whole-row saves replayed by hand."""

from __future__ import annotations

import datetime as dt

from labelspark.operators import legacy as LG

CLASSES = ["relevant", "not_relevant", "unsure"]
FEATURES = ["weather", "traffic", "health"]


def t(minute):
    return dt.datetime(2024, 10, 1, 0, minute)


def test_replay_rules(spark):
    subs = spark.createDataFrame(
        [
            # item 0: labeled, then an empty save deletes the row
            (1, "u", 0, "relevant", "weather", "save", t(1)),
            (2, "u", 0, None, "", "save", t(2)),
            # item 1: labeled, then an empty navigation changes nothing
            (3, "u", 1, "unsure", "traffic, weather", "navigate", t(1)),
            (4, "u", 1, "", None, "navigate", t(2)),
            # item 2: the later save wins; its copy arrives twice
            (5, "u", 2, "relevant", "", "save", t(1)),
            (6, "u", 2, "not_relevant", "health", "save", t(3)),
            (6, "u", 2, "not_relevant", "health", "save", t(3)),
            # item 3: an unknown class is ignored, the earlier save stands
            (7, "u", 3, "", "weather", "save", t(1)),
            (8, "u", 3, "Relevant", "", "save", t(2)),
        ],
        "submission_id long, annotator_id string, original_index long, label_classification string, "
        "label_features string, via string, submitted_at timestamp_ntz",
    )
    items = spark.createDataFrame([(i, f"text {i}", None) for i in range(4)], "original_index long, text string, datetime timestamp_ntz")
    got = {r.original_index: r for r in LG.apply_submissions(subs, items, CLASSES, FEATURES).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].label_classification, got[1].label_features, got[1].submission_id) == ("unsure", "weather, traffic", 3)
    assert (got[2].label_classification, got[2].label_features, got[2].text) == ("not_relevant", "health", "text 2")
    assert (got[3].label_classification, got[3].label_features, got[3].submission_id) == (None, "weather", 7)
    bad = LG.invalid_submissions(subs, CLASSES).collect()
    assert [r.submission_id for r in bad] == [8]
