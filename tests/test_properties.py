"""Properties checked on generated inputs against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import highlighted
from labelspark.functions import text as TX
from labelspark.operators import annotations as A
from labelspark.operators import edits as E
from labelspark.operators import sampling as S
from labelspark.project import Task

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
# Characters chosen to hit white space of every kind, case pairs and regex metacharacters.
ALPHABET = "aAbBéÉİıſsSkK .*+?()[]\\$^|&<>\"'\t\n\r\x0b\x0c\x1c\x1f\x85\xa0 ​ 　"

texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=30)), min_size=1, max_size=25)
words = st.lists(st.text(alphabet="aAbBéÉsSkK .*$\\", min_size=0, max_size=4), max_size=4)


def py_clean(t):
    return "" if t is None else re.sub(r"\s+", " ", t).strip()


@SETTINGS
@given(values=texts, ws=words)
def test_text_matches_python(spark, values, ws):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select(
        "i",
        "t",
        TX.clean_text("t").alias("c"),
        TX.clean_text(TX.clean_text("t")).alias("cc"),
        TX.highlight_keywords("t", ws, "#abc").alias("h"),
    ).collect()
    for r in rows:
        assert r.c == py_clean(r.t)
        assert r.cc == r.c
        assert "  " not in r.c and r.c == r.c.strip(" ")
        assert r.h == highlighted(r.t, ws, "#abc")


TASKS = [
    Task("A", "classification", ("True", "False")),
    Task("S", "classification", ("none", "minor")),
    Task("T", "features", ("x", "y", "z")),
]
VALUES = {"a_label": ["True", "False", "", None, "true"], "s_label": ["none", "minor", "Major", None], "t_features": ["y, x", "z,,x", "", None, "w"]}

edit = st.tuples(
    st.sampled_from(["p@e.com", "P@e.com"]),
    st.integers(min_value=-1, max_value=4),
    st.sampled_from(["a_label", "s_label", "t_features", "A_label"]),
    st.integers(min_value=0, max_value=5),
    st.integers(min_value=0, max_value=3),
)


def py_fold(saved, edits):
    """Brute force: every valid edit per cell, latest (edited_at, edit_id) wins."""
    from hashlib import md5

    table = {k: dict(v) for k, v in saved.items()}
    best = {}
    for eid, email, idx, task, value, at in edits:
        if idx not in range(4) or task not in ("a_label", "s_label", "t_features"):
            continue
        t = next(t for t in TASKS if t.column == task)
        if t.kind == "classification" and not (value is None or value == "" or value in t.labels):
            continue
        aid = "user_" + md5(email.encode()).hexdigest()[:8]
        key = (aid, idx, task)
        if key not in best or (at, eid) > best[key][0]:
            best[key] = ((at, eid), value)
    for (aid, idx, task), (_, value) in best.items():
        t = next(t for t in TASKS if t.column == task)
        if t.kind == "classification":
            stored = "" if value is None else value
        else:
            items = [x.strip() for x in (value or "").split(",")]
            stored = ", ".join(v for v in t.labels if v in items)
        row = table.setdefault((aid, idx), {"text": f"text {idx}", "a_label": "", "s_label": "", "t_features": ""})
        row[task] = stored
    return table


@SETTINGS
@given(raw=st.lists(edit, max_size=30))
def test_fold_matches_brute_force(spark, raw):
    base = dt.datetime(2025, 1, 6)
    edits = []
    for eid, (email, idx, task, vi, minute) in enumerate(raw):
        options = VALUES.get(task, ["True"])
        edits.append((eid, email, idx, task, options[vi % len(options)], base + dt.timedelta(minutes=minute)))
    # Redeliver some edits as exact copies.
    edits += edits[: len(edits) // 3]
    saved = {("user_c4d3bd2a", 1): {"text": "saved copy", "a_label": "nan", "s_label": None, "t_features": "x"}}
    items = spark.createDataFrame([(i, f"text {i}") for i in range(4)], "original_index long, text string")
    labels = spark.createDataFrame(
        [(a, i, r["text"], r["a_label"], r["s_label"], r["t_features"]) for (a, i), r in saved.items()],
        "annotator_id string, original_index long, text string, a_label string, s_label string, t_features string",
    )
    edf = spark.createDataFrame(
        [(e[0], e[1], e[2], e[3], e[4], e[5], e[5]) for e in edits],
        "edit_id long, user_email string, original_index long, task string, value string, edited_at timestamp_ntz, received_at timestamp_ntz",
    )
    got = {
        (r.annotator_id, r.original_index): {"text": r.text, "a_label": r.a_label, "s_label": r.s_label, "t_features": r.t_features}
        for r in E.fold_edits(labels, edf, items, TASKS, copy_columns=("text",)).collect()
    }
    assert got == py_fold(saved, edits)


flag_rows = st.lists(st.tuples(st.sampled_from([True, False, None]), st.sampled_from([True, False, None])), min_size=0, max_size=40)


@SETTINGS
@given(rows=flag_rows, m1=st.integers(0, 6), m2=st.integers(0, 6), total=st.integers(0, 12), seed=st.integers(0, 99))
def test_quota_laws(spark, rows, m1, m2, total, seed):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "original_index long, f1 boolean, f2 boolean")
    eligible = S.drop_missing_flags(df, ["f1", "f2"])
    pool = [(i, a, b) for i, (a, b) in enumerate(rows) if a is not None and b is not None]
    got = S.sample_with_quotas(eligible, ["f1", "f2"], [m1, m2], total, seed).collect()
    keys = [r.original_index for r in got]
    assert len(keys) == len(set(keys)) == min(total, len(pool))
    chosen = {i for i, _, _ in pool if i in set(keys)}
    assert chosen == set(keys)
    if m1 + m2 <= total:
        assert sum(1 for i, a, _ in pool if i in chosen and a) >= min(m1, sum(1 for _, a, _ in pool if a))
        assert sum(1 for i, _, b in pool if i in chosen and b) >= min(m2, sum(1 for _, _, b in pool if b))


ring = st.tuples(
    st.lists(st.integers(min_value=0, max_value=60), min_size=1, max_size=25, unique=True),
    st.lists(st.tuples(st.integers(0, 1), st.integers(0, 60)), max_size=30),
    st.integers(min_value=1, max_value=7),
)


@SETTINGS
@given(case=ring)
def test_next_item_matches_brute_force(spark, case):
    from labelspark.operators import queues as Q

    keys, done_pairs, bucket = case
    emails = ["a@example.com", "b@example.com"]  # made-up logins
    annotators = spark.createDataFrame([(e,) for e in emails], "email string")
    items = spark.createDataFrame([(k,) for k in keys], "original_index long")
    ids = {r.email: r.annotator_id for r in A.annotator_ids(annotators).collect()}
    done = {(emails[who], k) for who, k in done_pairs if k in keys}
    labels = spark.createDataFrame(
        [(ids[e], k, "True") for e, k in sorted(done)] or [("nobody", -5, "True")],
        "annotator_id string, original_index long, a_label string",
    )
    got = {(r.email, r.original_index): r.next_index for r in Q.next_pending_item(annotators, items, labels, ["a_label"], bucket).collect()}
    want = {}
    for e in emails:
        pending = sorted(k for k in keys if (e, k) not in done)
        for k in keys:
            after = [p for p in pending if p > k]
            want[(e, k)] = after[0] if after else (pending[0] if pending else None)
    assert got == want


@SETTINGS
@given(case=ring)
def test_work_queue_matches_brute_force(spark, case):
    from labelspark.operators import queues as Q

    keys, done_pairs, _ = case
    emails = ["a@example.com", "b@example.com"]  # made-up logins
    annotators = spark.createDataFrame([(e,) for e in emails], "email string")
    items = spark.createDataFrame([(k,) for k in keys], "original_index long")
    ids = {r.email: r.annotator_id for r in A.annotator_ids(annotators).collect()}
    # Labels of items outside the corpus must not count.
    done = {(emails[who], k) for who, k in done_pairs}
    labels = spark.createDataFrame(
        [(ids[e], k, "True") for e, k in sorted(done)] or [("nobody", -5, "True")],
        "annotator_id string, original_index long, a_label string",
    )
    got = {r.email: (r.pending_count, r.complete_count, r.first_pending) for r in Q.work_queue(annotators, items, labels, ["a_label"]).collect()}
    want = {}
    for e in emails:
        pending = sorted(k for k in keys if (e, k) not in done)
        want[e] = (len(pending), len(keys) - len(pending), pending[0] if pending else None)
    assert got == want
