"""Ready-made jobs over a project folder of Parquet tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from that
folder and returns a DataFrame.  Jobs that also persist output (snapshots,
exports, the review table) write below a fresh folder in the session's
shared work folder (``spark.checkpoint.dir``) and return what they wrote,
read back.

Tables: ``segments`` (the corpus), ``label_edits`` (single-cell edits),
``saved_labels`` (per-annotator label files), ``row_submissions`` (legacy
whole-row saves), ``label_imports`` (uploaded JSON label dictionaries),
``annotators`` and ``project_settings``.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelspark.functions import labels as L
from labelspark.functions import text as TX
from labelspark.operators import annotations as A
from labelspark.operators import assignment as AS
from labelspark.operators import carrying as C
from labelspark.operators import edits as E
from labelspark.operators import final as FI
from labelspark.operators import imports as IM
from labelspark.operators import items as I
from labelspark.operators import legacy as LG
from labelspark.operators import prediction as PR
from labelspark.operators import queues as Q
from labelspark.operators import reliability as RE
from labelspark.operators import reports as R
from labelspark.operators import sampling as S
from labelspark.operators import votes as V
from labelspark.project import Project, project_tasks
from labelspark.session import new_run_dir, work_root
from labelspark.sources import feather as FE
from labelspark.sources import snapshots as SN
from labelspark.sources.tables import read_table, table_path

SEED = 67
SAMPLE_EXACT_N = 500
QUOTA_MINIMUM = 167
QUOTA_TOTAL = 500
THRESHOLD_FRACTION = 0.1
SLICE_START = 100
SLICE_SIZE = 1000
SAVED_ORDER = "file_row"


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def project_dir(spark: SparkSession, d: str, job: str) -> str:
    """A stable folder for one job of one project, below the shared work folder.

    Saving again into it adds a version next to the previous one, and a
    stream started again resumes from its checkpoint.  The folder is named
    by the tables' location alone, so it outlives changes of the tables; to
    start a job afresh, give it another work folder.
    """
    place = d if "://" in d else os.path.abspath(d)
    digest = hashlib.sha1(place.encode("utf-8")).hexdigest()[:16]
    return os.path.join(work_root(spark), "projects", digest, job)


@lru_cache(maxsize=32)
def _project_cached(spark: SparkSession, path: str, stamp: tuple) -> Project:
    return Project.from_settings(spark.read.parquet(path))


def project(spark: SparkSession, d: str) -> Project:
    """The project's settings, read again whenever their files change."""
    path = table_path(d, "project_settings")
    return _project_cached(spark, path, tuple(SN.file_stamps(spark, path).items()))


def resumed(spark: SparkSession, d: str, columns: list[str] | None = None) -> DataFrame:
    """saved_labels with the first row per (annotator_id, original_index) in file order.

    ``columns`` names the non-key columns a job needs (default: all).
    """
    return A.resume_labels(_t(spark, d, "saved_labels"), SAVED_ORDER, columns)


def _class_columns(p: Project) -> list[str]:
    return [t.column for t in p.classification]


def _feature_columns(p: Project) -> list[str]:
    return [t.column for t in p.features]


def _choice_columns(p: Project) -> list[Column]:
    """The chosen label of each classification task and its place in the vocabulary.

    The first three tasks have short names; later ones go by their label column.
    """
    names = ["wildfire", "evacuation", "severity", *[t.column for t in p.classification[3:]]]
    cols = []
    for name, t in zip(names, p.classification):
        label, pos = L.decode_label(t.column, t.labels)
        cols += [label.alias(name), pos.alias(f"{name}_pos")]
    return cols


def _eligible(spark, d, p: Project) -> DataFrame:
    return S.drop_missing_flags(_t(spark, d, "segments"), p.sample_flags)


# ----------------------------------------------------------------- text


def clean_text(spark: SparkSession, d: str) -> DataFrame:
    """Display-normalized text of every segment."""
    seg = _t(spark, d, "segments")
    return seg.select("original_index", TX.clean_text("text").alias("clean_text"))


def escape_html(spark: SparkSession, d: str) -> DataFrame:
    """Every segment's text escaped for a web page."""
    seg = _t(spark, d, "segments")
    return seg.select("original_index", TX.escape_html("text").alias("escaped"))


def highlight_keywords(spark: SparkSession, d: str) -> DataFrame:
    """Raw segment text with the configured keywords highlighted."""
    p = project(spark, d)
    seg = _t(spark, d, "segments")
    return seg.select(
        "original_index",
        TX.highlight_keywords(p.text_column, p.highlight_words, p.highlight_color).alias("highlighted"),
    )


def render_legacy_review_text(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned and highlighted text, unescaped, as the legacy screen shows it."""
    p = project(spark, d)
    seg = _t(spark, d, "segments")
    return seg.select(
        "original_index",
        TX.render_review_text(p.text_column, p.highlight_words, p.highlight_color, escape=False).alias(
            "review_html"
        ),
    )


def review_corpus(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned, escaped and highlighted text with the context columns (not written)."""
    p = project(spark, d)
    seg = _t(spark, d, "segments")
    return seg.select(
        "original_index",
        TX.render_review_text(p.text_column, p.highlight_words, p.highlight_color, escape=True).alias("review_html"),
        "station",
        "program_origin",
        "datetime",
    )


def build_review_corpus(spark: SparkSession, d: str) -> DataFrame:
    """Prepare every segment for review and write the review table (Parquet)."""
    out = new_run_dir(spark, "review_corpus")
    review_corpus(spark, d).write.parquet(out)
    return spark.read.parquet(out)


# ----------------------------------------------------------------- items


def dataset_info(spark: SparkSession, d: str) -> DataFrame:
    """Rows and top-level columns of the corpus, before labeling starts."""
    return I.dataset_info(_t(spark, d, "segments"))


def with_row_index(spark: SparkSession, d: str) -> DataFrame:
    """Review positions 0..N-1 by air time (nulls last), then original_index."""
    seg = _t(spark, d, "segments").select("original_index", "datetime")
    order = [F.col("datetime").asc_nulls_last(), F.col("original_index").asc()]
    return I.row_numbers(seg, order, ["original_index"])


def select_output_columns(spark: SparkSession, d: str) -> DataFrame:
    """The configured columns every new label row copies from its item (those that exist, in order)."""
    p = project(spark, d)
    return I.select_output_columns(_t(spark, d, "segments"), p.text_column, p.output_columns)


def init_label_columns(spark: SparkSession, d: str) -> DataFrame:
    """The corpus with an empty column for every configured task it lacks."""
    p = project(spark, d)
    return I.init_label_columns(_t(spark, d, "segments"), p.tasks)


def item_context_pairs(spark: SparkSession, d: str) -> DataFrame:
    """Each item's extra display columns as ordered (name, value) pairs."""
    p = project(spark, d)
    return I.with_context(_t(spark, d, "segments"), p.text_column, p.context_columns)


def slice_rows(spark: SparkSession, d: str) -> DataFrame:
    """One chunk of the corpus by position, as the review screen pages through it."""
    seg = _t(spark, d, "segments").select("original_index", "text", "datetime", "station")
    return I.slice_rows(seg, SLICE_START, SLICE_SIZE)


def fetch_items(spark: SparkSession, d: str) -> DataFrame:
    """The items that label edits refer to; positions naming no item give nothing."""
    seg = _t(spark, d, "segments").select("original_index", "text", "datetime", "station", "program_origin")
    positions = _t(spark, d, "label_edits").select("original_index").distinct()
    return I.fetch_items(seg, positions)


def load_project_tasks(spark: SparkSession, d: str) -> DataFrame:
    """Task definitions; raises when two tasks map to one column."""
    project(spark, d)  # validates: duplicate columns raise
    return project_tasks(_t(spark, d, "project_settings"))


def annotator_ids(spark: SparkSession, d: str) -> DataFrame:
    """Each login email with the id its label files are named by."""
    return A.annotator_ids(_t(spark, d, "annotators"))


# -------------------------------------------------------------- sampling


def drop_missing_flags(spark: SparkSession, d: str) -> DataFrame:
    """Corpus rows whose sampling flags are all known, with the flags."""
    p = project(spark, d)
    return _eligible(spark, d, p).select("original_index", *p.sample_flags)


def filter_positive_flag(spark: SparkSession, d: str) -> DataFrame:
    """For each sampling flag, the eligible rows where it is true."""
    p = project(spark, d)
    return S.positives_by_flag(_eligible(spark, d, p), p.sample_flags)


def union_selections(spark: SparkSession, d: str) -> DataFrame:
    """Items with either of the first two flags true, each once."""
    seg = _t(spark, d, "segments")
    return S.union_selections(S.filter_positive(seg, "mentions_wildfire"), S.filter_positive(seg, "evacuation_notice"))


def exclude_selected(spark: SparkSession, d: str) -> DataFrame:
    """Eligible items not already chosen in any saved label file."""
    p = project(spark, d)
    chosen = _t(spark, d, "saved_labels").select("original_index")
    return S.exclude_selected(_eligible(spark, d, p).select("original_index"), chosen)


def sample_exact(spark: SparkSession, d: str) -> DataFrame:
    """500 items drawn uniformly without replacement, reproducibly."""
    seg = _t(spark, d, "segments").select("original_index")
    return S.sample_exact(seg, SAMPLE_EXACT_N, SEED)


def sample_threshold_draw(spark: SparkSession, d: str) -> DataFrame:
    """About a tenth of the eligible items, each kept by a decision fixed by its key."""
    p = project(spark, d)
    return S.sample_threshold(_eligible(spark, d, p).select("original_index"), THRESHOLD_FRACTION, SEED)


def sample_with_quotas(spark: SparkSession, d: str) -> DataFrame:
    """Sample keys meeting 167 positives per flag in priority order, filled to 500."""
    p = project(spark, d)
    flags = p.sample_flags
    return S.sample_with_quotas(
        _eligible(spark, d, p), flags, [QUOTA_MINIMUM] * len(flags), QUOTA_TOTAL, SEED
    )


def quota_availability(spark: SparkSession, d: str) -> DataFrame:
    """Per sampling flag, the positives available against the configured minimum."""
    p = project(spark, d)
    return S.quota_availability(_eligible(spark, d, p), p.sample_flags, p.sample_minimums)


def flag_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Per sampling flag, true and false counts and percentages over eligible rows."""
    p = project(spark, d)
    return S.flag_distribution(_eligible(spark, d, p), p.sample_flags)


def review_sample(spark: SparkSession, d: str) -> DataFrame:
    """The configured review sample with every segment column and its review position."""
    p = project(spark, d)
    eligible = _eligible(spark, d, p)
    keys = S.sample_with_quotas(eligible, p.sample_flags, p.sample_minimums, p.sample_total, p.sample_seed)
    seg = _t(spark, d, "segments")
    rows = I.lookup_items(seg, keys, [c for c in seg.columns if c != "original_index"])
    places = I.row_numbers(keys, ["original_index"], ["original_index"], "review_position", num_partitions=1)
    return rows.join(F.broadcast(places), "original_index")


def draw_review_sample(spark: SparkSession, d: str) -> DataFrame:
    """Draw the review sample, write it as Feather for the labeling app with
    its reports beside it, and return the rows read back from the files."""
    p = project(spark, d)
    out = new_run_dir(spark, "review_sample")
    eligible = _eligible(spark, d, p)
    S.quota_availability(eligible, p.sample_flags, p.sample_minimums).write.parquet(f"{out}/quota_availability")
    sample = review_sample(spark, d).checkpoint(eager=True)
    S.flag_distribution(sample, p.sample_flags).write.parquet(f"{out}/flag_distribution")
    FE.write_feather(sample.coalesce(1), f"{out}/sample")
    return FE.read_feather(spark, f"{out}/sample")


# ----------------------------------------------------------- label tables


def resume_saved_labels(spark: SparkSession, d: str) -> DataFrame:
    """The saved label files as the app resumes them: first row per key in file order."""
    return resumed(spark, d)


def item_completeness(spark: SparkSession, d: str) -> DataFrame:
    """Each resumed label row marked complete when every classification task is labeled."""
    p = project(spark, d)
    labels = resumed(spark, d, _class_columns(p))
    return A.with_completeness(labels, _class_columns(p)).select("annotator_id", "original_index", "complete")


def attach_annotations(spark: SparkSession, d: str) -> DataFrame:
    """Every item for every annotator, with that annotator's stored cells."""
    p = project(spark, d)
    return A.attach_annotations(
        _t(spark, d, "annotators"), _t(spark, d, "segments"), resumed(spark, d, p.label_columns), p.label_columns
    )


def untouched_items(spark: SparkSession, d: str) -> DataFrame:
    """Per annotator, the items with no stored row at all."""
    return A.untouched_items(_t(spark, d, "annotators"), _t(spark, d, "segments"), resumed(spark, d, []))


def incomplete_items(spark: SparkSession, d: str) -> DataFrame:
    """Per annotator, the items still to label: untouched or partly labeled."""
    p = project(spark, d)
    return A.incomplete_items(
        _t(spark, d, "annotators"), _t(spark, d, "segments"), resumed(spark, d, _class_columns(p)), _class_columns(p)
    )


def next_pending_item(spark: SparkSession, d: str) -> DataFrame:
    """For every annotator and item, the next item still to label, wrapping around."""
    p = project(spark, d)
    return Q.next_pending_item(
        _t(spark, d, "annotators"), _t(spark, d, "segments"), resumed(spark, d, _class_columns(p)), _class_columns(p)
    )


def next_untouched_item(spark: SparkSession, d: str) -> DataFrame:
    """For every annotator and item, the next item with no stored row, wrapping around."""
    return Q.next_pending_item(_t(spark, d, "annotators"), _t(spark, d, "segments"), resumed(spark, d, []), None)


def annotator_work_queue(spark: SparkSession, d: str) -> DataFrame:
    """Per annotator, items pending and done and where labeling resumes."""
    p = project(spark, d)
    labels = resumed(spark, d, _class_columns(p))
    return Q.work_queue(_t(spark, d, "annotators"), _t(spark, d, "segments"), labels, _class_columns(p))


def delete_item_labels(spark: SparkSession, d: str) -> DataFrame:
    """Resumed labels without the rows of items whose text is missing or blank."""
    p = project(spark, d)
    return A.delete_blank_items(resumed(spark, d), _t(spark, d, "segments"), p.text_column)


def reset_annotator_labels(spark: SparkSession, d: str) -> DataFrame:
    """Resumed labels without the rows of annotators marked inactive."""
    return A.delete_annotators(resumed(spark, d), A.inactive_annotators(_t(spark, d, "annotators")))


def append_annotations(spark: SparkSession, d: str) -> DataFrame:
    """Label rows of both app layouts in one table, matched by column name."""
    return A.append_annotations(_t(spark, d, "saved_labels"), _t(spark, d, "row_submissions"))


def decode_features(spark: SparkSession, d: str) -> DataFrame:
    """Stored feature strings as lists, without a vocabulary."""
    p = project(spark, d)
    saved = _t(spark, d, "saved_labels")
    names = ["features", *_feature_columns(p)[1:]]
    lists = [L.decode_features(column).alias(name) for name, column in zip(names, _feature_columns(p))]
    return saved.select("annotator_id", "file_row", "original_index", *lists)


def decode_labels(spark: SparkSession, d: str) -> DataFrame:
    """Stored single-choice labels as the chosen label and its place in the vocabulary."""
    p = project(spark, d)
    saved = _t(spark, d, "saved_labels")
    return saved.select("annotator_id", "file_row", *_choice_columns(p))


def encode_features(spark: SparkSession, d: str) -> DataFrame:
    """Legacy feature choices re-encoded in vocabulary order, per submission."""
    p = project(spark, d)
    subs = _t(spark, d, "row_submissions").select("submission_id", "label_features").distinct()
    return subs.select("submission_id", L.encode_features("label_features", p.legacy_features).alias("encoded"))


def review_item_view(spark: SparkSession, d: str) -> DataFrame:
    """Each resumed row with the current item text and the choices the screen restores."""
    p = project(spark, d)
    labels = resumed(spark, d, p.label_columns)
    seg = I.lookup_items(_t(spark, d, "segments"), _t(spark, d, "saved_labels"), ["text"])
    names = ["topics", *_feature_columns(p)[1:]]
    members = [L.vocabulary_members(t.column, t.labels).alias(name) for name, t in zip(names, p.features)]
    return labels.join(seg, "original_index", "left").select("annotator_id", "original_index", "text", *_choice_columns(p), *members)


# ----------------------------------------------------------------- reports


def labeling_progress(spark: SparkSession, d: str) -> DataFrame:
    """Per annotator, stored rows out of all items, with the percentage."""
    return R.labeling_progress(_t(spark, d, "annotators"), resumed(spark, d, []), _t(spark, d, "segments"))


def completion_progress(spark: SparkSession, d: str) -> DataFrame:
    """Per annotator, touched and fully labeled rows out of all items."""
    p = project(spark, d)
    return R.completion_progress(
        _t(spark, d, "annotators"), resumed(spark, d, _class_columns(p)), _t(spark, d, "segments"), _class_columns(p)
    )


def class_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Per annotator and classification task, stored rows per label, ranked."""
    p = project(spark, d)
    return R.class_distribution(resumed(spark, d, _class_columns(p)), _class_columns(p))


def feature_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Per annotator, occurrences of each stored feature."""
    p = project(spark, d)
    return R.feature_distribution(resumed(spark, d, _feature_columns(p)), *_feature_columns(p))


# ------------------------------------------------------------------- edits


def _edit_inputs(spark, d):
    p = project(spark, d)
    return p, _t(spark, d, "label_edits"), _t(spark, d, "segments")


def quarantine_bad_edits(spark: SparkSession, d: str) -> DataFrame:
    """Edits that cannot be applied, each once, with the reason."""
    p, edits, seg = _edit_inputs(spark, d)
    return E.quarantine_edits(edits, seg, p.tasks)


def last_edit_per_cell(spark: SparkSession, d: str) -> DataFrame:
    """The winning edit of every edited label cell."""
    p, edits, seg = _edit_inputs(spark, d)
    return E.cell_winners(edits, seg, p.tasks)


def superseded_edits(spark: SparkSession, d: str) -> DataFrame:
    """Valid edits that lost to a later edit of their cell, late arrivals marked."""
    p, edits, seg = _edit_inputs(spark, d)
    return E.superseded_edits(edits, seg, p.tasks)


def edit_backlog_by_annotator(spark: SparkSession, d: str) -> DataFrame:
    """Per annotator, edits received, valid, winning, superseded, quarantined and late."""
    p, edits, seg = _edit_inputs(spark, d)
    return E.edit_backlog(edits, seg, p.tasks)


def _fold_base(spark: SparkSession, d: str, p: Project) -> DataFrame:
    return resumed(spark, d, ["datetime", "text", *p.label_columns])


def upsert_classifications(spark: SparkSession, d: str) -> DataFrame:
    """Saved labels with the single-choice edits applied, last edit per cell winning."""
    p, edits, seg = _edit_inputs(spark, d)
    return E.fold_edits(_fold_base(spark, d, p), edits, seg, p.tasks, apply_tasks=p.classification)


def upsert_features(spark: SparkSession, d: str) -> DataFrame:
    """Saved labels with the feature-set edits applied, each replacing the whole set."""
    p, edits, seg = _edit_inputs(spark, d)
    return E.fold_edits(_fold_base(spark, d, p), edits, seg, p.tasks, apply_tasks=p.features)


def current_labels(spark: SparkSession, d: str) -> DataFrame:
    """Saved labels with every valid edit folded in (not written)."""
    p, edits, seg = _edit_inputs(spark, d)
    return E.fold_edits(_fold_base(spark, d, p), edits, seg, p.tasks)


def fold_label_edits(spark: SparkSession, d: str) -> DataFrame:
    """Fold all edits into the saved labels and write a new snapshot version.

    Invalid edits go to a quarantine table beside the snapshots.  Returns the
    newest finished snapshot read back.
    """
    p, edits, seg = _edit_inputs(spark, d)
    root = project_dir(spark, d, "fold_label_edits")
    SN.save_snapshot(E.quarantine_edits(edits, seg, p.tasks), f"{root}/quarantine", partition_by=(), allow_empty=True)
    folded = E.fold_edits(_fold_base(spark, d, p), edits, seg, p.tasks)
    SN.save_snapshot(folded, f"{root}/labels")
    latest = SN.latest_snapshot(spark, f"{root}/labels", schema=folded.schema, columns=folded.columns)
    return latest if latest is not None else folded.limit(0)


def label_distribution_current(spark: SparkSession, d: str) -> DataFrame:
    """Label counts per annotator and task after every edit is folded in, ranked."""
    p = project(spark, d)
    return R.class_distribution(current_labels(spark, d), _class_columns(p))


# ------------------------------------------------------------------- votes


def final_labels(spark: SparkSession, d: str) -> DataFrame:
    """The label that most annotators gave, per item and task (not written)."""
    return V.combine_votes(current_labels(spark, d), project(spark, d).classification)


def combine_annotator_labels(spark: SparkSession, d: str) -> DataFrame:
    """One final label per item and task from all annotators' current labels.

    Writes them to ``labels`` in a fresh folder, and beside it, as ``disputed``,
    the items and tasks whose votes are tied and which a person must settle.
    """
    out = new_run_dir(spark, "final_labels")
    final_labels(spark, d).write.parquet(f"{out}/labels")
    combined = spark.read.parquet(f"{out}/labels")
    combined.where("disputed").select("original_index", "task", "votes", "top_votes").write.parquet(f"{out}/disputed")
    return combined


def annotator_agreement(spark: SparkSession, d: str) -> DataFrame:
    """How far each two annotators agree on the items both labeled, beyond chance."""
    return V.annotator_agreement(current_labels(spark, d), project(spark, d).classification)


def estimate_annotator_reliability(spark: SparkSession, d: str) -> DataFrame:
    """How often each annotator gives each label to items of each true label, estimated from all votes.

    Each item's label probabilities, in which reliable annotators weigh more,
    are written to a fresh folder.
    """
    rates, chances = RE.annotator_reliability(current_labels(spark, d), project(spark, d).classification)
    chances.write.parquet(new_run_dir(spark, "label_probabilities"))
    return rates


def evaluate_sampling_flags(spark: SparkSession, d: str) -> DataFrame:
    """Each sampling flag that a task asks about too, against the annotators' final labels."""
    p = project(spark, d)
    tasks = {t.column for t in p.classification}
    flags = {flag: f"{flag}_label" for flag in p.sample_flags if f"{flag}_label" in tasks}
    return V.evaluate_flags(_t(spark, d, "segments"), final_labels(spark, d), flags)


def keyword_yield(spark: SparkSession, d: str) -> DataFrame:
    """For each highlight keyword, the segments that contain it and how the first task's labels fell there."""
    p = project(spark, d)
    return V.keyword_yield(_t(spark, d, "segments"), p.highlight_words, final_labels(spark, d), p.classification[0].column, p.text_column)


# ---------------------------------------------------------- finished projects


def export_final_dataset(spark: SparkSession, d: str) -> DataFrame:
    """One row per labeled segment with its text and all annotators' joint labels, written as Feather files."""
    p = project(spark, d)
    dataset = FI.final_dataset(current_labels(spark, d), _t(spark, d, "segments"), p.tasks, p.output_columns)
    out = new_run_dir(spark, "final_dataset")
    if FE.write_feather(dataset, out) is None:
        return dataset.limit(0)
    return FE.read_feather(spark, out)


def completion_history(spark: SparkSession, d: str) -> DataFrame:
    """Per annotator and day: segments fully labeled by its end, and those finished or reopened on it."""
    p, edits, seg = _edit_inputs(spark, d)
    return FI.completion_history(resumed(spark, d, _class_columns(p)), edits, seg, p.tasks)


def estimate_topic_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Per station and month, the estimated share of segments that mention wildfire, with its error."""
    final = final_labels(spark, d).where("task = 'mentions_wildfire_label' AND label IS NOT NULL")
    truth = final.select("original_index", (F.col("label") == "True").alias("label"))
    groups = {"station": F.col("station"), "month": F.trunc("datetime", "month")}
    return FI.estimate_share(_t(spark, d, "segments"), truth, groups, "mentions_wildfire")


def label_rest_of_corpus(spark: SparkSession, d: str) -> DataFrame:
    """For each segment without labels, how likely it mentions wildfire, learned from the labeled ones.

    The flag of a segment with saved labels stands for its label. The quality on
    labeled segments kept out of the learning is written to a fresh folder.
    """
    p = project(spark, d)
    scores, quality = PR.score_unlabeled(_t(spark, d, "segments"), _t(spark, d, "saved_labels"), "mentions_wildfire", p.text_column)
    quality.write.parquet(new_run_dir(spark, "prediction_quality"))
    return scores


def assign_review_work(spark: SparkSession, d: str) -> DataFrame:
    """Which active annotators label which segments next, so that two people complete each one."""
    p = project(spark, d)
    items = _t(spark, d, "segments").where(TX.clean_text(p.text_column) != "").select("original_index")
    workers = _t(spark, d, "annotators").where("active").select(L.annotator_id("email").alias("annotator_id"))
    done = current_labels(spark, d).where(L.is_complete(_class_columns(p)))
    return AS.assign_items(items, workers, done)


# --------------------------------------------------------- changed projects


def carry_labels(spark: SparkSession, d: str, corpus: DataFrame) -> DataFrame:
    """Move the saved labels to a rebuilt corpus by content; returns where each label row went.

    ``corpus`` has the new ``position`` of every row with its text and time. A
    fresh folder gets ``labels``, the label rows under their new positions, and
    ``unmatched``, those without exactly one matching row. If an annotator has
    labeled two old rows that became one, the row saved first stays.
    """
    labels = resumed(spark, d)
    out = new_run_dir(spark, "carried_labels")
    C.match_labels(labels, corpus).write.parquet(f"{out}/all")
    found = spark.read.parquet(f"{out}/all")
    moved = found.where("matches = 1").withColumn("original_index", F.col("new_index")).select(*labels.columns)
    A.resume_labels(moved, SAVED_ORDER).write.parquet(f"{out}/labels")
    found.where("matches <> 1").write.parquet(f"{out}/unmatched")
    return found.select("annotator_id", "original_index", "new_index", "matches")


def rebuild_labels(spark: SparkSession, d: str, settings: DataFrame) -> DataFrame:
    """Label tables for a project whose settings got new tasks, from all edits ever made.

    Edits for the new tasks, once rejected, now count. Returns each row's cells,
    whether it is ``complete``, and whether it is ``reopened``: complete before,
    but not in a new classification task. Edits that are still invalid go to a
    quarantine table; the labels are saved as a new version beside the last one.
    """
    p = Project.from_settings(settings)
    edits, seg, saved = (_t(spark, d, name) for name in ("label_edits", "segments", "saved_labels"))
    root = project_dir(spark, d, "rebuilt_labels")
    SN.save_snapshot(E.quarantine_edits(edits, seg, p.tasks), f"{root}/quarantine", partition_by=(), allow_empty=True)
    folded = E.fold_edits(resumed(spark, d, ["datetime", "text", *p.label_columns]), edits, seg, p.tasks)
    if SN.save_snapshot(folded, f"{root}/labels") is None:
        return _with_reopened(folded.limit(0), p, saved.columns)
    return _with_reopened(SN.latest_snapshot(spark, f"{root}/labels", schema=folded.schema), p, saved.columns)


def _with_reopened(labels: DataFrame, p: Project, earlier: list[str]) -> DataFrame:
    complete, before = L.is_complete(_class_columns(p)), L.is_complete([c for c in _class_columns(p) if c in earlier])
    return labels.select("annotator_id", "original_index", *p.label_columns, complete.alias("complete"), (before & ~complete).alias("reopened"))


def open_legacy_labels(spark: SparkSession, d: str, settings: DataFrame) -> DataFrame:
    """A legacy project's labels as the current app shows them, with its older settings.

    Its label tables are saved one folder per annotator. ``features`` lists the
    chosen features in the settings' order; with no classification tasks in the
    settings, a row is ``complete`` when it has a class.
    """
    p = Project.from_settings(settings)
    submissions, seg = _t(spark, d, "row_submissions"), _t(spark, d, "segments")
    labels = LG.apply_submissions(submissions, seg, p.legacy_classes, p.legacy_features)
    out = new_run_dir(spark, "legacy_labels")
    SN.write_by_annotator(labels, out)
    labels = spark.read.schema(labels.schema).parquet(out)
    features = next((t for t in p.features if t.column == "label_features"), None)
    chosen = L.vocabulary_members("label_features", features.labels if features else [])
    complete = L.is_complete(_class_columns(p) or ["label_classification"])
    return labels.select("annotator_id", "original_index", "label_classification", "label_features", chosen.alias("features"), complete.alias("complete"))


# ------------------------------------------------------------------- legacy


def legacy_labels(spark: SparkSession, d: str) -> DataFrame:
    """The legacy label table replayed from whole-row saves."""
    p = project(spark, d)
    return LG.apply_submissions(
        _t(spark, d, "row_submissions"), _t(spark, d, "segments"), p.legacy_classes, p.legacy_features
    )


def apply_legacy_submissions(spark: SparkSession, d: str) -> DataFrame:
    """The legacy label table: last save per row wins, empty saves delete, empty moves are ignored.

    Saves with an unknown class label are written to a quarantine table in
    the project folder, one version per run.
    """
    p = project(spark, d)
    bad = LG.invalid_submissions(_t(spark, d, "row_submissions"), p.legacy_classes)
    SN.save_snapshot(bad, f"{project_dir(spark, d, 'apply_legacy_submissions')}/quarantine", partition_by=(), allow_empty=True)
    return legacy_labels(spark, d)


def legacy_submission_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Legacy whole-row saves whose class label is outside the vocabulary, each once."""
    p = project(spark, d)
    return LG.invalid_submissions(_t(spark, d, "row_submissions"), p.legacy_classes)


def review_sample_flag_distribution(spark: SparkSession, d: str) -> DataFrame:
    """True and false counts and percentages of each flag inside the review sample."""
    p = project(spark, d)
    return S.flag_distribution(review_sample(spark, d), p.sample_flags)


def legacy_labeling_progress(spark: SparkSession, d: str) -> DataFrame:
    """Per annotator, legacy rows out of all items, with the percentage."""
    labels = legacy_labels(spark, d)
    per = labels.groupBy("annotator_id").agg(F.count(F.lit(1)).alias("labeled"))
    return per.withColumn("total_items", R.total_items(_t(spark, d, "segments"))).select(
        "annotator_id", "labeled", "total_items", S.percent("labeled", "total_items").alias("percent")
    )


def legacy_class_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Per annotator, legacy class label counts, ranked."""
    return R.single_class_distribution(legacy_labels(spark, d), "label_classification")


def legacy_feature_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Per annotator, occurrences of each legacy feature."""
    return R.feature_distribution(legacy_labels(spark, d), "label_features")


# ------------------------------------------------------------------ imports


def import_json_labels(spark: SparkSession, d: str) -> DataFrame:
    """Per annotator, the merged uploaded label dictionaries, later keys replacing earlier ones.

    Rejected uploads are written with their reason to the project folder,
    one version per run.
    """
    imports = _t(spark, d, "label_imports")
    rejected = IM.rejected_imports(imports)
    SN.save_snapshot(rejected, f"{project_dir(spark, d, 'import_json_labels')}/rejected", partition_by=(), allow_empty=True)
    return IM.merge_imports(imports)


def rejected_label_imports(spark: SparkSession, d: str) -> DataFrame:
    """Uploads that change nothing: invalid JSON or a top level other than an object."""
    return IM.rejected_imports(_t(spark, d, "label_imports"))


def export_json_labels(spark: SparkSession, d: str) -> DataFrame:
    """Write each annotator's merged labels as JSON records, one folder per
    annotator, and return the files read back."""
    from labelspark.sources.labels_json import read_label_records, write_label_records

    out = new_run_dir(spark, "label_json")
    merged = IM.merge_imports(_t(spark, d, "label_imports"))
    if write_label_records(merged, out) is None:
        return merged.select("annotator_id", "key", "value_json").limit(0)
    return read_label_records(spark, out)


# -------------------------------------------------------------------- files


def save_label_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """Save the resumed labels as a new version, keeping the previous one; returns the newest."""
    labels = resumed(spark, d)
    root = project_dir(spark, d, "save_label_snapshot")
    SN.save_snapshot(labels, root)
    latest = SN.latest_snapshot(spark, root, schema=labels.schema, columns=labels.columns)
    return latest if latest is not None else labels.limit(0)


def write_labels_by_annotator(spark: SparkSession, d: str) -> DataFrame:
    """Write every saved row into one folder per annotator and read the table back."""
    saved = _t(spark, d, "saved_labels")
    out = new_run_dir(spark, "labels_by_annotator")
    SN.write_by_annotator(saved, out, "annotator_id")
    return spark.read.schema(saved.schema).parquet(out).select(*saved.columns)


def write_feather_export(spark: SparkSession, d: str) -> DataFrame:
    """Export each annotator's resumed labels as Feather files and read them back."""
    labels = resumed(spark, d)
    out = new_run_dir(spark, "feather_export")
    if FE.write_feather(SN.divided(labels, ["annotator_id"]), out, partition_column="annotator_id") is None:
        return labels.limit(0)
    return FE.read_feather(spark, out)
