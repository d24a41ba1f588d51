"""Project settings: tasks, columns, highlighting and sampling parameters.

A project is described by an INI-style settings table with one row per
entry: ``(line_no, section, key, value)``.  Task definitions are parsed with
DataFrame operations so the same code serves a one-off report
(:func:`project_tasks`) and the job configuration (:class:`Project`), which
is read once on the driver; the settings table is a few dozen rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.functions.labels import task_column
from labelspark.functions.text import DEFAULT_HIGHLIGHT_COLOR, normalize_words

TASK_SECTIONS = {"classification_tasks": "classification", "feature_tasks": "features"}
# Settings tables are configuration, not data: refuse anything this large.
MAX_SETTINGS_ROWS = 100_000


def _split_list(c):
    return F.filter(F.transform(F.split(F.coalesce(c, F.lit("")), ","), lambda x: F.trim(x)), lambda x: x != "")


def project_tasks(settings: DataFrame) -> DataFrame:
    """One row per task: kind, task_no, name, column and its label list.

    Tasks are ``taskN_name``/``taskN_labels`` entries read from task1 up to
    the first missing number, separately for classification and feature
    tasks.  The column is the name lowercased with spaces turned into '_'
    plus '_label' or '_features'.
    """
    s = settings.where(F.col("section").isin(*TASK_SECTIONS))
    kind = F.when(F.col("section") == "classification_tasks", "classification").otherwise("features")
    names = s.where(F.col("key").rlike(r"^task[0-9]+_name$")).select(
        "section",
        F.regexp_extract("key", r"^task([0-9]+)_name$", 1).try_cast("int").alias("task_no"),
        F.trim("value").alias("name"),
    )
    labels = s.where(F.col("key").rlike(r"^task[0-9]+_labels$")).select(
        "section",
        F.regexp_extract("key", r"^task([0-9]+)_labels$", 1).try_cast("int").alias("task_no"),
        _split_list(F.col("value")).alias("labels"),
    )
    # The first gap: the smallest number >= 1 that has no task name.
    candidates = names.select("section", (F.col("task_no") + 1).alias("gap")).unionByName(
        s.select("section").distinct().withColumn("gap", F.lit(1))
    )
    gaps = (
        candidates.join(
            names.withColumnRenamed("task_no", "gap"), ["section", "gap"], "left_anti"
        )
        .groupBy("section")
        .agg(F.min("gap").alias("gap"))
    )
    suffix = F.when(F.col("section") == "classification_tasks", "_label").otherwise("_features")
    return (
        names.join(gaps, "section")
        .where(F.col("task_no") < F.col("gap"))
        .join(labels, ["section", "task_no"], "left")
        .select(
            kind.alias("kind"),
            "task_no",
            "name",
            F.concat(F.replace(F.lower("name"), F.lit(" "), F.lit("_")), suffix).alias("column"),
            F.coalesce("labels", F.array().cast("array<string>")).alias("labels"),
        )
    )


@dataclass(frozen=True)
class Task:
    name: str
    kind: str  # "classification" or "features"
    labels: tuple[str, ...]
    column: str = ""

    def __post_init__(self):
        if not self.column:
            object.__setattr__(self, "column", task_column(self.name, self.kind))


@dataclass
class Project:
    """Everything the jobs need to know about one labeling project."""

    tasks: list[Task]
    text_column: str = "text"
    output_columns: list[str] = field(default_factory=list)
    context_columns: list[str] = field(default_factory=list)
    highlight_words: list[str] = field(default_factory=list)
    highlight_color: str = DEFAULT_HIGHLIGHT_COLOR
    legacy_classes: list[str] = field(default_factory=list)
    legacy_features: list[str] = field(default_factory=list)
    sample_flags: list[str] = field(default_factory=list)
    sample_minimums: list[int] = field(default_factory=list)
    sample_total: int = 0
    sample_seed: int = 0

    def __post_init__(self):
        seen: dict[str, str] = {}
        for t in self.tasks:
            if t.column in seen:
                raise ValueError(
                    f"tasks {seen[t.column]!r} and {t.name!r} both map to column {t.column!r}"
                )
            seen[t.column] = t.name

    @property
    def classification(self) -> list[Task]:
        return [t for t in self.tasks if t.kind == "classification"]

    @property
    def features(self) -> list[Task]:
        return [t for t in self.tasks if t.kind == "features"]

    @property
    def label_columns(self) -> list[str]:
        return [t.column for t in self.classification] + [t.column for t in self.features]

    def task(self, column: str) -> Task:
        for t in self.tasks:
            if t.column == column:
                return t
        raise KeyError(column)

    @classmethod
    def from_settings(cls, settings: DataFrame) -> Project:
        """Read a settings table; raises if two tasks share a column."""
        rows = settings.select("section", "key", "value").limit(MAX_SETTINGS_ROWS + 1).collect()
        if len(rows) > MAX_SETTINGS_ROWS:
            raise ValueError("settings table is too large to be configuration")
        conf = {(r["section"], r["key"]): r["value"] for r in rows}
        task_rows = project_tasks(settings).orderBy("kind", "task_no").collect()
        tasks = [
            Task(r["name"], r["kind"], tuple(r["labels"]), r["column"])
            for r in sorted(task_rows, key=lambda r: (r["kind"] != "classification", r["task_no"]))
        ]

        # Older settings describe one set of features in a section of its own.
        if ("features", "name") in conf and not any(section in TASK_SECTIONS for section, _ in conf):
            tasks = [Task(conf["features", "name"].strip(), "features", tuple(normalize_words(conf.get(("features", "labels")))), "label_features")]

        def get(section, key, default=""):
            v = conf.get((section, key))
            return default if v is None else v

        def ints(v):
            return [int(x) for x in normalize_words(v)]

        return cls(
            tasks=tasks,
            text_column=get("data", "text_column", "text").strip() or "text",
            output_columns=normalize_words(get("output", "output_columns")),
            context_columns=normalize_words(get("other", "additional_columns_to_show")),
            highlight_words=normalize_words(get("highlighting", "words")),
            highlight_color=get("highlighting", "color", DEFAULT_HIGHLIGHT_COLOR).strip()
            or DEFAULT_HIGHLIGHT_COLOR,
            legacy_classes=normalize_words(get("legacy", "classification_labels")),
            legacy_features=normalize_words(get("legacy", "feature_labels")),
            sample_flags=normalize_words(get("sampling", "flags")),
            sample_minimums=ints(get("sampling", "min_true_counts")),
            sample_total=int(get("sampling", "total_samples", "0").strip() or 0),
            sample_seed=int(get("sampling", "seed", "0").strip() or 0),
        )
