"""Find personal data with patterns and a boosted-tree filter of further candidates.

Four strict patterns, with their checks, always count. Three loose generators
propose more spans that look like an address, one spelled out, or a number.
Boosted trees learn which of them carry personal data, by their format and the
characters before them. Their examples are the strict findings where they stand,
and the same findings disguised: addresses with words for their signs, phone
numbers without their plus. A threshold set on held-out spans selects those to
redact. Everything runs as SQL functions and Spark's own trees.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelspark.llm.draws import draw_each
from labelspark.llm.spans import character_count, scan

_LOCAL = "A-Za-z0-9._%+-"
#: Strict patterns in the order in which spans are listed. A match that fails its check is dropped.
STRICT = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT, _DOT = (rf"\x20?[\[({{<\x20]{word}[\])}}>\x20]\x20?" for word in ("(?:at|AT|@)", "(?:dot|DOT|\\.)"))
#: Loose generators: anything around an at sign, the same in words, and digits with light punctuation.
LOOSE = {
    "address": r"(?:\G|(?<![^\s@]))[^\s@]++@[^\s@]++",
    "spelled": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++(?:{_DOT}[{_LOCAL}]+)*{_AT}[A-Za-z0-9-]+(?:{_DOT}[A-Za-z0-9-]+)+",
    "number": r"[+(]?[0-9](?:[\x20().\x2F-]{0,3}[0-9]){6,}+",
}


def features() -> dict[str, Column]:
    """What the trees see of a candidate."""
    return {
        "length": F.char_length("value").cast("double"),
        "digits": character_count("value", "0-9"),
        "letters": character_count("value", "A-Za-z"),
        "dots": character_count("value", "."),
        "separators": character_count("value", r"\x20()\x2F-"),
        "plus": F.col("value").startswith("+").cast("double"),
        "at": F.col("value").contains("@").cast("double"),
        "brackets": character_count("value", r"()\[\]{}<>"),
        "after_space": F.col("before").rlike(r"\s$").cast("double"),
        "after_letter": F.col("before").rlike(r"\p{L}$").cast("double"),
        "after_sign": F.col("before").rlike(r"[=:#]\s*$").cast("double"),
    }


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the checksum of card numbers."""
    each = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("([0-9])"), F.lit(1)), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _passes() -> Column:
    """The check of each strict kind; loose kinds have none."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    parts = F.forall(F.split("value", r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    return (
        F.when(F.col("kind") == "ip", parts)
        .when(F.col("kind") == "card", F.when(F.char_length(digits).between(13, 19), _luhn(digits)).otherwise(False))
        .when(F.col("kind") == "phone", F.char_length(digits).between(9, 15))
        .otherwise(F.col("kind") == "email")
    )


def _disguised(strict: DataFrame) -> DataFrame:
    """Strict addresses and phone numbers as people write them to escape patterns."""
    spelled = F.replace(F.replace("value", F.lit("@"), F.lit(" (at) ")), F.lit("."), F.lit(" (dot) "))
    value = F.when(F.col("kind") == "email", spelled).otherwise(F.substr("value", F.lit(2)))
    return strict.where(F.col("kind").isin("email", "phone")).select("row", "span", value.alias("value"), "before", F.lit(1.0).alias("label"))


def _select(candidates: DataFrame, sample_rows: int) -> DataFrame | None:
    """Candidates that the trees score above the calibrated threshold.

    A fifth of the spans, by their values, is held out. The trees learn from a
    sample of up to about ``sample_rows`` of the others, half of them examples if
    there are enough. Spans that are no examples may hold personal data all the
    same, so their share above a threshold is no error rate. The threshold is the
    one with the greatest squared recall of the held-out examples for the share
    of all held-out spans that it selects, which favours selecting them alone.
    """
    table = VectorAssembler(inputCols=list(features()), outputCol="features").transform(candidates.withColumns(features()))
    held_out = F.pmod(F.xxhash64("value"), F.lit(5)) == 0
    train = draw_each(table.where(~held_out), ["label"], ["row", "span"], sample_rows // 2).select("features", "label").checkpoint()
    if len(train.select("label").distinct().take(2)) < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(train)
    score = F.round(vector_to_array("probability")[1], 2)
    held = model.transform(table.where(held_out)).groupBy(score.alias("score")).agg(F.sum("label").alias("true"), F.count("*").alias("all")).collect()
    known, threshold, most, true, every = sum(row["true"] for row in held), None, 0.0, 0.0, 0
    for row in sorted(held, key=lambda row: -row.score):
        true, every = true + row["true"], every + row["all"]
        if true * true / every > most:
            threshold, most = row.score, true * true / every
    return None if not known else model.transform(table).where(score >= threshold)


def find_private_data(docs: DataFrame, sample_rows: int = 5000) -> DataFrame:
    """One row per document: ``doc_id``, ``base`` and ``added`` spans.

    Spans have ``place`` (the kind's number in the order of ``STRICT``, then
    ``LOOSE``), ``start``, ``end`` and ``kind``, and are sorted. Positions count
    characters, end exclusive. ``added`` spans never overlap ``base`` ones. Null
    and empty texts have no spans; repeated rows each get a row.
    """
    kinds = [*STRICT, *LOOSE]
    rows, found = scan(docs, STRICT | LOOSE)
    place = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    found = found.withColumn("span", F.struct(place.alias("place"), F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"), "kind"))
    loose = F.col("kind").isin(*LOOSE)
    by_row = found.where(loose | _passes()).groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(~loose, F.col("span")))).alias("base"),
        F.collect_list(F.when(loose, F.struct("span", "value", "before"))).alias("loose"),
    ).checkpoint()

    candidates = by_row.select("row", "base", F.explode("loose").alias("at")).select("row", "base", "at.*")
    overlaps = F.exists("base", lambda b: (b["start"] < F.col("span.end")) & (b["end"] > F.col("span.start")))
    examples = candidates.select("row", "span", "value", "before", overlaps.cast("double").alias("label"))
    chosen = _select(examples.unionByName(_disguised(found.where(~loose & _passes()))), sample_rows)
    result = rows.join(by_row.select("row", "base"), "row", "left")
    none = F.array().cast("array<struct<place: int, start: bigint, end: bigint, kind: string>>")
    if chosen is None:
        result = result.withColumn("added", none)
    else:
        added = chosen.where("label = 0").groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("added"))
        result = result.join(added, "row", "left")
    return result.select("doc_id", F.coalesce("base", none).alias("base"), F.coalesce("added", none).alias("added"))


def span_list(spans: str | Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
