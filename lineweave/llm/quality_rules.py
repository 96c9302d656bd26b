"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs misjudge corpora whose languages and sources differ.  Here every
document is measured, the measures of each (language, source) are summarised in
mergeable quantile sketches, and a document is rejected when a measure lies far
outside the middle half of its own group.  Groups too small to judge borrow the
merged sketch of their language, and languages too small that of the corpus.

Everything runs as DataFrame expressions; no Python code touches a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineweave.session import stored

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WORD_CHAR = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"

#: Measures compared with their group, each with the least spread it is given:
#: in a group where nearly all documents agree, small deviations are still normal.
MEASURES = {
    "symbol_share": 0.01,
    "upper_share": 0.04,
    "mark_share": 0.01,
    "dup_line_share": 0.15,
    "repeat_word_share": 0.15,
}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column, window: int = 3) -> Column:
    """Words lying in a window of ``window`` words that occurs twice or more.

    Windows are compared by 64-bit hashes.  Only texts with a repeated window pay
    for the sort that finds where the repeats lie.
    """
    n_windows = F.size(words) - (window - 1)
    hashes = F.transform(
        F.sequence(F.lit(0), n_windows - 1),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]),
    )

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1) - s, F.lit(window))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeats(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["hash"] == x["hash"], F.lit(False))
        starts = F.transform(F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["start"])
        return _let(F.sort_array(starts), covered)

    def count(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(_let(ordered, repeats))

    return F.when(n_windows < 2, F.lit(0).cast("long")).otherwise(_let(hashes, count))


def text_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with the counts and shares of each text.

    A null text counts as an empty one; all its counts and shares are zero.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    named = docs.select(
        *[F.col(c) for c in keep],
        text.alias("_text"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN)).alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR)).alias("_lines"),
    )
    counted = named.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).alias("n_repeat_words"),
        F.size("_lines").alias("_n_lines"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).alias("_n_upper"),
        F.regexp_count("_text", F.lit("[!?]")).alias("_n_marks"),
    )
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return counted.select(
        *keep,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("_n_upper", "word_chars").alias("upper_share"),
        share("_n_marks", "word_chars").alias("mark_share"),
        share("n_dup_lines", "_n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_word_share"),
    )


def group_thresholds(measured: DataFrame, min_group: int = 200, reach: float = 3.0, sketch_k: int = 400) -> DataFrame:
    """Upper limits ``max_<measure>`` for each (lang, source) of ``measured``.

    A limit is the third quartile plus ``reach`` times the distance between the
    quartiles.  Groups of fewer than ``min_group`` documents use the sketches of
    their language merged over all sources, then those of the whole corpus.
    """
    names = list(MEASURES)
    groups = stored(
        measured.groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("n"),
            *[F.kll_sketch_agg_double(m, sketch_k).alias(m) for m in names],
        ),
        "quality-sketches",
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in names]]

    def limits(df: DataFrame, prefix: str, *keys: str) -> DataFrame:
        def limit(m: str) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
            return F.round(high + reach * F.greatest(high - low, F.lit(MEASURES[m])), 4)

        return df.select(*keys, F.when(F.col("n") >= min_group, F.struct(*[limit(m).alias(m) for m in names])).alias(prefix))

    own = limits(groups, "own", "lang", "source")
    by_lang = limits(groups.groupBy("lang").agg(*merged), "by_lang", F.col("lang").alias("_lang"))
    overall = limits(groups.agg(*merged).withColumn("n", F.lit(min_group)), "overall").withColumn("_all", F.lit(1))
    joined = (
        own.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .withColumn("_one", F.lit(1))
        .join(overall, F.col("_one") == F.col("_all"), "left")
        .withColumn("use", F.coalesce("own", "by_lang", "overall"))
    )
    return joined.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *[F.col(f"use.{m}").alias(f"max_{m}") for m in names])


def judge_documents(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, **options) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` marks texts with fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` percent of their words in repeated windows;
    ``kept`` is false for those and for documents beyond a threshold of their
    group.  Null texts are empty (``base_failed``), null languages and sources
    form groups of their own, and repeated rows are judged alike.  Columns of
    ``docs`` other than doc_id, text, lang and source are ignored.  ``options``
    go to :func:`group_thresholds`.
    """
    measured = stored(text_measures(docs, ["doc_id", "lang", "source"]), "quality-measures")
    limits = group_thresholds(measured, **options)
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    within = reduce(lambda a, b: a & b, [F.col(m) <= F.col(f"max_{m}") for m in MEASURES])
    return (
        measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & within)
        .drop("_lang", "_source")
    )
