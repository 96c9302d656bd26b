"""Reports along time: score histories, version spans, scores in force, inquiry rates.

One account can hold a large share of all inquiries, so nothing here sorts a whole
person in one task.  Rows are first reduced to one per person and instant, and windows
run over (person, span of 30 days); what earlier spans contribute is added from one small
row per span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineweave.operators.joins import LookupTable, lookup_decode
from lineweave.plans.versions import PERSON_COLUMNS, pick_latest
from lineweave.session import stored

#: 30 days of 24 hours in microseconds.
SPAN = 30 * 24 * 3600 * 1_000_000


def _span(at: str) -> Column:
    return F.floor(F.unix_micros(F.col(at)) / SPAN)


def score_history(score1: DataFrame, bureaus: LookupTable) -> DataFrame:
    """Score lines with their ``position`` in the person's history, from 1.

    Lines without an id are left out.  Lines without a time come last; ties go by line_id.
    """
    lines = lookup_decode(score1.where("score1_id IS NOT NULL"), "score1_bureau_id", bureaus)
    lines = stored(lines.withColumn("_span", _span("score1_scored_at")), "score-lines")
    inside = Window.partitionBy("score1_id", "_span").orderBy("score1_scored_at", "line_id")
    along = Window.partitionBy("_id").orderBy(F.col("_of").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    sizes = lines.groupBy(F.col("score1_id").alias("_id"), F.col("_span").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = sizes.select("_id", "_of", F.coalesce(F.sum("_n").over(along), F.lit(0)).alias("_earlier"))
    ranked = lines.withColumn("_rank", F.row_number().over(inside))
    placed = ranked.join(earlier, (F.col("score1_id") == F.col("_id")) & F.col("_span").eqNullSafe(F.col("_of")))
    return placed.select(
        F.col("line_id").alias("score1_line_id"),
        F.col("score1_id").alias("pessoa_id"),
        (F.col("_earlier") + F.col("_rank")).alias("position"),
        F.col("score1_scored_at").alias("scored_at"),
        F.col("score1_score1").alias("score"),
        F.col("score1_bureau_id").alias("bureau"),
    )


def version_intervals(pessoa: DataFrame) -> DataFrame:
    """Every person version with the time from which, and until which, it held.

    Lines with equal id and time are one version, taken from the greatest line_id.  The
    newest version has no end.  Lines without an id or a time are left out.
    """
    columns = [c for c in PERSON_COLUMNS if c not in ("pessoa_id", "pessoa_updated_at", "line_id")]
    timed = pessoa.where("pessoa_id IS NOT NULL AND pessoa_updated_at IS NOT NULL")
    row = F.max(F.struct("line_id", *columns)).alias("_row")
    versions = timed.groupBy("pessoa_id", F.col("pessoa_updated_at").alias("valid_from")).agg(row)
    following = F.lead("valid_from").over(Window.partitionBy("pessoa_id").orderBy("valid_from"))
    return versions.withColumn("valid_to", following).select("pessoa_id", "valid_from", "valid_to", "_row.*")


def daily_volume(inquiry: DataFrame) -> DataFrame:
    """Inquiries per UTC day, bureau and reason, each inquiry id counted once by its last landed line.

    Letter case and trailing spaces of a reason don't matter.  Nulls form their own groups.
    """
    columns = ["inquiry_id", "inquiry_bureau_id", "inquiry_reason", "inquiry_at"]
    once = pick_latest(inquiry, "inquiry_id", [F.col("landed_at"), F.col("line_id")], columns)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("inquiry_at") / 86400).cast("int"))
    reason = F.rtrim(F.lower("inquiry_reason"))
    groups = once.groupBy(day.alias("day"), F.col("inquiry_bureau_id").alias("bureau_id"), reason.alias("reason"))
    return groups.agg(F.count(F.lit(1)).alias("n_inquiries"))


def scores_in_force(inquiries: DataFrame, score1: DataFrame) -> DataFrame:
    """Each inquiry with the person's most recent score made no later than it.

    ``inquiries`` has one row per inquiry id.  Scores lacking an id, value or time don't
    count; of scores made at the same time the one with the greatest line_id does.
    Inquiries without a person, a time or an earlier score have null scores.
    """
    inquiries = stored(inquiries, "inquiries-once")
    score = F.struct(F.col("score1_scored_at").alias("scored_at"), F.col("line_id").alias("score1_line_id"), F.col("score1_score1").alias("score"))
    scores = score1.dropna(subset=["score1_id", "score1_score1", "score1_scored_at"]).select(
        F.col("score1_id").alias("_person"), F.col("score1_scored_at").alias("_at"), score.alias("_score")
    )
    asked = inquiries.select(F.col("inquiry_pessoa_id").alias("_person"), F.col("inquiry_at").alias("_at")).dropna()
    moments = asked.unionByName(scores, allowMissingColumns=True).groupBy("_person", "_at").agg(F.max("_score").alias("_score"))
    moments = stored(moments.withColumn("_span", _span("_at")), "score-moments")

    along = Window.partitionBy("_person").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = moments.groupBy("_person", "_span").agg(F.max("_score").alias("_best"))
    earlier = spans.select("_person", "_span", F.max("_best").over(along).alias("_earlier"))
    inside = Window.partitionBy("_person", "_span").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    latest = moments.withColumn("_latest", F.max("_score").over(inside)).join(earlier, ["_person", "_span"])
    found = latest.select("_person", "_at", F.coalesce("_latest", "_earlier").alias("_found"))
    same = (F.col("inquiry_pessoa_id") == F.col("_person")) & (F.col("inquiry_at") == F.col("_at"))
    return inquiries.join(found, same, "left").select(
        "inquiry_id",
        F.col("inquiry_pessoa_id").alias("pessoa_id"),
        "inquiry_at",
        "inquiry_amount",
        "_found.score",
        "_found.scored_at",
        "_found.score1_line_id",
    )


def inquiry_rates(inquiries: DataFrame) -> DataFrame:
    """Each inquiry with the number of the person's inquiries in the 30 days up to it.

    ``inquiries`` has one row per inquiry id; those without a person or a time are left
    out.  The inquiry itself counts, one made exactly 30 days earlier doesn't.
    """
    inquiries = stored(inquiries.dropna(subset=["inquiry_pessoa_id", "inquiry_at"]), "inquiries-once")
    moments = inquiries.groupBy(F.col("inquiry_pessoa_id").alias("_person"), F.col("inquiry_at").alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
    # The 30 days up to a moment lie in its own span and the one before.  A moment counts from
    # its time on; in the next span it counts from the start and leaves 30 days after its time.
    # Running totals read each row once, however many inquiries 30 days hold.
    own, time = _span("_at"), F.unix_micros("_at")
    enters = F.struct(own.alias("_span"), time.alias("_time"), F.col("_n").alias("_change"), F.lit(0).cast("bigint").alias("_before"))
    leaves = F.struct((own + 1).alias("_span"), (time + SPAN).alias("_time"), (-F.col("_n")).alias("_change"), F.col("_n").alias("_before"))
    changes = moments.select("_person", "_at", F.inline(F.array(enters, leaves)))
    within = Window.partitionBy("_person", "_span")
    so_far = within.orderBy("_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rates = changes.withColumn("n_30d", F.sum("_before").over(within) + F.sum("_change").over(so_far)).where("_change > 0")
    same = (F.col("inquiry_pessoa_id") == F.col("_person")) & (F.col("inquiry_at") == F.col("_at"))
    return inquiries.join(rates, same).select("inquiry_id", F.col("inquiry_pessoa_id").alias("pessoa_id"), "inquiry_at", "n_30d")


def persons_when_landed(persons: DataFrame, inquiries: DataFrame) -> DataFrame:
    """Each inquiry line with its person as known when the line landed.

    Known is the newest version among the person's lines landed no later than the inquiry
    (see :func:`lineweave.plans.versions.person_rank`); what lands afterwards changes
    nothing.  Inquiries without a person known by then have nulls.
    """
    version = F.struct(
        F.col("pessoa_updated_at").isNotNull().alias("dated"), "pessoa_updated_at", F.col("line_id").alias("pessoa_line_id"), "pessoa_nome", "pessoa_segment_id"
    )
    steps = persons.where("pessoa_id is not null").groupBy("pessoa_id", F.col("landed_at").alias("_from")).agg(F.max(version).alias("_version"))
    along = Window.partitionBy("pessoa_id").orderBy("_from")
    known = steps.select(
        "pessoa_id", "_from", F.lead("_from").over(along).alias("_until"), F.max("_version").over(along.rowsBetween(Window.unboundedPreceding, 0)).alias("_known")
    )
    holds = (F.col("landed_at") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("landed_at") < F.col("_until")))
    found = inquiries.join(known, (F.col("inquiry_pessoa_id") == F.col("pessoa_id")) & holds, "left")
    return found.select("line_id", "inquiry_id", "inquiry_pessoa_id", "_known.pessoa_line_id", "_known.pessoa_nome", "_known.pessoa_segment_id")
