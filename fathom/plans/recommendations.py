"""Course advice: further courses for a learner, and who will finish a course."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.operators.joins import join_small
from fathom.operators.relational import materialize
from fathom.plans.courses import SCORE_BANDS, chapter_map, course_chapter_counts
from fathom.sources.tables import read_table

#: Courses recommended to a learner.
RECOMMENDED = 5
#: A learner's courses that are paired with all others in one go.
PAIRED_COURSES = 64
#: Courses whose likeness to each other tasks hold as a matrix (32 MiB).
MATRIX_COURSES = 2048
#: Of a larger catalogue, courses started that a task takes up, and scores it adds up in one go.
TILE_ROWS, SCORES_AT_ONCE = 1 << 22, 1 << 20
#: Days after which completion is forecast, and the last digit of held-out learners.
EARLY_DAYS, HELD_OUT_DIGIT = 7, 3


def courses_started(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """The different courses of which each learner viewed a chapter."""
    courses = chapters.select("chapter_id", "course_id").distinct()
    return join_small(views.select("user_id", "chapter_id").distinct(), courses, "chapter_id").select(
        "user_id", "course_id").distinct()


def course_likeness(started: DataFrame) -> DataFrame:
    """For each two courses with common learners, in both orders: their number
    over the geometric mean of the courses' learners.

    A busy learner's pairs are dealt out in portions of :data:`PAIRED_COURSES`
    courses times all their courses, and pairs are summed up before they travel.
    """
    learners = started.groupBy("course_id").agg(F.count(F.lit(1)).alias("n"))
    portions = started.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / PAIRED_COURSES).alias("portions"))
    rows = started.join(portions, "user_id")
    one = rows.select("user_id", F.expr("pmod(xxhash64(course_id), portions)").alias("portion"), "course_id")
    two = rows.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("portions") - 1)).alias("portion"),
                      F.col("course_id").alias("other_id"))
    both = one.join(two, ["user_id", "portion"]).where("course_id <> other_id").groupBy("course_id", "other_id").agg(
        F.count(F.lit(1)).alias("both"))
    others = learners.select(F.col("course_id").alias("other_id"), F.col("n").alias("other_n"))
    return join_small(join_small(both, learners, "course_id"), others, "other_id").select(
        "course_id", "other_id", (F.col("both") / F.sqrt(F.col("n") * F.col("other_n"))).alias("likeness"))


def course_recommendations(views: DataFrame, chapters: DataFrame, matrix_courses: int = MATRIX_COURSES) -> DataFrame:
    """Up to :data:`RECOMMENDED` further courses for each learner, by the summed
    likeness to the courses they started; equal scores by ``course_id``.

    Up to ``matrix_courses`` courses, tasks hold all likenesses as a matrix and
    add up rows for each learner; a larger catalogue is cut into such matrices.
    """
    started = materialize(courses_started(views, chapters))
    likeness = materialize(course_likeness(started))
    ids = [r.course_id for r in started.select("course_id").distinct().orderBy("course_id").limit(matrix_courses + 1).collect()]
    if len(ids) > matrix_courses:
        return tiled_recommendations(started, likeness, started.select("course_id").distinct().count(), matrix_courses)
    table, order = likeness.toArrow(), np.array(ids, np.int64)
    matrix = np.zeros((len(ids), len(ids)))
    matrix[np.searchsorted(order, table["course_id"].to_numpy()), np.searchsorted(order, table["other_id"].to_numpy())] = \
        table["likeness"].to_numpy()

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            users, positions, courses, scores = [], [], [], []
            for user, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = np.searchsorted(order, np.sort(own.values.to_numpy()))
                score = np.floor(matrix[own].sum(axis=0) * 1e6 + 0.5) / 1e6
                score[own] = 0
                best = np.argsort(-score, kind="stable")[:RECOMMENDED]
                best = best[score[best] > 0]
                users += [user] * len(best)
                positions += range(1, len(best) + 1)
                courses += order[best].tolist()
                scores += score[best].tolist()
            yield pa.record_batch([pa.array(users, pa.int64()), pa.array(positions, pa.int32()), pa.array(courses, pa.int64()),
                                   pa.array(scores, pa.float64())], names=["user_id", "position", "course_id", "score"])

    return started.groupBy("user_id").agg(F.collect_list("course_id").alias("courses")).mapInArrow(
        recommend, "user_id bigint, position int, course_id bigint, score double")


def tiled_recommendations(started: DataFrame, likeness: DataFrame, courses: int, width: int) -> DataFrame:
    """:func:`course_recommendations` for any number of courses.

    Likenesses are cut into blocks of about ``width`` recommended courses, and
    learners into portions.  A task scores one portion against one block; the best
    of every block are then compared.
    """
    blocks = -(-courses // width)
    portions = max(-(-2 * started.sparkSession.sparkContext.defaultParallelism // blocks), -(-started.count() // TILE_ROWS))
    tile = ["portion", "block"]
    rows = started.select(F.expr(f"pmod(xxhash64(user_id), {portions}L)").alias("portion"),
                          F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"), "user_id", "course_id")
    columns = likeness.select(F.explode(F.expr(f"sequence(0L, {portions - 1}L)")).alias("portion"),
                              F.expr(f"pmod(xxhash64(other_id), {blocks}L)").alias("block"), "course_id", "other_id", "likeness")
    # A given number of partitions, since few bytes in can mean many scores.
    rows, columns = (x.repartition(portions * blocks, *tile).groupBy(*tile) for x in (rows, columns))
    best = rows.cogroup(columns).applyInArrow(best_of_tile, "user_id bigint, course_id bigint, score double")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "course_id")
    return best.withColumn("position", F.row_number().over(order)).where(F.col("position") <= RECOMMENDED).select(
        "user_id", "position", "course_id", "score")


def best_of_tile(started: pa.Table, likeness: pa.Table) -> pa.Table:
    """Each learner's best new courses among those of one block of likenesses."""
    user, own = started["user_id"].to_numpy(), started["course_id"].to_numpy()
    order = np.lexsort((own, user))
    users, user = np.unique(user[order], return_inverse=True)
    own, order = own[order], np.argsort(likeness["course_id"].to_numpy(), kind="stable")
    others, other = np.unique(likeness["other_id"].to_numpy()[order], return_inverse=True)
    course, alike = likeness["course_id"].to_numpy()[order], likeness["likeness"].to_numpy()[order]
    first = np.searchsorted(course, own)
    counts = np.searchsorted(course, own, side="right") - first
    ends, found = np.cumsum(counts), [(users[:0], others[:0], alike[:0])]
    step = max(SCORES_AT_ONCE // max(len(others), 1), 1)
    for low in range(0, len(users) if len(others) else 0, step):
        begin, end = np.searchsorted(user, [low, low + step])
        size = min(step, len(users) - low)
        score = np.zeros(size * len(others))
        while begin < end:  # as many started courses as have a bounded number of likenesses
            stop = min(max(np.searchsorted(ends, ends[begin] - counts[begin] + SCORES_AT_ONCE, side="right"), begin + 1), end)
            n = counts[begin:stop]
            at = np.arange(n.sum()) + np.repeat(first[begin:stop] - np.cumsum(n) + n, n)
            score += np.bincount(np.repeat(user[begin:stop] - low, n) * len(others) + other[at], alike[at], len(score))
            begin = stop
        score = (np.floor(score * 1e6 + 0.5) / 1e6).reshape(size, len(others))
        mine = slice(*np.searchsorted(user, [low, low + step]))
        column = np.minimum(np.searchsorted(others, own[mine]), len(others) - 1)
        known = others[column] == own[mine]
        score[user[mine][known] - low, column[known]] = 0
        for _ in range(RECOMMENDED):
            best = score.argmax(axis=1)
            value = score[np.arange(size), best]
            found.append((users[low:low + size][value > 0], others[best[value > 0]], value[value > 0]))
            score[np.arange(size), best] = 0
    return pa.table([np.concatenate(x) for x in zip(*found)], names=["user_id", "course_id", "score"])


def early_progress(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Each learner and course as of :data:`EARLY_DAYS` days after the first view.

    ``completed`` alone looks at all views; all other columns use early ones only:
    ``share`` of the course, ``seen`` and ``total`` chapters, ``days`` with new
    chapters, ``last`` (days from the start to the newest chapter), ``held_out``.
    """
    first = views.where("viewed_at IS NOT NULL").groupBy("user_id", "chapter_id").agg(F.min("viewed_at").alias("first_view"))
    pair = Window.partitionBy("user_id", "course_id")
    rows = join_small(first, chapter_map(chapters), "chapter_id").withColumn("start", F.min("first_view").over(pair))
    early = F.col("first_view") < F.col("start") + F.expr(f"INTERVAL {EARLY_DAYS * 24} HOUR")
    seen = rows.groupBy("user_id", "course_id").agg(
        F.sum("copies").alias("all_seen"), F.sum(F.when(early, F.col("copies"))).alias("seen"),
        F.count_distinct(F.when(early, F.to_date("first_view"))).alias("days"),
        F.max(F.when(early, F.datediff("first_view", "start"))).alias("last"))
    sizes = course_chapter_counts(chapters).withColumnRenamed("chapters", "total")
    return join_small(seen, sizes, "course_id").select(
        "user_id", "course_id", (F.col("seen") / F.col("total")).alias("share"), "seen", "total", "days", "last",
        (F.col("all_seen") / F.col("total") > SCORE_BANDS[0][0]).alias("completed"),
        (F.abs("user_id") % 10 == HELD_OUT_DIGIT).alias("held_out"))


def course_completion_forecast(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """The chance that a learner completes a course, a week after starting it.

    One row per learner and course not yet completed by then.  Learners whose id
    ends in :data:`HELD_OUT_DIGIT` are never learnt from, and nothing they view
    after a course's first week changes its forecast.
    """
    rows = materialize(early_progress(views, chapters).where(F.col("share") <= SCORE_BANDS[0][0]))
    train = rows.where("NOT held_out")
    counts = train.groupBy("course_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("completed").cast("int")).alias("done"))
    mean, outcomes = train.agg(F.avg(F.col("completed").cast("int")), F.count_distinct("completed")).first()
    if outcomes < 2:  # nothing to tell apart
        return rows.select("user_id", "course_id", F.lit(float(mean or 0)).alias("completion_probability"))
    # A course's own rate, drawn to the mean rate while few have tried it.
    rate = (F.coalesce("done", F.lit(0)) + 20 * mean) / (F.coalesce("n", F.lit(0)) + 20)
    features = join_small(rows, counts, "course_id", "left").select(
        "user_id", "course_id", "held_out", F.col("completed").cast("double").alias("label"), "share",
        (F.col("share") * F.col("share")).alias("share_squared"), F.log("total").alias("size"), F.log("seen").alias("pace"),
        F.col("days").cast("double").alias("days"), F.col("last").cast("double").alias("last"), rate.alias("rate"))
    inputs = ["share", "share_squared", "size", "pace", "days", "last", "rate"]
    model = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"),
                             LogisticRegression(regParam=1e-4, maxIter=30)]).fit(features.where("NOT held_out"))
    return model.transform(features).select("user_id", "course_id", vector_to_array("probability")[1].alias("completion_probability"))


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "views"), read_table(spark, folder, "chapters")


def course_recommendations_from(spark: SparkSession, folder: str) -> DataFrame:
    return course_recommendations(*_tables(spark, folder))


def course_completion_forecast_from(spark: SparkSession, folder: str) -> DataFrame:
    return course_completion_forecast(*_tables(spark, folder))
