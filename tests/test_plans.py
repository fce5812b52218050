"""Physical plan checks: work stays in the JVM, filters and column pruning reach
the Parquet scan, and dimension tables are broadcast instead of shuffling the
fact table by a hot key."""

from __future__ import annotations

import re

import pytest

from compare import folder
from fathom.plans import courses, exams, feedback, keywords, logs, news, reviews, visits

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")

JVM_ONLY = [
    courses.course_scores_from, courses.course_progress_from, courses.course_daily_views_from,
    courses.chapter_dropoff_from, courses.views_unknown_chapters_from,
    courses.course_distinct_viewers_approx_from, visits.learner_visits_from,
    exams.exam_subject_year_stats_from, exams.exam_score_quantiles_approx_from,
    keywords.top_keywords_from, keywords.derive_stopwords_from, keywords.stopword_hits_from,
    logs.log_level_month_pivot_from, logs.log_line_tokens_from, news.news_social_feedback_from,
    news.news_top_popular_from, news.news_popularity_rank_from, news.news_latest_from,
    feedback.feedback_final_popularity_from, reviews.review_report_from, reviews.review_by_length_from,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", JVM_ONLY, ids=[q.__name__ for q in JVM_ONLY])
def test_no_python_evaluation(spark, query):
    plan = _plan(query(spark, folder("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_platform_filter_and_pruning_reach_the_scan(spark):
    plan = _plan(news.news_social_feedback_from(spark, folder("sf0.001")))
    assert "PushedFilters: [In(platform" in plan or "In(platform" in plan
    scores = _plan(courses.course_scores_from(spark, folder("sf0.001")))
    # Only the two columns the job needs are read from the view log.
    assert "ReadSchema: struct<user_id:bigint,chapter_id:bigint>" in scores


def test_views_are_not_shuffled_by_chapter(spark):
    plan = _plan(courses.course_scores_from(spark, folder("sf0.001")))
    assert "BroadcastHashJoin" in plan
    # No exchange keyed on the chapter alone, where a hot chapter would land
    # in one task.
    assert not re.search(r"hashpartitioning\(chapter_id#\d+L?, \d+\)", plan)


def test_global_rank_windows_are_partitioned_by_range(spark):
    from fathom.operators.ranking import global_rank
    df = spark.range(1000).selectExpr("id", "CAST(id % 97 AS DOUBLE) AS v")
    plan = _plan(global_rank(df, "v", values_per_range=10))
    # Values are ordered within a range; only per-range totals are ordered
    # across ranges.  No window orders all rows (or all values) in one task.
    assert "windowspecdefinition(_range" in plan
    assert "windowspecdefinition(v#" not in plan
