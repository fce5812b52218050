"""Every exact query against its reference SQL, on the small tables and on the
tables with nulls, repeats and junk values."""

from __future__ import annotations

import pytest

from compare import diff, duck, folder
from fathom.plans import courses, exams, feedback, keywords, logs, news, reviews, visits

CASES = [
    ("course_chapter_counts", courses.course_chapter_counts_from, courses.COURSE_CHAPTER_COUNTS_SQL),
    ("course_views_distinct", courses.course_views_distinct_from, courses.COURSE_VIEWS_DISTINCT_SQL),
    ("course_progress", courses.course_progress_from, courses.COURSE_PROGRESS_SQL),
    ("course_scores", courses.course_scores_from, courses.COURSE_SCORES_SQL),
    ("course_leaderboard", courses.course_leaderboard_from, courses.COURSE_LEADERBOARD_SQL),
    ("course_completion_rate", courses.course_completion_rate_from, courses.COURSE_COMPLETION_RATE_SQL),
    ("course_daily_views", courses.course_daily_views_from, courses.COURSE_DAILY_VIEWS_SQL),
    ("chapter_dropoff", courses.chapter_dropoff_from, courses.CHAPTER_DROPOFF_SQL),
    ("learner_points", courses.learner_points_from, courses.LEARNER_POINTS_SQL),
    ("views_unknown_chapters", courses.views_unknown_chapters_from, courses.VIEWS_UNKNOWN_CHAPTERS_SQL),
    ("views_known_chapters", courses.views_known_chapters_from, courses.VIEWS_KNOWN_CHAPTERS_SQL),
    ("learner_visits", visits.learner_visits_from, visits.LEARNER_VISITS_SQL),
    ("visits_inner", visits.visits_inner_from, visits.VISITS_INNER_SQL),
    ("visits_left", visits.visits_left_from, visits.VISITS_LEFT_SQL),
    ("exam_score_range", exams.exam_score_range_from, exams.EXAM_SCORE_RANGE_SQL),
    ("exam_score_range_numeric", exams.exam_score_range_numeric_from, exams.EXAM_SCORE_RANGE_NUMERIC_SQL),
    ("exam_subject_year_stats", exams.exam_subject_year_stats_from, exams.EXAM_SUBJECT_YEAR_STATS_SQL),
    ("exam_subject_since_year", exams.exam_subject_since_year_from, exams.EXAM_SUBJECT_SINCE_YEAR_SQL),
    ("score_square_roots", exams.score_square_roots_from, exams.SCORE_SQUARE_ROOTS_SQL),
    ("score_totals", exams.score_totals_from, exams.SCORE_TOTALS_SQL),
    ("exam_scores_quarantine", exams.exam_scores_quarantine_from, exams.EXAM_SCORES_QUARANTINE_SQL),
    ("exam_scores_typed", exams.exam_scores_typed_from, exams.EXAM_SCORES_TYPED_SQL),
    ("top_keywords", keywords.top_keywords_from, keywords.TOP_KEYWORDS_SQL),
    ("keyword_counts_by_course", keywords.keyword_counts_by_course_from, keywords.KEYWORD_COUNTS_BY_COURSE_SQL),
    ("derive_stopwords", keywords.derive_stopwords_from, keywords.DERIVE_STOPWORDS_SQL),
    ("stopword_hits", keywords.stopword_hits_from, keywords.STOPWORD_HITS_SQL),
    ("log_level_counts", logs.log_level_counts_from, logs.LOG_LEVEL_COUNTS_SQL),
    ("log_split_fields", logs.log_split_fields_from, logs.LOG_SPLIT_FIELDS_SQL),
    ("log_line_tokens", logs.log_line_tokens_from, logs.LOG_LINE_TOKENS_SQL),
    ("log_month_counts", logs.log_month_counts_from, logs.LOG_MONTH_COUNTS_SQL),
    ("log_month_counts_calendar", logs.log_month_counts_calendar_from, logs.LOG_MONTH_COUNTS_CALENDAR_SQL),
    ("log_level_month_pivot", logs.log_level_month_pivot_from, logs.LOG_LEVEL_MONTH_PIVOT_SQL),
    ("log_level_month_pairs", logs.log_level_month_pairs_from, logs.LOG_LEVEL_MONTH_PAIRS_SQL),
    ("news_social_feedback", news.news_social_feedback_from, news.NEWS_SOCIAL_FEEDBACK_SQL),
    ("news_latest", news.news_latest_from, news.NEWS_LATEST_SQL),
    ("feedback_current", feedback.feedback_current_from, feedback.FEEDBACK_CURRENT_SQL),
    ("feedback_final_popularity", feedback.feedback_final_popularity_from,
     feedback.FEEDBACK_FINAL_POPULARITY_SQL),
    ("feedback_slot_curve", feedback.feedback_slot_curve_from, feedback.FEEDBACK_SLOT_CURVE_SQL),
    ("topic_platform_popularity", feedback.topic_platform_popularity_from,
     feedback.TOPIC_PLATFORM_POPULARITY_SQL),
    ("news_cast", news.news_cast_from, news.NEWS_CAST_SQL),
    ("news_clean", news.news_clean_from, news.NEWS_CLEAN_SQL),
    ("news_reject_title", news.news_reject_title_from, news.NEWS_REJECT_TITLE_SQL),
    ("news_reject_topic", news.news_reject_topic_from, news.NEWS_REJECT_TOPIC_SQL),
    ("news_audit", news.news_audit_from, news.NEWS_AUDIT_SQL),
    ("news_headline_sentiment", news.news_headline_sentiment_from, news.NEWS_HEADLINE_SENTIMENT_SQL),
    ("news_title_sentiment", news.news_title_sentiment_from, news.NEWS_TITLE_SENTIMENT_SQL),
    ("news_sentiment_by_topic_year", news.news_sentiment_by_topic_year_from,
     news.NEWS_SENTIMENT_BY_TOPIC_YEAR_SQL),
    ("news_top_popular", news.news_top_popular_from, news.NEWS_TOP_POPULAR_SQL),
    ("news_popularity_rank", news.news_popularity_rank_from, news.NEWS_POPULARITY_RANK_SQL),
    ("news_topic_year_counts", news.news_topic_year_counts_from, news.NEWS_TOPIC_YEAR_COUNTS_SQL),
    ("review_segments", reviews.review_segments_from, reviews.REVIEW_SEGMENTS_SQL),
    ("review_count", reviews.review_count_from, reviews.REVIEW_COUNT_SQL),
    ("review_cleanse", reviews.review_cleanse_from, reviews.REVIEW_CLEANSE_SQL),
    ("review_digit_free", reviews.review_digit_free_from, reviews.REVIEW_DIGIT_FREE_SQL),
    ("review_digit_free_raw", reviews.review_digit_free_raw_from, reviews.REVIEW_DIGIT_FREE_RAW_SQL),
    ("review_term_count", reviews.review_term_count_from, reviews.REVIEW_TERM_COUNT_SQL),
    ("review_term_count_words", reviews.review_term_count_words_from, reviews.REVIEW_TERM_COUNT_WORDS_SQL),
    ("review_by_length", reviews.review_by_length_from, reviews.REVIEW_BY_LENGTH_SQL),
    ("review_length_range", reviews.review_length_range_from, reviews.REVIEW_LENGTH_RANGE_SQL),
    ("review_mask_symbols", reviews.review_mask_symbols_from, reviews.REVIEW_MASK_SYMBOLS_SQL),
    ("review_report", reviews.review_report_from, reviews.REVIEW_REPORT_SQL),
    ("course_scores_by_day", courses.course_scores_by_day_from, courses.COURSE_SCORES_BY_DAY_SQL),
    ("chapter_user_pairs", courses.chapter_user_pairs_from, courses.CHAPTER_USER_PAIRS_SQL),
    ("course_totals", courses.course_totals_from, courses.COURSE_TOTALS_SQL),
    ("news_long_titles", news.news_long_titles_from, news.NEWS_LONG_TITLES_SQL),
    ("news_listed_topics", news.news_listed_topics_from, news.NEWS_LISTED_TOPICS_SQL),
    ("listed_topic_counts", news.listed_topic_counts_from, news.LISTED_TOPIC_COUNTS_SQL),
    ("news_audit_by_sql", news.news_audit_by_sql_from, news.NEWS_AUDIT_SQL),
    ("exam_subject_rows", exams.exam_subject_rows_from, exams.EXAM_SUBJECT_ROWS_SQL),
    ("review_longest_segment", reviews.review_longest_segment_from, reviews.REVIEW_LONGEST_SEGMENT_SQL),
    ("subtitle_normalized", keywords.subtitle_normalized_from, keywords.SUBTITLE_NORMALIZED_SQL),
    ("subtitle_nonblank", keywords.subtitle_nonblank_from, keywords.SUBTITLE_NONBLANK_SQL),
    ("feedback_two_platforms", feedback.feedback_two_platforms_from, feedback.FEEDBACK_TWO_PLATFORMS_SQL),
]

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections():
    return {name: duck(folder(name)) for name in FOLDERS}


@pytest.mark.parametrize("where", FOLDERS)
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, connections, where, name, query, sql):
    assert diff(query(spark, folder(where)), sql, connections[where]) is None


@pytest.mark.parametrize("where", FOLDERS)
def test_scores_by_day_end_at_course_totals(spark, where):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    by_day = courses.course_scores_by_day_from(spark, folder(where))
    last = Window.partitionBy("course_id").orderBy(F.col("day").desc())
    final = (by_day.withColumn("_r", F.row_number().over(last)).where("_r = 1")
             .select("course_id", "score"))
    totals = courses.course_totals_from(spark, folder(where))
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, totals.collect()))
