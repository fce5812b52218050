"""Property tests: for many generated inputs, Spark's result equals a
plain-Python (brute-force) statement of the same rule – lenient readers,
review segments and masks, keyword and log tokens, course totals and the
distributed rank."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fathom.functions.parse import lenient_double, score_value, strict_datetime, year_value

_WS = " \t\n\x0b\f\r"

_pad = st.text(alphabet=" \t", max_size=2)
_digits = st.text(alphabet="0123456789", min_size=1, max_size=6)
_sign = st.sampled_from(["", "+", "-"])


@st.composite
def number_texts(draw):
    whole = draw(_digits)
    frac = draw(st.one_of(st.just(""), st.just("."), _digits.map(lambda d: "." + d)))
    exp = draw(st.one_of(st.just(""), st.tuples(st.sampled_from("eE"), _sign, _digits).map("".join)))
    body = draw(st.sampled_from(["a", "b"]))
    text = draw(_sign) + (whole + frac if body == "a" else "." + draw(_digits)) + exp
    return draw(_pad) + text + draw(_pad)


junk = st.one_of(st.sampled_from(["", "x", "NaN", "1,5", "-", "Infinity", "1e", "..5", "0x10", "1 2"]),
                 st.text(max_size=6))
texts = st.lists(st.one_of(number_texts(), junk), min_size=1, max_size=60)


def py_double(t):
    if t is None:
        return None
    if re.fullmatch(r"[ \t\n\x0b\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0b\f\r]*", t, re.ASCII):
        return float(t.strip(_WS))
    return None


def py_score(t):
    if t is None:
        return None
    m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?\d+)(\.\d+)?[ \t\n\x0b\f\r]*", t, re.ASCII)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2 ** 31 <= v < 2 ** 31 else None


def py_year(t):
    if t is None:
        return None
    m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?\d+)[ \t\n\x0b\f\r]*", t, re.ASCII)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2 ** 31 <= v < 2 ** 31 else None


_SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@_SETTINGS
@given(texts)
def test_lenient_double_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.v for r in df.select(lenient_double("t").alias("v")).collect()]
    assert got == [py_double(v) for v in values]


@_SETTINGS
@given(texts)
def test_score_and_year_values_match_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(score_value("t").alias("s"), year_value("t").alias("y")).collect()
    assert [r.s for r in rows] == [py_score(v) for v in values]
    assert [r.y for r in rows] == [py_year(v) for v in values]


_edge = st.sampled_from([0, 23, 24, 59, 60, 61])
dates = st.tuples(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
                  st.one_of(st.integers(0, 25), _edge), st.one_of(st.integers(0, 61), _edge),
                  st.one_of(st.integers(0, 61), _edge))


@_SETTINGS
@given(st.lists(dates, min_size=1, max_size=40), st.sampled_from(["", " ", "T"]))
def test_strict_datetime_matches_calendar(spark, parts, sep):
    import datetime as dt
    texts = [f"{y:04d}-{mo:02d}-{d:02d}{sep or ' '}{h:02d}:{mi:02d}:{s:02d}" if sep != " "
             else f" {y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}" for y, mo, d, h, mi, s in parts]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(strict_datetime("t").alias("v")).collect()]

    def expected(t):
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
            return None
        try:
            return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    assert got == [expected(t) for t in texts]


SEP = "<br /><br />"
_CONTROL = "".join(chr(i) for i in range(0x21))
_MASKED = set("$&+,:;=?@#|'<>*()%!") | {chr(c) for c in range(ord("."), ord("^") + 1)}


def py_segments(line):
    if line == "":
        return [""]
    pieces = line.split(SEP)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return [p.strip(_CONTROL) for p in pieces]


def py_mask(text):
    out, in_run = [], False
    for ch in text:
        if ch in _MASKED:
            if not in_run:
                out.append("_")
            in_run = True
        else:
            out.append(ch)
            in_run = False
    return "".join(out)


lines = st.lists(st.lists(st.sampled_from(
    [SEP, "<br />", " ", "\t", "\xa0", "a", "Movie", "movie", "7", "!", ".", "é", "x y", "\x01"]),
    max_size=8).map("".join), min_size=1, max_size=40)


@_SETTINGS
@given(lines)
def test_segments_cleansing_and_masking_match_rule(spark, values):
    from fathom.plans import reviews
    df = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    segs = {(r.line_id, r.pos): r.segment for r in reviews.review_segments(df).collect()}
    want = {(i, p): s for i, v in enumerate(values) for p, s in enumerate(py_segments(v))}
    assert segs == want
    cleansed = {(r.line_id, r.pos): r.cleansed for r in reviews.review_cleanse(df).collect()}
    assert cleansed == {k: re.sub(r"[^a-zA-Z]", "", s) for k, s in want.items()}
    masked = {(r.line_id, r.pos): r.masked for r in reviews.review_mask_symbols(df).collect()}
    assert masked == {k: py_mask(s) for k, s in want.items()}
    words = reviews.review_term_count_words(df).first().n
    assert words == sum(re.findall(r"[a-zA-Z]+", s).count("movie") for s in want.values())


def py_keywords(line):
    text = "".join(ch for ch in line if ("a" <= ch <= "z") or ("A" <= ch <= "Z") or ch in _WS).lower()
    if not text.strip(_CONTROL):
        return []
    return [w for w in text.split(" ") if w.strip(_CONTROL)]


sub_lines = st.lists(st.lists(st.sampled_from(
    ["Don't", " ", "  ", "\t", "café", "The", "end.", "\n", "[music]", "x", "42", "\xa0"]),
    max_size=8).map("".join), min_size=1, max_size=40)


@_SETTINGS
@given(sub_lines)
def test_keyword_words_match_rule(spark, values):
    from fathom.plans import keywords
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "course_id long, line_no int, value string")
    got = sorted(r.word for r in keywords.subtitle_words(df).collect())
    assert got == sorted(w for v in values for w in py_keywords(v))


@_SETTINGS
@given(sub_lines)
def test_log_tokens_match_rule(spark, values):
    from fathom.plans import logs
    df = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    got = {(r.line_id, r.pos): r.token for r in logs.log_line_tokens(df).collect()}
    want = {(i, p): t for i, v in enumerate(values) for p, t in enumerate(v.split(" ")) if len(t) >= 2}
    assert got == want


def py_course_scores(views, chapters):
    copies = {}
    course_of = {}
    for ch, co in chapters:
        copies[ch] = copies.get(ch, 0) + 1
        course_of[ch] = co
    total = {}
    for ch, co in chapters:
        total[co] = total.get(co, 0) + 1
    seen = {}
    for u, ch in set(views):
        if ch in course_of:
            key = (u, course_of[ch])
            seen[key] = seen.get(key, 0) + copies[ch]
    scores = {}
    for (u, co), s in seen.items():
        share = s / total[co]
        pts = 10 if share > 0.9 else 4 if share > 0.5 else 2 if share > 0.25 else 0
        scores[co] = scores.get(co, 0) + pts
    return scores


chapter_maps = st.lists(st.tuples(st.integers(1, 12), st.integers(1, 3)), min_size=1, max_size=20).map(
    lambda rows: [(ch, 1 + ch % 3) for ch, _ in rows])
view_logs = st.lists(st.tuples(st.integers(1, 5), st.integers(1, 14)), min_size=1, max_size=60)


@_SETTINGS
@given(view_logs, chapter_maps)
def test_course_totals_match_brute_force(spark, views, chapters):
    import datetime as dt
    from fathom.plans import courses
    from fathom.sources import tables as T
    t = dt.datetime(2019, 1, 1)
    vdf = spark.createDataFrame([(u, c, t, t) for u, c in views], T.VIEWS)
    cdf = spark.createDataFrame(chapters, T.CHAPTERS)
    got = {r.course_id: r.score for r in courses.course_totals(courses.course_progress(vdf, cdf)).collect()}
    assert got == py_course_scores(views, chapters)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.integers(-5, 30).map(float)), min_size=1, max_size=80),
       st.integers(1, 12))
def test_global_rank_matches_brute_force(spark, values, per_range):
    from fathom.operators.ranking import global_rank
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double")
    got = {r.id: r.rank for r in global_rank(df, "v", values_per_range=per_range).collect()}
    present = [v for v in values if v is not None]
    want = {i: (1 + sum(1 for w in present if w > v)) if v is not None else 1 + len(present)
            for i, v in enumerate(values)}
    assert got == want


score_texts = st.one_of(st.none(), st.sampled_from(["", "abs", " 45", "045", "9", "25", "100", "7.5", "-3", "é"]),
                        st.integers(0, 120).map(str))


@_SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["Art", "ART", " Art", None]), score_texts), min_size=1, max_size=40))
def test_text_score_extremes_match_code_point_order(spark, rows):
    from fathom.plans import exams
    df = spark.createDataFrame([(i, s, "2000", v) for i, (s, v) in enumerate(rows)],
                               "student_id long, subject string, year string, score string")
    got = {r.subject: (r.max, r.min) for r in exams.exam_score_range(df).collect()}
    want = {}
    for subject in {s for s, _ in rows}:
        texts = [v for s, v in rows if s == subject and v is not None]
        mx = max(texts) if texts else None
        want[subject] = (py_score(mx) if mx is not None else None, min(texts) if texts else None)
    assert got == want
