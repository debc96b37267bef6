"""Course recommendations based on what similar students took in their next term."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    inline,
    lit,
    mode,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from termwise.config import WINTER_2021, ReportConfig
from termwise.operators.history import STUDENT_TERM
from termwise.operators.numbering import number_rows
from termwise.operators.students import registered_courses
from termwise.session import run_concurrently
from termwise.sources.bounded import require_bounded_sets
from termwise.sources.records import Records
from termwise.sources.workspace import materialize

PEER_GROUP_COLUMNS = ["field", "stage"]


def course_recommendations(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021, top_k: int = 5
) -> DataFrame:
    """Recommend up to `top_k` new courses per returning student, based on prior terms.

    Peer groups are defined by `field` (the student's most frequent subject) and `stage` (the
    highest course number in their last term). Courses that peers most often took in the following
    term rank first, then the most popular courses overall. Courses already taken are excluded.
    Each registration counts toward one peer group, which avoids pairwise comparisons of students
    or courses.
    """
    records = Records(spark, source, config)
    histories = materialize(_build_course_histories(records), "course-paths")
    students = histories.selectExpr(
        "pidm",
        "field",
        "element_at(stages, -1) as stage",
        "array_distinct(flatten(courses)) as taken",
    )
    returning = (
        records.enrollments(term_code=records.calendar.current)
        .select("pidm")
        .distinct()
    )
    course_counts = (
        students.select(explode("taken").alias("course")).groupBy("course").count()
    )
    peer_recs, popular_courses = run_concurrently(
        spark,
        [
            lambda: _recommend_from_peers(
                students.join(returning, "pidm"),
                _rank_courses_by_peer_group(histories),
                top_k,
            ),
            lambda: number_rows(course_counts, [desc("count"), "course"], "popularity"),
        ],
    )
    exploded_recs = peer_recs.select(
        "pidm", posexplode("offered").alias("index", "course")
    )
    return exploded_recs.selectExpr("pidm", "index + 1 as place", "course").unionByName(
        _fill_with_popular_courses(peer_recs, popular_courses, top_k)
    )


def _build_course_histories(records: Records) -> DataFrame:
    """Return each student's `field`, with `stages` and `courses` arrays ordered by term.

    Row size is bounded by one course catalogue per term, regardless of the registration count.
    """
    prior_courses = registered_courses(records).where(
        col("term_code") < records.calendar.current_code
    )
    require_bounded_sets(prior_courses, ["pidm"], ["term_code", "course"])
    main_subject = mode("subject", deterministic=True)
    history = sort_array(collect_list(struct("term_code", "stage", "courses")))
    return (
        prior_courses.groupBy(*STUDENT_TERM)
        .agg(
            main_subject.alias("subject"),
            F.max("course_number").alias("stage"),
            collect_set("course").alias("courses"),
        )
        .groupBy("pidm")
        .agg(main_subject.alias("field"), history.alias("path"))
        .selectExpr("pidm", "field", "path.stage as stages", "path.courses")
    )


def _rank_courses_by_peer_group(histories: DataFrame) -> DataFrame:
    """Return a `ranking` of next-term courses for each field and stage, most frequent first."""
    transitions = arrays_zip("stages", F.slice("courses", 2, size("courses")))
    ranked = sort_array(collect_list(struct((-col("count")).alias("rarity"), "course")))
    next_courses = histories.select(
        "field", inline(transitions).alias("stage", "following")
    )
    next_courses = next_courses.withColumn("course", explode("following"))
    require_bounded_sets(next_courses, PEER_GROUP_COLUMNS, ["course"])
    counts = next_courses.groupBy(*PEER_GROUP_COLUMNS, "course").count()
    return counts.groupBy(*PEER_GROUP_COLUMNS).agg(ranked["course"].alias("ranking"))


def _recommend_from_peers(
    students: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return each student's peer-based recommendations in `offered`.

    If there are fewer than `top_k`, `ruled_out` lists the courses to exclude from the fallback.
    """
    # At most size(taken) courses are filtered out, so the first size(taken) + top_k are enough.
    candidates = F.slice(coalesce("ranking", array()), 1, size("taken") + top_k)
    excluded_courses = when(size("offered") < top_k, concat("taken", "offered"))
    peer_recs = (
        students.join(
            materialize(rankings, "peer-rankings"), PEER_GROUP_COLUMNS, "left"
        )
        .withColumn("offered", F.slice(array_except(candidates, "taken"), 1, top_k))
        .select("pidm", "offered", excluded_courses.alias("ruled_out"))
    )
    return materialize(peer_recs, "peer-offers")


def _fill_with_popular_courses(
    peer_recs: DataFrame, popular_courses: DataFrame, top_k: int
) -> DataFrame:
    """Fill the remaining slots by popularity, joining only enough courses to cover exclusions."""
    candidate_count = size("ruled_out") + top_k
    popularity_window = Window.partitionBy("pidm").orderBy("popularity")
    rank = size("offered") + row_number().over(popularity_window)
    return (
        peer_recs.where("ruled_out is not null")
        .withColumn("popularity", explode(sequence(lit(1), candidate_count)))
        .join(popular_courses, "popularity")
        .where("not array_contains(ruled_out, course)")
        .select("pidm", rank.alias("place"), "course")
        .where(col("place") <= top_k)
    )
