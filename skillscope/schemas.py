"""Declared schemas of the landed inputs and the stored tables."""

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


OWNER = _struct(
    ("reputation", L), ("user_id", L), ("user_type", S), ("profile_image", S),
    ("display_name", S), ("link", S), ("accept_rate", L),
)
MIGRATED_FROM = _struct(("question_id", L), ("other_site", S), ("on_date", L))

QUESTION_ITEM = _struct(
    ("question_id", L), ("tags", T.ArrayType(S)), ("creation_date", L),
    ("last_activity_date", L), ("last_edit_date", L), ("is_answered", B),
    ("view_count", L), ("answer_count", L), ("score", L), ("content_license", S),
    ("link", S), ("title", S), ("closed_date", L), ("closed_reason", S),
    ("accepted_answer_id", L), ("protected_date", L), ("bounty_amount", L),
    ("bounty_closes_date", L), ("locked_date", L), ("community_owned_date", L),
    ("owner", OWNER), ("migrated_from", MIGRATED_FROM),
)
ANSWER_ITEM = _struct(
    ("answer_id", L), ("question_id", L), ("creation_date", L),
    ("last_activity_date", L), ("last_edit_date", L), ("score", L),
    ("is_accepted", B), ("content_license", S), ("owner", OWNER),
)


def _pages(item):
    return _struct(
        ("page_id", L), ("fetched_at", T.TimestampType()), ("request_tag", S),
        ("page", L), ("has_more", B), ("quota_remaining", L),
        ("items", T.ArrayType(item)),
    )


QUESTION_PAGES = _pages(QUESTION_ITEM)
ANSWER_PAGES = _pages(ANSWER_ITEM)
QUESTION_ARCHIVE = QUESTION_ITEM

JOB_POSTINGS = _struct(
    ("pub_date", S), ("job_id", S), ("salary_range", S), ("technology", S),
    ("salary_lower_bound", L), ("salary_upper_bound", L), ("salary_avg", D),
    ("request_date", T.TimestampNTZType()),
)
JOB_FEED_FILES = _struct(
    ("file_id", L), ("fetched_at", T.TimestampType()), ("file_name", S), ("body", S),
)
TECH_VOCABULARY = _struct(("technology", S), ("import_ts", T.TimestampType()), ("count", L))
TREND_RESPONSES = _struct(
    ("request_id", S), ("requested_at", T.TimestampType()), ("geo", S), ("timeframe", S),
    ("kw1", S), ("kw2", S), ("date", T.TimestampNTZType()), ("value1", L), ("value2", L),
    ("is_partial", B),
)
TREND_PAIR_RESPONSES = _struct(
    ("request_id", S), ("run_at", T.TimestampType()), ("geo", S), ("kw1", S), ("kw2", S),
    ("date", T.TimestampNTZType()), ("value1", L), ("value2", L), ("is_partial", B),
)

# One <job> element of the XML feed: the id attribute and three child elements.
JOB_ELEMENT = _struct(("_id", S), ("pubdate", S), ("salary", S), ("description", S))
JOB_FEED_DOCUMENT = T.StructType([T.StructField("job", T.ArrayType(JOB_ELEMENT), True)])

LANDED = {
    "job_postings": JOB_POSTINGS,
    "job_feed_files": JOB_FEED_FILES,
    "question_pages": QUESTION_PAGES,
    "answer_pages": ANSWER_PAGES,
    "question_archive": QUESTION_ARCHIVE,
    "tech_vocabulary": TECH_VOCABULARY,
    "trend_responses": TREND_RESPONSES,
    "trend_pair_responses": TREND_PAIR_RESPONSES,
}
