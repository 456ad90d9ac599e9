"""Reports over the Q&A tables: daily activity, answers with tags, term shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..config import RunParams, new_workspace
from ..functions.dates import epoch_day
from ..functions.tags import tag_text
from ..operators.matching import with_terms
from ..sources.landed import Landed
from .qa import QaRefresh


def questions_per_day(questions: DataFrame) -> DataFrame:
    return questions.groupBy(epoch_day(F.col("creation_date")).alias("day")).agg(
        F.count(F.lit(1)).alias("questions"))


def qa_activity(questions: DataFrame, answers: DataFrame, after_epoch: int) -> DataFrame:
    """Questions and answers created per UTC day strictly after a cutoff, days present in both."""
    def daily(df, name):
        return (df.where(F.col("creation_date") > after_epoch)
                .groupBy(epoch_day(F.col("creation_date")).alias("day")).agg(F.count(F.lit(1)).alias(name)))
    return daily(questions, "questions").join(daily(answers, "answers"), "day", "inner")


def answers_with_tags(answers: DataFrame, questions: DataFrame) -> DataFrame:
    return answers.select("answer_id", "question_id").join(
        questions.select("question_id", "tags"), "question_id", "inner").select("answer_id", "question_id", "tags")


def term_matches(questions: DataFrame, terms: DataFrame, limit: int) -> DataFrame:
    """(term, question_id) for every term that is a literal substring of the question's tag text."""
    texts = questions.where(F.col("tags").isNotNull()).select("question_id", tag_text(F.col("tags")).alias("text"))
    return with_terms(texts, "text", terms, "term", limit).select(F.explode("found_terms").alias("term"), "question_id")


def technology_share(questions: DataFrame, answers: DataFrame, terms: DataFrame, limit: int) -> DataFrame:
    """Per term: matching questions and answers to them; terms without matches show zeros.

    Answers are counted per question first, so a question with very many
    answers is one row before the join.
    """
    matches = term_matches(questions, terms, limit)
    per_question = (answers.where(F.col("question_id").isNotNull())
                    .groupBy("question_id").agg(F.count(F.lit(1)).alias("n")))
    counts = (matches.join(per_question, "question_id", "left")
              .groupBy("term").agg(F.count(F.lit(1)).alias("questions"),
                                   F.coalesce(F.sum("n"), F.lit(0)).alias("answers")))
    return terms.select("term", "rank").join(counts, "term", "left").select(
        "term", "rank", F.coalesce("questions", F.lit(0)).alias("questions"),
        F.coalesce("answers", F.lit(0)).cast("long").alias("answers"))


# ----------------------------------------------------------------- jobs

def _refresh(spark, base, params, job):
    return QaRefresh(spark, Landed(spark, base), new_workspace(spark, job), params or RunParams())


def questions_per_day_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    return questions_per_day(_refresh(spark, base, params, "questions_per_day").dedup_questions())


def qa_activity_report_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    r = _refresh(spark, base, params, "qa_activity_report")
    return qa_activity(r.questions(), r.answers(), r.p.start_epoch)


def answers_with_tags_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    r = _refresh(spark, base, params, "answers_with_tags")
    return answers_with_tags(r.dedup_answers(), r.dedup_questions())


def term_question_matches_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    r = _refresh(spark, base, params, "term_question_matches")
    return term_matches(r.dedup_questions(), r.terms(), r.p.broadcast_rows)


def technology_share_report_job(spark: SparkSession, base: str, params: RunParams | None = None) -> DataFrame:
    r = _refresh(spark, base, params, "technology_share_report")
    return technology_share(r.questions(), r.answers(), r.terms(), r.p.broadcast_rows)
