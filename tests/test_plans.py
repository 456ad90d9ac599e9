"""Physical plans: filters reach the scan, no Python evaluation, no window over raw fact rows."""

import pytest

from skillscope.config import RunParams
from skillscope.plans import job_reports, qa, trends, vocabulary
from skillscope.plans.qa import newest_versions, QUESTION_COLUMNS
from skillscope.sources.landed import Landed
from skillscope.sources.qa_pages import collect_items

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    return Landed(spark, f"{data_dir}/sf0.001")


def test_newest_version_is_an_aggregate_not_a_window(landed):
    df = newest_versions(collect_items(landed.question_pages), "question_id", QUESTION_COLUMNS)
    p = plan(df)
    assert "Window" not in p and "Aggregate" in p


@pytest.mark.parametrize("build", [
    lambda l: vocabulary.top_technologies(l.job_postings, 10),
    lambda l: job_reports.job_quality_report(l.job_postings),
    lambda l: trends.stage_trends(l.trend_responses, vocabulary.ranked_terms(l.tech_vocabulary), RunParams()),
    lambda l: qa.ingest_audit(l.question_pages, l.answer_pages),
])
def test_no_python_in_plans(landed, build):
    p = plan(build(landed))
    assert not any(node in p for node in PYTHON_NODES)


def test_top_k_is_a_per_partition_top_k(landed):
    p = plan(vocabulary.top_technologies(landed.job_postings, 10))
    assert "TakeOrderedAndProject" in p


def test_raw_tag_counts_are_shuffled_once(spark, landed):
    from skillscope.plans import qa_staging
    df = qa_staging.daily_raw_tag_counts(collect_items(landed.question_pages, lineage=False),
                                         vocabulary.ranked_terms(landed.tech_vocabulary),
                                         RunParams().start, RunParams().end, 100)
    df.collect()
    final = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "ReusedExchange" in final


def test_newest_version_combines_before_the_shuffle(landed):
    p = plan(newest_versions(collect_items(landed.question_pages), "question_id", QUESTION_COLUMNS))
    assert "partial_max" in p
