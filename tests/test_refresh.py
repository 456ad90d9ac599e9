"""The Q&A refresh when nothing is missing, when inputs are empty, and when it runs again."""

from types import SimpleNamespace

import pytest

from skillscope.config import RunParams
from skillscope.plans.qa import QaRefresh
from skillscope.plans.qa_staging import stage_qa
from skillscope.sources.landed import Landed


def tables(spark, data_dir):
    landed = Landed(spark, f"{data_dir}/sf0.001")
    return {n: getattr(landed, n) for n in ("question_pages", "answer_pages", "question_archive", "tech_vocabulary")}


def counts(spark, ws, step):
    return {r.metric: r.value for r in spark.read.parquet(f"{ws}/audit").where(f"step = '{step}'").collect()}


@pytest.mark.parametrize("empty", [["answer_pages"], ["question_archive"], ["question_pages"], ["question_pages", "answer_pages"]])
def test_empty_inputs(spark, data_dir, tmp_path, empty):
    inputs = tables(spark, data_dir)
    inputs |= {n: inputs[n].limit(0) for n in empty}
    refresh = QaRefresh(spark, SimpleNamespace(**inputs), str(tmp_path), RunParams())
    n = refresh.run().count()
    found = counts(spark, tmp_path, "backfill_parents")
    assert found["missing_ids"] == found["backfilled_ids"] + found["still_missing"]
    assert (found["missing_ids"] == 0) == ("answer_pages" in empty)
    assert counts(spark, tmp_path, "cascade_prune")["kept_questions"] == n
    staged, index = stage_qa(refresh, f"{tmp_path}/staged")
    assert (staged.count() == 0) == (n == 0) and index.columns


def test_pages_landed_later_are_taken_in_and_a_third_run_changes_nothing(spark, data_dir, tmp_path):
    inputs = tables(spark, data_dir)

    def run(ws, **changed):
        refresh = QaRefresh(spark, SimpleNamespace(**(inputs | changed)), str(tmp_path / ws), RunParams())
        return sorted(map(str, refresh.run().collect())), sorted(map(str, refresh.answers().collect()))

    half = {n: inputs[n].where("page_id % 2 = 0") for n in ("question_pages", "answer_pages")}
    first, whole = run("daily", **half), run("once")
    assert first != whole
    assert run("daily") == whole
    assert run("daily") == whole
