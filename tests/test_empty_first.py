"""A first run that finds nothing leaves tables that later runs can go on with."""

from skillscope.config import RunParams, new_workspace
from skillscope.plans import trends
from skillscope.plans.vocabulary import ranked_terms
from skillscope.sources.landed import Landed


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_hourly_histories(spark, data_dir):
    landed, p, ws = Landed(spark, f"{data_dir}/sf0.001"), RunParams(), new_workspace(spark, "test")
    terms = ranked_terms(landed.tech_vocabulary)
    hourly = lambda rows, name: trends.extend_hourly_history(spark, rows, terms, f"{ws}/{name}", p)
    pairs = lambda rows, name: trends.extend_pairwise_history(spark, rows, f"{ws}/{name}", p.region)
    for name, extend, rows in (("hourly", hourly, landed.trend_responses), ("pairs", pairs, landed.trend_pair_responses)):
        assert extend(rows.limit(0), f"late_{name}").count() == 0
        late = extend(rows, f"late_{name}")
        assert late.count() > 0 and same(late, extend(rows, f"once_{name}"))
