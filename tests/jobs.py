"""Lookup of the job function ``NAME_job(spark, base)`` of a query name."""

import importlib

MODULES = ["skillscope.plans.job_feed", "skillscope.plans.vocabulary", "skillscope.plans.job_staging",
           "skillscope.plans.job_reports", "skillscope.plans.qa", "skillscope.plans.qa_staging",
           "skillscope.plans.qa_reports", "skillscope.plans.trends", "skillscope.plans.warehouse", "skillscope.plans.daily",
           "skillscope.streaming.feed_stream", "skillscope.streaming.qa_stream"]


def job(name: str):
    for mod in MODULES:
        fn = getattr(importlib.import_module(mod), f"{name}_job", None)
        if fn is not None:
            return fn
    return None
