"""Registry of batch and streaming jobs, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from claimloom.streaming.jobs import StreamJob
from claimloom.streaming.ledger import AdviceMatching, LiveExtract, LiveLedger
from claimloom.streaming.postings import DailyPostings, PostingBatches
from claimloom.streaming.privacy import PseudonymizedCharges
from claimloom.streaming.worklists import OverdueClaims, UnremittedWorklist

JOB_PACKAGES = ("plans", "sources", "quality", "reports", "models")

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "ledger": LiveLedger,
    "extract": LiveExtract,
    "advice_matching": AdviceMatching,
    "unremitted_worklist": UnremittedWorklist,
    "overdue_claims": OverdueClaims,
    "daily_postings": DailyPostings,
    "posting_batches": PostingBatches,
    "pseudonymized_charges": PseudonymizedCharges,
}


def batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover batch jobs and return them keyed by name.

    A batch job is a public function that takes `(spark, source)` plus keyword-only options and
    returns a DataFrame.
    """
    jobs = {}
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"claimloom.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for member in vars(importlib.import_module(module_info.name)).values():
                if _is_batch_job(member) and member.__module__ == module_info.name:
                    jobs[member.__name__] = member
    return jobs


def _is_batch_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    spec = inspect.getfullargspec(member)
    return (
        spec.args == ["spark", "source"]
        and spec.annotations.get("return") == "DataFrame"
    )
