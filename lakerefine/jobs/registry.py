"""Every named job, for the command line and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakerefine.jobs import  history, reports, serving

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (reports, history, serving,)
_NOT_JOBS = {
    "refine_wishlist", "refine_lake_table", "refresh_silver_partition", "backfill_silver_partitions", "documents_to_silver",
    "captures_per_list", "runs_of_captures", "daily_price_ranges", "load_price_targets", "upsert_catalog", "rated",
}


def jobs() -> dict[str, Job]:
    """Name -> job function ``(spark, data_dir)`` for every job defined in the job modules."""
    out: dict[str, Job] = {}
    for m in _MODULES:
        for name, fn in vars(m).items():
            if (callable(fn) and getattr(fn, "__module__", "") == m.__name__ and not name.startswith("_")
                    and name not in _NOT_JOBS and name[0].islower()):
                out[name] = fn
    return out
