"""Job registry: the job modules' public functions that take `spark` and `source`, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from meterlake.plans.builds import jobs as builds
from meterlake.plans.duplicates import jobs as duplicates
from meterlake.plans.estimates import jobs as estimates
from meterlake.plans.incremental import jobs as incremental
from meterlake.plans.insights import jobs as insights
from meterlake.plans.landing import jobs as landing
from meterlake.plans.learning import jobs as learning
from meterlake.plans.linkage import jobs as linkage
from meterlake.plans.privacy import jobs as privacy
from meterlake.plans.quality import jobs as quality
from meterlake.plans.summaries import jobs as summaries
from meterlake.streaming import jobs as streams
from meterlake.streaming import landing as stream_landing

Job = Callable[..., DataFrame]

_MODULES = (
    landing,
    builds,
    privacy,
    summaries,
    insights,
    quality,
    duplicates,
    linkage,
    incremental,
    stream_landing,
    streams,
    estimates,
    learning,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


JOBS: dict[str, Job] = {
    name: job for module in _MODULES for name, job in discover_jobs(module).items()
}
