"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from showledger.plans import (
    cities,
    dashboard,
    estimates,
    event_models,
    fetch,
    forecast,
    history_repair,
    history_upkeep,
    history_views,
    identity,
    ingest,
    landing_checks,
    landing_replay,
    load_checks,
    neighbours,
    star,
    star_refresh,
    venue_master,
)
from showledger.streaming import drops, late_rows, pages, staged

_MODULES = (
    ingest,
    landing_checks,
    landing_replay,
    fetch,
    history_upkeep,
    history_repair,
    history_views,
    load_checks,
    star,
    star_refresh,
    dashboard,
    cities,
    neighbours,
    identity,
    venue_master,
    estimates,
    event_models,
    forecast,
    drops,
    pages,
    staged,
    late_rows,
)
_COMMON_PARAMETERS = ["spark", "data_dir", "work_dir"]

Job = Callable[..., DataFrame]


def get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job-specific parameters that follow the common ones."""
    return list(inspect.signature(job).parameters.values())[len(_COMMON_PARAMETERS) :]


def _is_job(member: object) -> bool:
    parameters = (
        list(inspect.signature(member).parameters) if inspect.isfunction(member) else []
    )
    return parameters[: len(_COMMON_PARAMETERS)] == _COMMON_PARAMETERS


JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_job(member)
}
