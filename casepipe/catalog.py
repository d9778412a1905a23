"""Registry of the jobs that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from casepipe.epidemiology import jobs as epidemiology
from casepipe.models import jobs as models
from casepipe.plans import jobs as plans
from casepipe.quality import jobs as quality
from casepipe.reports import jobs as reports
from casepipe.revisions import jobs as revisions
from casepipe.streaming import jobs as streaming

# Every public function of a `jobs` module is a job. It takes a SparkSession, the data directory and its own options.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (plans, reports, quality, revisions, epidemiology, models, streaming)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
