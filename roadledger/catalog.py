"""The ready-made queries by name. Each takes a session and a folder of source tables."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from roadledger.analytics import queries as analytics
from roadledger.models import queries as models
from roadledger.plans import queries as jobs
from roadledger.plans import steps
from roadledger.quality import queries as quality
from roadledger.streaming import queries as streams

Query = Callable[..., DataFrame]


def _get_public_functions(module: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


TOPICS = {
    "Jobs": _get_public_functions(jobs),
    "Audits": _get_public_functions(quality),
    "Analyses": _get_public_functions(analytics),
    "Models": _get_public_functions(models),
    "Streams": _get_public_functions(streams),
    "Single steps": _get_public_functions(steps),
}

QUERIES = {name: query for topic in TOPICS.values() for name, query in topic.items()}
