"""Job discovery and loading of each job's independent SQL reference implementation."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

from foldwise import plans

Job = Callable[..., DataFrame]


def discover_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `module` whose first parameters are `(spark, data_dir)`."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_all_jobs() -> dict[str, Job]:
    """Return all jobs in the subpackages of `plans`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        if module_info.name.rpartition(".")[0] != plans.__name__:
            jobs |= discover_module_jobs(import_module(module_info.name))
    return jobs


def load_equivalent_sql(job: Job) -> str | None:
    """Read `<job name>.sql` from the job's package, if present. It is DuckDB SQL over views named after the tables."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
