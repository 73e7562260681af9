"""Every job of the library by name: a job is a ``run_*`` function of a session and a data folder."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = ("plans", "reports", "quality", "streaming", "models")

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """The jobs under their names without ``run_``, package by package."""
    jobs = {}
    for package in (importlib.import_module(f"shopstrata.{name}") for name in PACKAGES):
        for entry in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(entry.name))
            jobs |= {
                name.removeprefix("run_"): job
                for name, job in members.items()
                if name.startswith("run_")
            }
    return jobs


def get_job_description(job: Job) -> str:
    """What a job is for, in one line."""
    return inspect.getdoc(job).splitlines()[0]


def writes_tables(job: Job) -> bool:
    """Whether a job writes warehouse tables of its own, and so takes a ``target``."""
    return "target" in inspect.signature(job).parameters
