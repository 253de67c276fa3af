"""Where a scheduled job keeps its runs, and how a stopped run is resumed.

Every job has a folder of its own under the shared work folder, with one numbered folder per run.
A run belongs to the exact files it reads. When a job starts and its last run is unfinished and
read the same files, it continues in that folder, where finished steps are read back; otherwise
it starts a new run. A marker file ends a run. Readers take the last run that has one, so they
see the previous output until the new one is complete, and never a part of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from idmend.session import work_dir
from idmend.sources.tables import describe_files, exists, list_dirs, mark, materialize

_DONE = "_FINISHED"


def _home(spark: SparkSession, job: str) -> str:
    return f"{work_dir(spark)}/idmend/jobs/{job}"


def _key(*parts: str) -> str:
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


def start_or_resume(spark: SparkSession, job: str, sources: Sequence[str]) -> str:
    """The folder for this run of ``job`` over the files at ``sources``.

    It is the last run's folder when that run read the same files and was stopped. One run of a
    job may be active at a time.
    """
    home, key = _home(spark, job), _key(*(f for s in sources for f in (s, *describe_files(spark, s))))
    runs = sorted(list_dirs(spark, home))
    if runs and runs[-1].endswith(key) and not exists(spark, f"{home}/{runs[-1]}/{_DONE}"):
        return f"{home}/{runs[-1]}"
    number = int(runs[-1].split("-")[0]) + 1 if runs else 1
    return f"{home}/{number:09d}-{key}"


def finish(spark: SparkSession, run_dir: str) -> None:
    """Make the outputs in ``run_dir`` the current ones of their job."""
    mark(spark, f"{run_dir}/{_DONE}")


def current_run(spark: SparkSession, job: str) -> str | None:
    """The folder of the last finished run of ``job``, where its current output is."""
    home = _home(spark, job)
    for run in sorted(list_dirs(spark, home), reverse=True):
        if exists(spark, f"{home}/{run}/{_DONE}"):
            return f"{home}/{run}"
    return None


def replace_output(spark: SparkSession, job: str, sources: Sequence[str], build: Callable[[str], DataFrame]) -> DataFrame:
    """Run ``build(run_dir)``, write its rows as ``output`` and make them the job's current output."""
    run_dir = start_or_resume(spark, job, sources)
    output = materialize(build(run_dir), f"{run_dir}/output")
    finish(spark, run_dir)
    return output


def lasting_dir(spark: SparkSession, job: str, source: str, base: Sequence[str] = ()) -> str:
    """The folder in which ``job`` follows ``source`` from one start to the next.

    For jobs that extend their tables as data arrives. A job that builds on other tables names
    them in ``base``: when their files change, it starts over in a new folder.
    """
    return f"{_home(spark, job)}/following-{_key(source, *(f for b in base for f in describe_files(spark, b)))}"
