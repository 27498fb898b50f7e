"""Test helpers for inspecting a job's file reads, output files and query plans."""

import os
from contextlib import contextmanager
from pathlib import Path


@contextmanager
def unreadable(paths):
    """Temporarily corrupt files so that any read fails, preserving their size and mtime."""
    originals = {path: (path.read_bytes(), path.stat().st_mtime_ns) for path in paths}

    def rewrite_files(transform):
        for path, (content, mtime_ns) in originals.items():
            path.write_bytes(transform(content))
            os.utime(path, ns=(mtime_ns, mtime_ns))

    assert originals
    rewrite_files(lambda content: bytes(len(content)))
    yield
    rewrite_files(lambda content: content)


def reset_mtimes(directory):
    for path in Path(directory).rglob("*"):
        os.utime(path, (0, 1e9))


def list_parquet_files(directory):
    return set(Path(str(directory).removeprefix("file:")).rglob("*.parquet"))


def get_final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def get_scanned_paths(df):
    """Return the root paths of each scan in the optimized plan."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    root_paths = (
        leaves.apply(n).relation().location().rootPaths() for n in range(leaves.size())
    )
    return sorted(
        paths.mkString("\n").replace("file:", "").split("\n") for paths in root_paths
    )


def get_last_write_plan(spark):
    """Return the physical plan of the most recent SQL execution that wrote files."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(n).physicalPlanDescription()
        for n in reversed(range(executions.size()))
    )
    return next(plan for plan in plans if "WriteFiles" in plan)
