"""List or run the retail jobs from the command line: `python -m loadwright.retail --help`."""

import inspect
from collections.abc import Sequence

from loadwright.commands import Job, run_job
from loadwright.retail import (
    audits,
    feeds,
    loads,
    manifests,
    recovery,
    runs,
    streams,
    sync,
)


def get_jobs() -> dict[str, Job]:
    """Return all retail jobs, keyed by name."""
    return {
        name: function
        for module in (sync, loads, recovery, manifests, runs, audits, feeds, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    run_job(__package__, get_jobs(), argv)


if __name__ == "__main__":
    main()
