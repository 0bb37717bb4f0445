"""Tests for grouping error messages by cause. All messages are synthetic."""

from datetime import datetime, timedelta

from loadwright.runs.causes import NO_MESSAGE, group_failures_by_cause

RUNS_SCHEMA = "run_id long, job_name string, state string, started_on timestamp_ntz, error_message string"
NAMES = ["alder", "birch", "cedar", "elm", "fir", "hazel"]
START = datetime(2024, 1, 1)


def test_groups_messages_with_same_cause(frame, spread_out):
    messages_by_cause = {
        "table <*> has no column <*>": [
            f"table {n} has no column {n[::-1]}" for n in NAMES
        ]
        + ["table oak has no column two words"] * 20,
        "no result within <*> minutes": [
            f"no result within {n} minutes" for n in range(40)
        ],
        "no room left on <*>": [
            "no room left on /mnt/a",
            "no room left on disk7\n  in flush, line 3",
        ],
        "value <*> is too long": [
            "value 'a b' is too long",
            ' value "it\'s" is too long\n',
        ],
        "Traceback: disk gone": ["Traceback:\n  in flush\n\tin write\ndisk gone"],
        "something else entirely": ["something else entirely"],
        NO_MESSAGE: [None, "", " \n"],
    }
    messages = [message for group in messages_by_cause.values() for message in group]
    runs = [
        (n, f"job{n % 2}", "ERROR", START + timedelta(n), message)
        for n, message in enumerate(messages)
    ]
    groups = group_failures_by_cause(
        frame(RUNS_SCHEMA, *runs, (99, "job0", "SUCCEEDED", START, "fine"))
    ).collect()

    assert {group.cause: group.n_runs for group in groups} == {
        cause: len(group) for cause, group in messages_by_cause.items()
    }
    (timeouts,) = [group for group in groups if "minutes" in group.cause]
    assert (timeouts.n_jobs, timeouts.first_seen, timeouts.last_seen) == (
        2,
        runs[26][3],
        runs[65][3],
    )
    assert (timeouts.example_run_id, timeouts.example_message) == (
        65,
        "no result within 39 minutes",
    )


def test_separates_failures_by_nested_cause_exception_type_and_status_code(frame):
    stack_frames = "\n\tat app.Loader.run(Loader.java:{})\n\t... 12 more"
    traceback = 'Traceback:\n  File "load.py", line {}, in run\n    rows = read(n{})\n'
    messages_by_cause = {
        "Job aborted Caused by: disk full": [
            "Job aborted\n  Caused by: disk full",
            f"Job aborted{stack_frames.format(7)}\nCaused by: disk full{stack_frames.format(9)}",
        ],
        "Job aborted Caused by: password expired": [
            "Job aborted\n  Caused by: password expired"
        ],
        "java.lang.OutOfMemoryError": ["java.lang.OutOfMemoryError"],
        "java.net.SocketTimeoutException": ["java.net.SocketTimeoutException"],
        "call to <*> gave HTTP 403": [
            f"call to host{n} gave HTTP 403" for n in range(3)
        ],
        "call to <*> gave HTTP 503": ["call to host9 gave HTTP 503"],
        "Traceback: KeyError: <*>": [
            f"{traceback.format(n, n)}KeyError: 'k{n}'" for n in (1, 2)
        ],
    }
    messages = [message for group in messages_by_cause.values() for message in group]
    runs_df = frame(
        RUNS_SCHEMA,
        *[(n, "job", "FAILED", START, message) for n, message in enumerate(messages)],
    )
    run_counts = dict(
        group_failures_by_cause(runs_df).select("cause", "n_runs").collect()
    )
    assert run_counts == {
        cause: len(group) for cause, group in messages_by_cause.items()
    }
