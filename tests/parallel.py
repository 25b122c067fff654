"""Pytest plugin that runs the slow test groups in parallel worker processes.

On small inputs a Spark job uses only about one core. Set ``TEST_SERIAL=1`` to run in a single
process, which is required for debugging.
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

import pytest

# Each path runs in its own worker process; all remaining tests share one additional worker.
SLOW_TEST_PATHS = ("tests/llm/", "tests/test_against_sql.py", "tests/test_reuse.py")

_PIPE_ENV_VAR = "TEST_REPORT_PIPE"


def register(config: pytest.Config) -> None:
    if _PIPE_ENV_VAR in os.environ:
        config.pluginmanager.register(_WorkerReporter(config))
    elif not os.environ.get("TEST_SERIAL"):
        config.pluginmanager.register(_WorkerController(config))


class _WorkerReporter:
    """Worker-side plugin that forwards each test report to the parent process."""

    def __init__(self, config: pytest.Config):
        self._config = config
        self._pipe = os.fdopen(int(os.environ[_PIPE_ENV_VAR]), "w", buffering=1)

    def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
        data = self._config.hook.pytest_report_to_serializable(
            config=self._config, report=report
        )
        print(json.dumps(data, default=str), file=self._pipe)


class _WorkerController:
    """Parent-side plugin that spawns the workers and replays their reports in this session."""

    def __init__(self, config: pytest.Config):
        self._config = config
        self._reporting = Lock()

    @pytest.hookimpl(tryfirst=True)
    def pytest_runtestloop(self, session: pytest.Session) -> bool | None:
        shards = defaultdict(list)
        for item in session.items:
            shards[tuple(filter(item.nodeid.startswith, SLOW_TEST_PATHS))].append(
                item.nodeid
            )
        if len(shards) < 2 or session.testsfailed or self._config.option.collectonly:
            return None
        with ThreadPoolExecutor(len(shards)) as pool:
            exit_codes = list(pool.map(self._run, shards.values()))
        if any(exit_codes) and not session.testsfailed:
            raise session.Failed(
                f"A test process broke off; the exit codes were {exit_codes}."
            )
        return True

    def _run(self, node_ids: list[str]) -> int:
        config, (read_fd, write_fd) = self._config, os.pipe()
        options = ["-p", "no:cacheprovider", f"--maxfail={config.option.maxfail or 0}"]
        worker = subprocess.Popen(
            [sys.executable, "-m", "pytest", *options, *node_ids],
            cwd=config.rootpath,
            env=os.environ | {_PIPE_ENV_VAR: str(write_fd)},
            pass_fds=[write_fd],
            stdout=subprocess.DEVNULL,
        )
        os.close(write_fd)
        with os.fdopen(read_fd) as pipe:
            for data in map(json.loads, pipe):
                with self._reporting:
                    report = config.hook.pytest_report_from_serializable(
                        config=config, data=data
                    )
                    config.hook.pytest_runtest_logreport(report=report)
        return worker.wait()
