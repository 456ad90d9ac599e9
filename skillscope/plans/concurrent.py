"""Running independent Spark jobs of one run at the same time."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any


def run_concurrently(*steps: Callable[[], Any], max_workers: int = 8) -> list[Any]:
    """Run steps that share no output in parallel threads of the Spark driver.

    Steps must not write the same folder: concurrent writes to one folder
    share its temporary commit area.

    Each step submits its own Spark jobs; the scheduler runs them side by
    side, so short stages of one step fill the cores another leaves idle.
    Results come back in the order of the steps; the first error is raised.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=min(len(steps), max_workers)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
