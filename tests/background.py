"""Run parametrised test cases concurrently, since each uses only one core."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

WORKERS = 6


def run_selected(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit ``run_case(**params)`` to a thread pool for each selected test that uses the calling fixture."""
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [dict(sorted(item.callspec.params.items())) for item in test_items]
    pool = ThreadPoolExecutor(WORKERS)
    yield {tuple(params.values()): pool.submit(run_case, **params) for params in cases}
    pool.shutdown(cancel_futures=True)
