"""Running one job for several tables side by side."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

log = logging.getLogger(__name__)


def for_each(names: Iterable[str], job: Callable[[str], dict]) -> list[dict]:
    """``job(name)`` for every name at the same time; each returns a report.
    A job that fails is logged and reported with its ``error``, and the others go
    on. Reports are in the order of ``names``."""
    def attempt(name: str) -> dict:
        try:
            return {**job(name), "error": None}
        except Exception as err:
            log.exception("%s failed", name)
            return {"error": f"{type(err).__name__}: {err}"}

    names = list(names)
    with ThreadPoolExecutor(max(1, len(names))) as pool:
        return list(pool.map(attempt, names))
