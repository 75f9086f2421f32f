"""Tests for batch prefetching in Python workers."""

from threading import Event

import pytest

from flowsentry.llm import workers


def test_prefetch_continues_while_consumer_is_blocked(monkeypatch):
    monkeypatch.setattr(workers, "_PATIENCE_SECONDS", 0.01)
    initial_batches_read = Event()

    def generate_batches():
        yield from range(5)
        initial_batches_read.set()
        yield from range(5, 100)

    prefetched = workers.prefetch_batches(generate_batches())
    assert next(prefetched) == 0 and initial_batches_read.wait(30)
    assert list(prefetched) == list(range(1, 100))


def test_read_error_propagates_to_consumer():
    with pytest.raises(ZeroDivisionError):
        list(workers.prefetch_batches(1 // divisor for divisor in (1, 0)))
