"""Test model caching across tasks in a reused Python worker."""

import weakref

from loadledger.llm import workers


def test_model_stays_cached_until_caches_are_cleared():
    @workers.kept_between_tasks
    def build_model(definition):
        return set(definition)

    model_ref = weakref.ref(build_model(b"pieces"))
    workers.release_memory()
    assert build_model(b"pieces") is model_ref()
    workers.clear_model_caches()
    assert model_ref() is None
