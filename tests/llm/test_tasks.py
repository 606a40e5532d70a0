import pickle
import time
import weakref

import numpy as np

from tillwise.llm.tasks import CompressedModel


def test_model_stays_cached_between_uses_and_while_in_use():
    compressed = pickle.loads(
        pickle.dumps(CompressedModel(np.arange(5), idle_seconds=0.5))
    )
    with compressed as first:
        assert first.tolist() == [0, 1, 2, 3, 4]
    with compressed as second:
        time.sleep(0.7)
    with compressed as third:
        assert first is second is third


def test_idle_model_is_evicted_and_reloaded_on_demand():
    compressed = CompressedModel(np.arange(5), idle_seconds=0.01)
    with compressed as model:
        model_ref = weakref.ref(model)
    del model
    deadline = time.monotonic() + 10
    while model_ref() is not None and time.monotonic() < deadline:
        time.sleep(0.01)
    assert model_ref() is None
    with compressed as model:
        assert model.tolist() == [0, 1, 2, 3, 4]
