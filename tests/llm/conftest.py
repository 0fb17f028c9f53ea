import pytest

from foldwise.llm import slabs


@pytest.fixture(autouse=True)
def many_slabs(monkeypatch):
    """Lower the minimum task size so even tiny corpora are split into multiple partitions and buckets."""
    monkeypatch.setattr(slabs, "MIN_TASK_BYTES", 1)
