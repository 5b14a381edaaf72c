"""Languages of large batches, over texts that are made up here."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from feedscope.llm import languages


def test_scoring_a_large_batch_takes_little_memory():
    draw = np.random.Generator(np.random.PCG64(5))
    table = draw.normal(size=(languages.FEATURES, 4)).astype(np.float32)
    model = SimpleNamespace(value=languages.Model(["a", "b", "c", "d"], table))
    texts = [None if k % 7 == 0 else f"word {k} " * 250 for k in range(4000)]
    rows = [pa.array(range(4000)), pa.array(texts), pa.array([t is not None for t in texts])]
    batch = pa.RecordBatch.from_arrays(rows, ["row", "text", "clear"])
    tracemalloc.start()
    parts = list(languages._score(model)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pa.Table.from_batches(parts)["row"].to_pylist() == list(range(4000))
    assert peak < 60e6
