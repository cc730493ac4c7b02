import pyarrow as pa
import pytest
from flowcast.llm import batches, queries
from flowcast.workspace import materialize
from tests.llm.made_up import documents, prose


def test_coalesces_small_batches_up_to_size_limit():
    texts = ["ab", "cd", "", "ef", "too long", "g"]
    coalesced = batches.coalesce_batches(
        (pa.record_batch({"text": [text]}) for text in texts), "text", 5
    )
    assert [batch["text"].to_pylist() for batch in coalesced] == [
        texts[:3],
        ["ef"],
        [texts[4]],
        ["g"],
    ]
