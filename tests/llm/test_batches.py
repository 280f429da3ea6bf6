import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from custory.llm.batches import rebatch_by_size, split_words

TEXTS = st.lists(st.none() | st.text("aBé中 ,.\n\x0b\x00", max_size=12), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_regex_on_sliced_array(texts):
    sliced = pa.array(["cut off", *texts], pa.string())[1:]
    for options, pattern in (
        ({}, rb"\S+"),
        ({"separators": b","}, rb"[^\s,]+"),
        ({"apart": b",."}, rb"[,.]|[^\s,.]+"),
    ):
        words = split_words(sliced, **options)
        expected = [
            re.findall(pattern, (text or "").encode().lower()) for text in texts
        ]
        assert words.counts.tolist() == list(map(len, expected))
        assert words.values.to_pylist() == sum(expected, [])


def test_rebatch_preserves_row_order_and_flushes_at_size_limit():
    texts = ["x" * 1_000] * 7 + [None, "y" * 9_000, ""]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=2)
    rebatched = list(rebatch_by_size(batches, "text", limit=3_000))
    assert [len(batch) for batch in rebatched] == [3, 3, 3, 1]
    assert pa.Table.from_batches(rebatched)["text"].to_pylist() == texts
