"""What batches and shards of the language model send each other."""

import numpy as np
import pandas as pd

from hourglass.llm.language_model import _add_up, _requests, distinct, squeeze, unsqueeze


def test_squeezed_numbers_come_back():
    r = np.random.default_rng(1)
    for kind in (np.uint64, np.int64, np.int32):
        for count in (0, 1, 1000):
            numbers = r.integers(0, 1 << 30, count).astype(kind)
            assert (unsqueeze(squeeze(numbers), kind) == numbers).all()


def test_requests_take_few_bytes_and_replies_mark_ngrams_of_one_batch():
    r = np.random.default_rng(2)
    keys = np.unique(r.integers(0, 1 << 63, 30_000).astype(np.uint64))
    sent = [_requests(number, part, np.ones(len(part), dtype=np.int64), 1).to_pandas() for number, part in enumerate((keys[:20_000], keys[10_000:]))]
    assert sum(len(x) for part in sent for column in ("keys", "counts") for x in part[column]) < 8 * (len(keys) + 10_000)
    replies = _add_up(pd.concat(sent, ignore_index=True)).reply
    first, second = (unsqueeze(x, np.int64) for x in replies)
    assert set(first[:10_000]) == {4 + 2 + 1} and set(first[10_000:]) == {8 + 1}
    assert set(second[:10_000]) == {8} and set(second[10_000:]) == {4 + 2 + 1}


def test_distinct_keys_that_differ_in_low_bits_alone():
    r = np.random.default_rng(3)
    for keys in (r.integers(0, 50, 400), r.integers(0, 1 << 62, 400), np.zeros(0, dtype=np.int64)):
        expected, places = np.unique(keys.astype(np.uint64), return_inverse=True)
        found = distinct(keys.astype(np.uint64))
        assert (found[0] == expected).all() and (found[1] == places).all()
