import numpy as np

from fraywatch.llm import scoring


def test_lists_are_summed_and_freed():
    grams, counts = [np.array([3, 9], np.uint64), np.array([3, 5], np.uint64)], [np.array([1, 2]), np.array([4, 0])]
    keys, n = scoring._summed(grams, counts)
    assert keys.tolist() == [3, 5, 9] and n.tolist() == [5, 0, 2] and not grams and not counts
    assert not len(scoring._summed([np.zeros(0, np.uint64)], [np.zeros(0, np.int64)])[0])
