"""Vectors whose inner products pass 64 bits."""

import numpy as np
import pytest

from heatline.llm.vector_search import best_documents


def test_scores_that_could_overflow_raise_an_error():
    ids = np.arange(3)
    small = np.array([[2**29, 1], [2**30, 0], [-2**30, 5]])
    row, document, score = best_documents(ids[:1], small[:1], ids, small, 2)
    assert list(zip(document.tolist(), score.tolist())) == [(1, 2**59), (2, 5 - 2**59)]
    with pytest.raises(OverflowError):
        best_documents(ids[:1], small[:1] * 8, ids, small * 8, 2)
