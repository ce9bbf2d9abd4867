"""How texts are taken apart for the word classifiers."""

from __future__ import annotations

import pytest

from noisegrid.llm import word_model as W


@pytest.mark.parametrize("text", ["Ein Wort, zwei Wörter...", "snake_case and __more__ of it", "a_b", "", None])
def test_finder_gives_places_of_a_texts_features_in_order(text):
    words = W.WORD.findall((text or "").lower())
    own = W.text_features(set(words)).tolist()
    features = sorted({*own[::2], 1, 2**32 - 1})
    assert W.feature_finder(features)(text) == ([features.index(f) for f in own[::2]], len(words))
