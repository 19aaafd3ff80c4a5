import numpy as np
import pyarrow as pa

from marketloom.llm import batches
from marketloom.llm.words import WordCache
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


def test_small_cache_stays_bounded_without_changing_results():
    cache_misses = []

    def recording_identity(words):
        cache_misses.extend(words.to_pylist())
        return words

    cache = WordCache(recording_identity, max_bytes=8_000)
    for seed in range(5):
        texts = [
            *EDGE_CASE_TEXTS,
            generate_text(seed, 500),
            "and the the the the the the the the the the",
        ]
        assert batches.from_bytes(*cache.apply(pa.array(texts))).to_pylist() == [
            (text or "").encode() for text in texts
        ]
        assert len(cache) < 8_000 / 64
    assert cache_misses.count(b" the") == 1


def test_words_are_not_split_after_multibyte_whitespace():
    seen_words = []
    WordCache(lambda words: seen_words.extend(words.to_pylist()) or words).apply(
        pa.array(["é a  b  c\n"])
    )
    assert [word.decode() for word in seen_words] == ["é", " a  b", "  c", "\n"]


def test_slices_are_size_bounded_and_cover_all_values(monkeypatch):
    monkeypatch.setattr(batches, "_SLICE_BYTES", 1_000)
    values = pa.array(["x" * size for size in [10, 5_000, *range(200)]])
    chunks = list(batches.iter_slices(values))
    assert pa.concat_arrays(chunks).equals(values)
    assert all(len(chunk) == 1 or chunk.nbytes <= 1_500 for chunk in chunks)


def test_empty_segments_sum_to_zero():
    assert batches.segmented_sum(
        np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])
    ).tolist() == [0, 3, 0, 3, 0]
    assert batches.segmented_sum(np.array([]), np.array([0, 0])).tolist() == [0]
