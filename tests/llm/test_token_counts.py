from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm import queries
from marketloom.llm.tables import resolve_tokenizer_path
from marketloom.llm.token_counts import LongestMatchTrie, count_tokens, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_document_texts,
    split_words,
)


def count_greedy_pieces(word: bytes, vocabulary: set[bytes]) -> int:
    remaining, count = b" " + word, 0
    while remaining:
        match_length = next(
            (
                size
                for size in range(min(len(remaining), 64), 0, -1)
                if remaining[:size] in vocabulary
            ),
            0,
        )
        if not match_length:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


def reference_token_counts(
    text: str | None, vocabulary: set[bytes]
) -> tuple[int, int, int]:
    counts = [
        count_greedy_pieces(word.encode(), vocabulary) for word in split_words(text)
    ]
    return len(counts), sum(max(count, 1) for count in counts), counts.count(0)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sets(
        st.tuples(st.sampled_from(["", " "]), st.text("ab", min_size=1, max_size=5))
    ),
    st.text("ab", min_size=1),
)
def test_trie_matches_greedy_reference_for_any_vocabulary(vocabulary_entries, word):
    vocabulary = {"".join(entry).encode() for entry in vocabulary_entries}
    assert LongestMatchTrie(vocabulary).pieces_in(word.encode()) == count_greedy_pieces(
        word.encode(), vocabulary
    )


def test_query_matches_greedy_reference(spark, tables):
    vocabulary = set(read_vocabulary(resolve_tokenizer_path("piece_bpe_32k.model")))
    actual = sorted(
        tuple(row[1:]) for row in queries.token_counts(spark, tables).collect()
    )
    assert actual == sorted(
        reference_token_counts(text, vocabulary) for text in read_document_texts(tables)
    )
    assert not any(n_unknown for _, _, n_unknown in actual)


def test_wordpiece_vocabulary_with_edge_case_rows(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##a\n##b\n##c\n##cdy\n##dz\none\n")
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, "abcdz abcz", "abcdz abcz", "a" * 100_000]
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "'old' AS n_tokens", "'mine' AS counts"
    )
    actual = count_tokens(docs, vocabulary).collect()
    assert len(actual) == len(rows)
    assert all(
        row[2:] == ("mine", *reference_token_counts(row.text, set(vocabulary)))
        for row in actual
    )
    assert reference_token_counts("abcdz abcz", set(vocabulary)) == (2, 5, 1)
    assert count_tokens(docs.limit(0), vocabulary).collect() == []
