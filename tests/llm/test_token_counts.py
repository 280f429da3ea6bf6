import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from custory.llm.queries import SENTENCEPIECE_MODEL
from custory.llm.token_counts import WordPieceAutomaton, count_tokens, read_vocabulary
from custory.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)

WORD_PIECES = st.sets(st.text("abé", min_size=1, max_size=4), max_size=14)
ESCAPED_PUNCTUATION = re.escape(string.punctuation)


def count_tokens_greedily(word, initial_pieces, continuation_pieces):
    token_count = start = 0
    while start < len(word):
        vocabulary = continuation_pieces if start else initial_pieces
        match_ends = [
            end
            for end in range(start + 1, min(start + 20, len(word)) + 1)
            if word[start:end] in vocabulary
        ]
        if not match_ends:
            return 0
        token_count, start = token_count + 1, match_ends[-1]
    return token_count


@settings(deadline=None, database=None, max_examples=400)
@given(
    WORD_PIECES,
    WORD_PIECES,
    st.lists(st.text("abé", min_size=1, max_size=10), max_size=20),
)
def test_automaton_counts_match_greedy_longest_match_first(
    initial_pieces, continuation_pieces, words
):
    initial_pieces, continuation_pieces = initial_pieces | {
        "a"
    }, continuation_pieces | {"a", "b"}
    automaton = WordPieceAutomaton(initial_pieces, continuation_pieces)
    assert [automaton.count(word.encode()) for word in words] == [
        count_tokens_greedily(w, initial_pieces, continuation_pieces) for w in words
    ]


def test_counts_from_vocabulary_file_match_tokenizers_library(tmp_path):
    initial_pieces, continuation_pieces = read_vocabulary(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    pieces = [
        piece
        for piece in [
            "[UNK]",
            *initial_pieces,
            *(f"##{piece}" for piece in continuation_pieces),
        ]
        if piece.isprintable()
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(pieces), encoding="utf-8")
    automaton = WordPieceAutomaton(*read_vocabulary(tmp_path / "vocab.txt"))
    reference_model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)}, unk_token="[UNK]"
    )
    assert all(
        automaton.count(word.encode()) == len(reference_model.tokenize(word))
        for word in generate_text(1, 3_000).split()
    )


def test_counts_full_documents_with_unknown_words_as_one_token(spark):
    initial_pieces, continuation_pieces = map(
        set, read_vocabulary(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    )
    rows = [*EDGE_CASE_DOCS, (1, "Don't re-read it... a\U000e0041b")]

    def compute_expected_counts(text):
        words = re.findall(
            rf"[{ESCAPED_PUNCTUATION}]|[^\s{ESCAPED_PUNCTUATION}]+",
            text or "",
            re.ASCII,
        )
        token_counts = [
            count_tokens_greedily(word, initial_pieces, continuation_pieces)
            for word in words
        ]
        return (
            len(words),
            sum(token_counts) + token_counts.count(0),
            token_counts.count(0),
        )

    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)),
        WordPieceAutomaton(initial_pieces, continuation_pieces),
    )
    assert sort_rows(counts_df.collect()) == sort_rows(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in rows
    )
    assert compute_expected_counts(rows[-1][1])[2] == 1
