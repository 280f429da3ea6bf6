"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

Uses the automaton of Song et al. 2021: a vocabulary trie in which each node stores a failure link, followed when the
next byte does not extend the match, and the number of pieces emitted by following it (the failure pops).
"""

from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from custory.llm.batches import (
    PUNCTUATION,
    broadcast,
    segment_sums,
    rebatch_by_size,
    split_words,
)
from custory.llm.columns import select_text_columns

_WORD_START, _WORD_REST, _NOWHERE = 0, 1, -1
_SHARD_BYTES = 8 << 20


class WordPieceAutomaton:
    """Longest-match-first tokenization over a vocabulary of word-initial and continuation pieces."""

    def __init__(self, initial: Iterable[str], continuation: Iterable[str]):
        self._children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_START, piece) for piece in initial}
        terminal_nodes |= {self._insert(_WORD_REST, piece) for piece in continuation}
        self._links, self._pops = [_NOWHERE] * len(self._children), [0] * len(
            self._children
        )
        self._link_failures(terminal_nodes)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a non-empty word, or 0 if greedy tokenization fails."""
        children = self._children
        links = self._links
        pops = self._pops
        node, num_pieces = _WORD_START, 0
        for byte in word:
            while byte not in children[node]:
                num_pieces = num_pieces + pops[node]
                node = links[node]
                if node == _NOWHERE:
                    return 0
            node = children[node][byte]
        while node > _WORD_REST:
            num_pieces = num_pieces + pops[node]
            node = links[node]
        return num_pieces if node == _WORD_REST else 0

    def _insert(self, node: int, piece: str) -> int:
        for byte in piece.encode():
            if byte not in self._children[node]:
                self._children[node][byte] = len(self._children)
                self._children.append({})
            node = self._children[node][byte]
        return node

    def _link_failures(self, terminal_nodes: set[int]) -> None:
        """Compute failure links and pop counts breadth-first.

        A terminal node pops its own piece. Any other node accumulates pops along its parent's failure links until it
        reaches a node with a transition for its byte.
        """
        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for byte, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._links[node], self._pops[node] = _WORD_REST, 1
                    continue
                fallback = self._links[parent]
                num_pops = self._pops[parent]
                while fallback != _NOWHERE and byte not in self._children[fallback]:
                    fallback, num_pops = (
                        self._links[fallback],
                        num_pops + self._pops[fallback],
                    )
                if fallback != _NOWHERE:
                    self._links[node], self._pops[node] = (
                        self._children[fallback][byte],
                        num_pops,
                    )


def read_vocabulary(path: str | Path) -> tuple[list[str], list[str]]:
    """Read the word-initial and continuation pieces from a SentencePiece ``.model`` or a plain-text vocabulary.

    A plain-text vocabulary prefixes continuation pieces with ``##``. SentencePiece marks word-initial pieces instead,
    but also allows any single character to start a word.
    """
    if Path(path).suffix != ".model":
        pieces = Path(path).read_text(encoding="utf-8").split("\n")
        initial = [piece for piece in pieces if piece and not piece.startswith("##")]
        return initial, [piece[2:] for piece in pieces if piece.startswith("##")]
    model = SentencePieceProcessor(model_file=str(path))
    special_checks = model.is_control, model.is_unknown, model.is_byte
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    initial = [
        piece.removeprefix("▁")
        for piece in pieces
        if piece.startswith("▁") or len(piece) == 1
    ]
    return [piece for piece in initial if piece], [
        piece for piece in pieces if not piece.startswith("▁")
    ]


def count_tokens(
    docs: DataFrame, automaton: WordPieceAutomaton, lower: bool = False
) -> DataFrame:
    """Return doc_id, `n_words`, `n_tokens` and `n_unknown` (untokenizable words, counted as one token each) per row.

    Words are split on ASCII whitespace and have no length limit. Each ASCII punctuation mark is its own word.
    `lower` lowercases A-Z for an uncased vocabulary. Null or blank text has zero counts, duplicate rows are kept, and
    empty input gives an empty result. The automaton runs once per distinct word in each shard.
    """
    broadcast_automaton = broadcast(docs.sparkSession, automaton)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_size(batches, "text", _SHARD_BYTES):
            words = split_words(shard["text"], lower=lower, apart=PUNCTUATION)
            encoded = words.values.dictionary_encode()
            distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
            piece_counts = np.fromiter(
                map(broadcast_automaton.value.count, distinct_words), np.int32
            )[encoded.indices.to_numpy()]
            known_counts, unknown_counts = (
                segment_sums(values, words.counts).astype(np.int64)
                for values in (piece_counts, piece_counts == 0)
            )
            columns = [
                shard["doc_id"],
                words.counts,
                known_counts + unknown_counts,
                unknown_counts,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_words", "n_tokens", "n_unknown"]
            )

    return select_text_columns(docs).mapInArrow(
        count_partition, "doc_id long, n_words long, n_tokens long, n_unknown long"
    )
