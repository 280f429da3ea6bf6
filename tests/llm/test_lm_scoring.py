import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from custory.llm import queries, statements
from custory.llm.gru import END, Network, NetworkShape
from custory.llm.lm_scoring import (
    HEAD_WORD_BYTES,
    _assign_shard_keys,
    build_vocabulary,
    encode,
    score_corpus,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_matches_sql,
    documents,
    sort_rows,
    with_conflicting_columns,
)

TINY_SHAPE = NetworkShape(hidden=4, classes=3, class_size=4)


def make_random_network():
    return Network(
        TINY_SHAPE,
        np.random.default_rng(0).normal(0, 0.7, len(Network(TINY_SHAPE).weights)),
    )


def reference_log_likelihood(network, document):
    """Compute a document's log-likelihood token by token using the standard GRU equations."""

    def log_softmax(layer):
        logits = layer @ np.append(state, 1)
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(TINY_SHAPE.hidden), 0
    for input_id, target_id in zip([END, *document], document, strict=False):
        input_proj = (
            network.from_input @ network.embedding[input_id] + network.gate_bias[:, 0]
        ).reshape(3, -1)
        hidden_proj = (network.from_state @ state).reshape(3, -1)
        reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(target_id, TINY_SHAPE.class_size)
        total += (
            log_softmax(network.to_class)[class_id]
            + log_softmax(network.to_member[class_id])[member_id]
        )
    return total


def test_gradient_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(1)
    batch = (
        rng.integers(0, TINY_SHAPE.symbols, (6, 3)),
        rng.integers(-1, TINY_SHAPE.symbols, (6, 3)),
        rng.normal(size=(4, 3)),
    )
    deltas = 1e-6 * np.eye(len(network.weights))
    perturbed_pairs = (
        [Network(TINY_SHAPE, network.weights + sign * delta) for sign in (-1, 1)]
        for delta in deltas
    )
    losses = [
        [perturbed.loss_gradient(*batch)[0] for perturbed in pair]
        for pair in perturbed_pairs
    ]
    assert network.loss_gradient(*batch)[1] == pytest.approx(
        np.diff(losses)[:, 0] / 2e-6, abs=1e-6
    )


@pytest.mark.parametrize("window", [1, 7, 1_000])
def test_hidden_state_persists_across_windows_and_resets_between_documents(window):
    rng = random.Random(0)
    sequences = [
        [*rng.choices(range(1, TINY_SHAPE.symbols), k=length), END]
        for length in (0, 50, 3, 0, 41, 17, 29, 8)
    ]
    actual = make_random_network().log_likelihoods(
        np.concatenate(sequences), np.array(list(map(len, sequences))), window
    )
    assert actual == pytest.approx(
        [
            reference_log_likelihood(make_random_network(), sequence)
            for sequence in sequences
        ]
    )


def test_tail_word_counts_are_exact_and_model_learns_word_order(spark):
    rng = random.Random(0)
    cycle = "ka lo mi nu pa re si".split()
    rows = [(i, " ".join((cycle * 9)[i % 7 :]) + f" rare{i % 40}") for i in range(300)]
    rows += [(1_000, " ".join(rng.sample(cycle * 9, 63)) + " rare0"), *EDGE_CASE_DOCS]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = score_corpus(
        docs, F.col("doc_id") % 4 == 0, NetworkShape(8, 4, 6), head_words=20
    ).collect()

    tokenized = [
        (
            doc_id,
            doc_id is None or doc_id % 4 == 0,
            [*(text or "").encode().lower().split(), END],
        )
        for doc_id, text in rows
    ]
    train_counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    smoothed_total = train_counts.total() + 0.1 * (len(train_counts) + 1)
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in train_counts for token in tokens),
            train_counts.total(),
        )
        + (
            round(
                sum(
                    math.log10((train_counts[token] + 0.1) / smoothed_total)
                    for token in tokens
                ),
                4,
            ),
        )
        for doc_id, held_out, tokens in tokenized
    ]
    assert sort_rows(
        (*row[:5], round(row.base_score, 4)) for row in actual
    ) == sort_rows(expected)
    assert all(-math.inf < row.score < 0 for row in actual)
    by_id = {row.doc_id: row for row in actual}
    assert by_id[0].score > by_id[0].base_score / 4
    assert (
        by_id[1_000].score
        < by_id[1_000].base_score
        == pytest.approx(by_id[0].base_score)
    )


def test_broadcast_vocabulary_excludes_long_words_regardless_of_frequency(spark):
    at_limit = "x" * HEAD_WORD_BYTES
    too_long = "x" * (HEAD_WORD_BYTES - 1) + "é"
    vocabulary = build_vocabulary(
        documents(spark, [(1, f"{at_limit} {too_long} {too_long}")]), TINY_SHAPE
    )
    assert vocabulary.head.words.to_pylist() == [at_limit.encode()]
    assert vocabulary.tail.collect() == [(too_long.encode(), 2)]
    assert vocabulary.tokens == 4


def test_duplicate_rows_get_distinct_shard_keys(spark, tiny_limits):
    docs = documents(
        spark, [(0, "the same")] * 100 + [(i, f"text {i}") for i in range(1, 201)]
    )
    keyed_rows = _assign_shard_keys(
        encode(docs, build_vocabulary(docs, TINY_SHAPE))
    ).collect()
    assert len(keyed_rows) == len({row.lot for row in keyed_rows}) == 300


def test_scores_documents_with_empty_training_set(spark):
    row = score_corpus(
        documents(spark, [(1, "two words")]), F.lit(True), TINY_SHAPE
    ).first()
    assert row[:6] == (1, True, 3, 0, 0, pytest.approx(0)) and row.score < 0


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_text(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    scores = queries.language_model_scores(spark, data_dir)
    assert_matches_sql(scores, statements.UNIGRAM_SCORES_SQL, data_dir)
    gain = F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    assert scores.where("held_out").agg(gain).first()[0] > 0.1
