"""Parse free-form chat transcripts into role-labeled turns and render them with a canonical template.

A hidden Markov model has two states per role: one for the first line of a turn and one for continuation lines.
Viterbi decoding combines each line's marker and layout features with speaker transition probabilities. This lets it
handle personal names and unmarked paragraphs, and ignore quoted markers.
"""

import re
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custory.llm.batches import rebatch_by_size, start_offsets
from custory.llm.transcript_lines import (
    BY_NAME,
    FIRST_NAME,
    NOBODY,
    ROLES,
    SECOND_NAME,
    FEATURE_CARDINALITIES,
    SPEAKERS,
    STYLES,
    UNMARKED,
    LineFeatures,
    Line,
    cue,
    observe,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# State r starts a turn with role r, and state len(ROLES) + r continues it.
_NUM_STATES = 2 * len(ROLES)
# Count matrix layout, one row per state: the initial count, transition counts, then emission counts per feature.
_FEATURE_OFFSETS = 1 + _NUM_STATES + start_offsets(np.array(FEATURE_CARDINALITIES))
_TURNS_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_LINE_END = re.compile(r"\r?\n")


class RoleModel(NamedTuple):
    """Initial, transition and emission log probabilities. Emissions are indexed by (count matrix column, state)."""

    first: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "RoleModel":
        _, *blocks = np.split(counts, [1, *_FEATURE_OFFSETS], axis=1)
        probs = [
            counts[:, :1] / counts[:, 0].sum(),
            *(block / block.sum(axis=1, keepdims=True) for block in blocks),
        ]
        with np.errstate(divide="ignore"):
            log_probs = np.log(np.hstack(probs))
        return cls(log_probs[:, 0], log_probs[:, 1 : 1 + _NUM_STATES], log_probs.T)

    def line_scores(self, lines: list[Line]) -> np.ndarray:
        """Return the emission log probability of each line in each state."""
        return self.emissions[
            _FEATURE_OFFSETS + np.array([line.features for line in lines])
        ].sum(axis=1)

    def likeliest_states(self, lines: list[Line]) -> list[int]:
        """Return the Viterbi path, breaking ties by the lowest state index."""
        scores = self.line_scores(lines)
        best_scores = self.first + scores[0]
        backpointers = np.zeros(scores.shape, np.int8)
        for step in range(1, len(lines)):
            candidates = best_scores[:, None] + self.transitions
            backpointers[step], best_scores = (
                candidates.argmax(axis=0),
                candidates.max(axis=0) + scores[step],
            )
        path = [int(best_scores.argmax())]
        for step in range(len(lines) - 1, 0, -1):
            path.append(int(backpointers[step, path[-1]]))
        return path[::-1]


def build_default_model() -> RoleModel:
    """Build a model from priors alone: markers are usually reliable, and the user and assistant alternate."""
    return RoleModel.from_counts(_prior_counts())


def fit_role_model(annotated: DataFrame) -> RoleModel:
    """Fit a model by adding counts from labeled examples to the default model's prior counts.

    `annotated` has `transcript` and `turn_starts`, an array of (zero-based line_no, role). Nulls, lines outside any
    turn and turns whose role is not in ROLES are ignored.
    """
    counts = _prior_counts()
    shape = counts.shape

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(shape, np.int64)
        for shard in rebatch_by_size(batches, "transcript"):
            for text, starts in zip(
                shard["transcript"].to_pylist(),
                shard["turn_starts"].to_pylist(),
                strict=True,
            ):
                _count_example(
                    partition_counts,
                    text,
                    {start["line_no"]: start["role"] for start in starts if start},
                )
        cells = np.flatnonzero(partition_counts)
        yield pa.record_batch({"cell": cells, "count": partition_counts.flat[cells]})

    examples = annotated.select("transcript", "turn_starts").dropna()
    partial_counts = examples.mapInArrow(count_partition, "cell long, count long")
    for cell, count in partial_counts.groupBy("cell").sum("count").collect():
        counts.flat[cell] += count
    return RoleModel.from_counts(counts)


def format_chats(transcripts: DataFrame, model: RoleModel | None = None) -> DataFrame:
    """Parse the `transcript` column into `turns`, an array of (role, text), and render them as `chat`.

    Markers and surrounding whitespace are stripped from each turn, and line endings are normalized to LF. A null or
    blank transcript yields no turns and an empty chat. Each row is parsed independently and in full, so duplicates
    are preserved and empty input gives empty output. Existing `turns` and `chat` columns are overwritten; other
    columns are unchanged.
    """
    model = model or build_default_model()

    @F.arrow_udf("array<struct<role:string,text:string>>")
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array(
            [parse_turns(text or "", model) for text in texts.to_pylist()], _TURNS_TYPE
        )

    parsed = transcripts.withColumn("turns", parse(F.col("transcript").cast("string")))
    return parsed.withColumn("chat", render_chatml(F.col("turns")))


def render_chatml(turns: Column) -> Column:
    """Render turns as ChatML. Control tokens in the text are escaped with a space to prevent token injection."""

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(turn["text"], r"<(?=\|\w+\|>)", "< ")
        return F.concat(
            F.lit(TURN_START), turn["role"], F.lit("\n"), text, F.lit(f"{TURN_END}\n")
        )

    return F.concat_ws("", F.transform(turns, render_turn))


def parse_turns(transcript: str, model: RoleModel) -> list[tuple[str, str]]:
    """Parse a transcript into (role, text) turns."""
    raw_lines = _LINE_END.split(transcript)
    if not (lines := observe(raw_lines)):
        return []
    line_states = zip(lines, model.likeliest_states(lines), strict=True)
    turn_starts = [
        (line, ROLES[state]) for line, state in line_states if state < len(ROLES)
    ]
    turn_ends = [*(line.number for line, _ in turn_starts[1:]), len(raw_lines)]
    return [
        (role, "\n".join(raw_lines[line.number : end])[line.marker_end :].strip())
        for (line, role), end in zip(turn_starts, turn_ends, strict=True)
    ]


def _count_example(
    counts: np.ndarray, transcript: str, turn_starts: dict[int, str | None]
) -> None:
    role = prev_state = None
    for position, line in enumerate(observe(_LINE_END.split(transcript))):
        role = turn_starts.get(line.number, role)
        if role not in ROLES:
            prev_state = None
            continue
        state = ROLES.index(role) + (0 if line.number in turn_starts else len(ROLES))
        counts[state, _FEATURE_OFFSETS + line.features] += 1
        if prev_state is not None:
            counts[prev_state, 1 + state] += 1
        elif not position:
            counts[state, 0] += 1
        prev_state = state


def _prior_counts() -> np.ndarray:
    """Return pseudo-counts equivalent to a few hundred lines. Transitions that change role mid-turn stay zero."""
    system, user, assistant = range(len(ROLES))
    start_states = slice(len(ROLES))
    continuation_states = slice(len(ROLES), None)
    counts = np.zeros((_NUM_STATES, 1 + _NUM_STATES + sum(FEATURE_CARDINALITIES)))
    initial, transitions, *feature_counts = np.split(
        counts, [1, *_FEATURE_OFFSETS], axis=1
    )
    emissions = LineFeatures(*feature_counts)

    initial[start_states, 0] = 5, 14, 1
    for role, next_role in ((system, user), (user, assistant), (assistant, user)):
        for state in (role, len(ROLES) + role):
            transitions[state, start_states] = 0.2
            transitions[state, [next_role, len(ROLES) + role]] = 10

    emissions.length[:] = emissions.ending[:] = 2
    emissions.odd_layout[start_states] = emissions.in_code[start_states] = 50, 0.0005
    emissions.odd_layout[continuation_states] = emissions.in_code[
        continuation_states
    ] = (45, 5)
    emissions.cue[:] = 0.01
    for style, speaker, after_blank in product(STYLES, SPEAKERS, (False, True)):
        cue_counts = emissions.cue[:, cue(style, speaker, after_blank)]
        if speaker == NOBODY and style == UNMARKED and after_blank:
            cue_counts[start_states], cue_counts[continuation_states] = 10, 2
        elif speaker == NOBODY:
            cue_counts[continuation_states], cue_counts[system] = 10, 0.5
        else:
            cue_counts[continuation_states] = 0.1
            name_states = (
                {FIRST_NAME: user, SECOND_NAME: assistant}.get(speaker, start_states)
                if style == BY_NAME
                else []
            )
            cue_counts[speaker if speaker < len(ROLES) else name_states] = 10
    return counts
