"""Extract speaker markers and formatting features from transcript lines for the speaker-role model."""

import re
from collections import Counter
from typing import NamedTuple

ROLES = ("system", "user", "assistant")

# Speaker labels that explicitly identify a role.
ROLE_WORDS = {
    "system": ("system", "sys", "developer", "context"),
    "user": (
        "user",
        "human",
        "customer",
        "client",
        "prompter",
        "question",
        "q",
        "instruction",
        "me",
        "you",
    ),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "chatbot",
        "gpt",
        "model",
        "agent",
        "support",
        "answer",
        "a",
        "response",
    ),
}

# Turn-marking styles, and speaker codes for a line's marker: an index into ROLES or one of the extra codes below.
BY_ROLE, BY_NAME, UNMARKED = STYLES = range(3)
FIRST_NAME, SECOND_NAME, OTHER_NAME, NOBODY = range(len(ROLES), len(ROLES) + 4)
SPEAKERS = range(NOBODY + 1)

_ROLE_INDEX_BY_WORD = {
    word: ROLES.index(role) for role, words in ROLE_WORDS.items() for word in words
}
_SPEAKER_NAME_PATTERN = r"([^\W\d_][\w-]{0,19}(?: [\w-]{1,20})?)"
_MARKER_FORMATS = (
    rf"{_SPEAKER_NAME_PATTERN}:(?=\s|$)",
    rf"\#{{1,4}} ?{_SPEAKER_NAME_PATTERN}(?::|\s*$)",
    rf"\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)",
    rf"\[{_SPEAKER_NAME_PATTERN}\]:?(?=\s|$)",
    rf"<\|?{_SPEAKER_NAME_PATTERN}\|?>:?",
)
_MARKER_PATTERN = re.compile(
    rf"(?:\[?\d{{1,2}}:\d\d(?::\d\d)?\]? )?(?:{'|'.join(_MARKER_FORMATS)})[ \t]?"
)
_END_PUNCTUATION = "?.:"
_MAX_LENGTH_BUCKET = 12


class LineFeatures(NamedTuple):
    """A line's integer-encoded categorical features. `FEATURE_CARDINALITIES` holds the cardinality of each."""

    cue: int
    odd_layout: int
    in_code: int
    length: int
    ending: int


FEATURE_CARDINALITIES = LineFeatures(
    len(STYLES) * len(SPEAKERS) * 2,
    2,
    2,
    _MAX_LENGTH_BUCKET + 1,
    len(_END_PUNCTUATION) + 1,
)


class Line(NamedTuple):
    number: int
    marker_end: int
    features: LineFeatures


def cue(style: int, speaker: int, after_blank: bool) -> int:
    """Encode the inputs as one joint feature, since what a missing marker or blank line means depends on the style."""
    return (style * len(SPEAKERS) + speaker) * 2 + after_blank


def observe(lines: list[str]) -> list[Line]:
    """Extract features for each non-blank line."""
    markers = {
        line_no: _MARKER_PATTERN.match(line)
        for line_no, line in enumerate(lines)
        if line.strip()
    }
    names = {
        line_no: marker[marker.lastindex].lower()
        for line_no, marker in markers.items()
        if marker
    }
    layout_counts = Counter(markers[line_no].lastindex for line_no in names)
    first_line_marker = next(iter(markers.values()), None)
    primary_layout = (
        first_line_marker.lastindex
        if first_line_marker
        else max(layout_counts, key=layout_counts.get, default=None)
    )
    name_counts = Counter(
        name
        for line_no, name in names.items()
        if markers[line_no].lastindex == primary_layout
    )

    person_names = [name for name in name_counts if name not in _ROLE_INDEX_BY_WORD]
    speaker_by_name = (
        dict(zip(person_names, (FIRST_NAME, SECOND_NAME), strict=False))
        | _ROLE_INDEX_BY_WORD
    )
    if first_line_marker:
        style = (
            BY_ROLE if next(iter(names.values())) in _ROLE_INDEX_BY_WORD else BY_NAME
        )
    elif sum(name_counts[name] for name in _ROLE_INDEX_BY_WORD) > 1:
        style = BY_ROLE
    else:
        style = (
            BY_NAME if any(name_counts[name] > 1 for name in person_names) else UNMARKED
        )

    observations, in_code = [], False
    remaining_fences = (
        sum("```" in line and line.count("```") % 2 for line in lines) // 2 * 2
    )
    for line_no, marker in markers.items():
        line = lines[line_no]
        speaker = speaker_by_name.get(names[line_no], OTHER_NAME) if marker else NOBODY
        features = LineFeatures(
            cue=cue(style, speaker, after_blank=line_no - 1 not in markers),
            odd_layout=int(bool(marker) and marker.lastindex != primary_layout),
            in_code=int(in_code),
            length=min(len(line).bit_length(), _MAX_LENGTH_BUCKET),
            ending=_END_PUNCTUATION.find(line.rstrip()[-1]) + 1,
        )
        observations.append(Line(line_no, marker.end() if marker else 0, features))
        if remaining_fences and line.count("```") % 2:
            in_code = not in_code
            remaining_fences = remaining_fences - 1
    return observations
