"""Parse plain-text chat transcripts into turns with roles, and render them in a canonical format.

Speaker markers alone are unreliable: they vary between sites, may be missing, or may be quoted inside a turn. A hidden
Markov model is therefore trained on labelled lines. Each role has two states, opening a turn and continuing it, and
the observations are features of a line's marker and shape. Viterbi decoding finds the most likely state sequence for
a transcript. Each transcript is one row, so parsing needs no shuffle.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.batches import map_text_slices
from ordersieve.llm.cells import Arrays, tree_aggregate

ROLES = ("user", "assistant", "system", "tool")
TURNS_TYPE = "array<struct<role: string, text: string>>"

# The canonical format: each turn is TURN_START, its role, a line break, its text, TURN_END and a line break.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_MARKER = re.compile(
    r"""(?:\[[\d:]{4,8}\]\ )?                                       # a time of day
    (?P<before>\#{1,3}\ |\*\*|\[|<)?
    (?P<speaker>[^\W\d][\w-]{0,19}(?:\ [\w-]{1,20})?)
    (?P<after>:\*\*|\*\*:|\]:?|>|:)(?:\ |\Z)""",
    re.VERBOSE,
)
_LINE_BREAK = re.compile(r"\r?\n")

_NUM_STATES = 2 * len(ROLES)
"""State 2r opens a turn of role r, and state 2r + 1 continues it."""

_FEATURES, _VALUES = 8, 4096
"""Number of features per line, and number of hash buckets per feature."""

_ABSENT = 0
"""Sentinel for a feature that doesn't apply to a line. Ignored in scoring, so a missing marker counts only once."""

_PSEUDO_COUNT = 0.5
_ARROW_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


@dataclass(frozen=True)
class RoleModel:
    """Hidden Markov model of speaker roles, with parameters stored as log probabilities."""

    transitions: np.ndarray
    """Indexed by source and target state. The last row is the initial state distribution."""
    emissions: np.ndarray
    """Indexed by feature, hashed value and state."""

    def likeliest_states(self, features: np.ndarray) -> list[int]:
        """Return the Viterbi path for one transcript's lines. Ties go to the lower state index."""
        emission_scores = self.emissions[np.arange(_FEATURES), features].sum(axis=1)
        scores = self.transitions[-1] + emission_scores[0]
        backpointers = np.zeros((len(features), _NUM_STATES), np.int8)
        for i in range(1, len(features)):
            path_scores = scores[:, None] + self.transitions[:-1]
            backpointers[i], scores = (
                path_scores.argmax(axis=0),
                path_scores.max(axis=0) + emission_scores[i],
            )
        states = [int(scores.argmax())]
        for prev_states in backpointers[:0:-1].tolist():
            states.append(prev_states[states[-1]])
        return states[::-1]

    def turns(self, transcript: str) -> list[dict[str, str]]:
        if not transcript.strip():
            return []
        lines = _LINE_BREAK.split(transcript.strip("\r\n"))
        turns = []
        for line, state in zip(lines, self.likeliest_states(line_features(lines))):
            if state % 2:
                turns[-1][1].append(line)
            else:
                marker = _MARKER.match(line)
                turns.append(
                    (ROLES[state // 2], [line[marker.end() :] if marker else line])
                )
        return [
            {"role": role, "text": "\n".join(turn_lines).strip("\n")}
            for role, turn_lines in turns
        ]


def line_features(lines: Sequence[str]) -> np.ndarray:
    """Return a matrix of hashed features with one row per line.

    Features are relative to the transcript's conventions: whether a marker's style matches the first marker, the
    speaker's order of first appearance, whether either of the previous two markers names the same speaker, and whether
    blank lines precede markers. These generalize to unseen speakers and detect turns with a missing marker. Each
    speaker is also paired with the other main speaker, since "A" answers in a Q/A transcript but asks in an A/B one.
    """
    markers = [_MARKER.match(line) for line in lines]
    speaker_counts = Counter(marker["speaker"].lower() for marker in markers if marker)
    speaker_order = dict(zip(speaker_counts, range(len(ROLES))))
    main_speakers = speaker_counts.most_common(2)
    follows_blank = [
        not prev_line.strip() for prev_line, marker in zip(lines, markers[1:]) if marker
    ]
    is_blank_separated = (
        2 * sum(follows_blank) >= len(follows_blank) if follows_blank else None
    )

    rows, recent_speakers, first_style, ending = [], [], None, "start"
    for line, marker in zip(lines, markers):
        style, speaker_features = "none", [None] * 4
        if marker:
            speaker, style = (
                marker["speaker"].lower(),
                f"{marker['before']}{marker['after']}",
            )
            first_style = first_style or style
            speaker_pair = speaker, next(
                (other for other, _ in main_speakers if other != speaker), None
            )
            recurrence = style == first_style, [
                speaker == prev_speaker for prev_speaker in recent_speakers
            ]
            speaker_features = (
                speaker,
                speaker_pair,
                recurrence,
                speaker_order.get(speaker, "late"),
            )
            recent_speakers = [speaker, *recent_speakers[:1]]
        content = line[marker.end() :] if marker else line
        last_char = content.rstrip()[-1:]
        prev_context = (ending, is_blank_separated)
        ending = (
            "a"
            if last_char.isalnum()
            else last_char or ("marker" if marker else "blank")
        )
        values = (
            style,
            *speaker_features,
            len(content).bit_length(),
            prev_context,
            ending if content else None,
        )
        rows.append([_ABSENT if value is None else _hashed(value) for value in values])
    return np.array(rows, np.intp).reshape(-1, _FEATURES)


def train_role_model(labelled: DataFrame) -> RoleModel:
    """Fit the model from transition and emission counts in ``lines``, an array of (``text``, ``role``, ``opens_turn``).

    Lines with a null or unknown role are not counted, and null text is treated as empty. Without any labels, the model
    only enforces that a turn is opened before it is continued.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        transitions = np.zeros((_NUM_STATES + 1, _NUM_STATES), np.int64)
        emissions = np.zeros((_FEATURES, _VALUES, _NUM_STATES), np.int64)
        for transcript in (
            transcript for batch in batches for transcript in batch["lines"]
        ):
            lines = transcript.as_py()
            states = np.array(
                [_state_index(line["role"], line["opens_turn"]) for line in lines]
            )
            prev_states = np.append(_NUM_STATES, states[:-1])
            known = states >= 0
            np.add.at(
                transitions,
                (
                    prev_states[known & (prev_states >= 0)],
                    states[known & (prev_states >= 0)],
                ),
                1,
            )
            features = line_features([line["text"] or "" for line in lines])
            np.add.at(
                emissions,
                (np.arange(_FEATURES), features[known], states[known, None]),
                1,
            )
        yield transitions.ravel(), emissions.ravel()

    non_empty = labelled.select(F.array_compact("lines").alias("lines")).where(
        F.size("lines") > 0
    )
    transitions, emissions = tree_aggregate(
        non_empty, count_partition, lambda *counts: list(map(np.add, *counts))
    ) or next(count_partition([]))
    return RoleModel(_smoothed_transitions(transitions), _smoothed_emissions(emissions))


def parse_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """Add or replace ``turns`` (the roles and texts parsed from ``text``) and ``chat`` (their canonical rendering).

    Each turn's marker and surrounding blank lines are stripped, and CRLF is normalized to LF; all other text is kept.
    A null or blank transcript yields no turns and an empty rendering. All rows are preserved, including duplicates.
    """
    broadcast_model = transcripts.sparkSession.sparkContext.broadcast(model)

    def parse(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.turns(text) for text in texts.to_pylist()],
            _ARROW_TURNS_TYPE,
        )

    parsed = transcripts.withColumn(
        "turns", map_text_slices(transcripts.sparkSession, parse, TURNS_TYPE)
    )
    return parsed.withColumn("chat", render_turns(F.col("turns")))


def render_turns(turns: Column) -> Column:
    """Render turns in the canonical format. To prevent turn injection, embedded delimiters get a space after ``<|``."""

    def render(turn: Column) -> Column:
        escaped = F.regexp_replace(
            F.coalesce(turn["text"], F.lit("")), r"<\|(?=im_(start|end)\|>)", "<| "
        )
        return F.concat(
            F.lit(TURN_START),
            turn["role"],
            F.lit("\n"),
            escaped,
            F.lit(f"{TURN_END}\n"),
        )

    return F.array_join(F.transform(turns, render), "")


def _hashed(value: object) -> int:
    return zlib.crc32(repr(value).encode()) % (_VALUES - 1) + 1


def _state_index(role: str | None, opens_turn: bool | None) -> int:
    return 2 * ROLES.index(role) + (not opens_turn) if role in ROLES else -1


def _smoothed_transitions(counts: np.ndarray) -> np.ndarray:
    source, target = np.indices((_NUM_STATES + 1, _NUM_STATES))
    allowed = (target % 2 == 0) | (source // 2 == target // 2)
    weights = (counts.reshape(allowed.shape) + _PSEUDO_COUNT) * allowed
    return np.log(
        weights / weights.sum(axis=1, keepdims=True),
        where=allowed,
        out=np.full(allowed.shape, -np.inf),
    )


def _smoothed_emissions(counts: np.ndarray) -> np.ndarray:
    """Return log emission probabilities smoothed toward the pooled distribution. Unseen values favor no state."""
    counts = (
        counts.reshape(_FEATURES, _VALUES, _NUM_STATES)
        * (np.arange(_VALUES) != _ABSENT)[:, None]
    )
    value_counts = counts.sum(axis=2, keepdims=True)
    pooled_probs = value_counts / np.maximum(value_counts.sum(axis=1, keepdims=True), 1)
    probs = (counts + _PSEUDO_COUNT * pooled_probs) / (
        counts.sum(axis=1, keepdims=True) + _PSEUDO_COUNT
    )
    return np.log(np.where(value_counts > 0, probs, 1))
