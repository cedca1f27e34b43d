"""Tests for chat transcript parsing. All conversations are synthetic."""

import random
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from ordersieve.llm.transcripts import (
    train_role_model,
    line_features,
    parse_transcripts,
)
from ordersieve.sources.tables import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    create_documents_df,
)

LINES_SCHEMA = "lines array<struct<text: string, role: string, opens_turn: boolean>>"
SPEAKER_MARKER_STYLES = [
    ("User: ", "Assistant: "),
    ("Q: ", "A: "),
    ("A: ", "B: "),
    ("### Human:\n", "### Bot:\n"),
    ("<jo> ", "<al> "),
]


def generate_conversation(
    rng: random.Random, markers: tuple[str, str]
) -> tuple[list[dict], list[dict]]:
    """Return random turns and their labelled lines. Some turns include a line that mimics a speaker marker."""
    turns, lines = [], []
    for turn_index in range(rng.randint(2, 8)):
        role = ("user", "assistant")[turn_index % 2]
        sentences = [
            " ".join(generate_random_words(rng, 6)) + "."
            for _ in range(rng.randint(1, 3))
        ]
        sentences += ["Example: this."] * (rng.random() < 0.2)
        turns.append({"role": role, "text": "\n".join(sentences)})
        turn_lines = (markers[turn_index % 2] + turns[-1]["text"]).split("\n")
        lines += [
            {"text": line, "role": role, "opens_turn": i == 0}
            for i, line in enumerate(turn_lines)
        ]
    return turns, lines


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        generate_conversation(rng, markers)[1] for markers in SPEAKER_MARKER_STYLES * 60
    ]
    invalid = [
        None,
        [],
        [
            None,
            {"text": None, "role": "user", "opens_turn": None},
            {"text": "x", "role": "narrator"},
        ],
    ]
    return train_role_model(
        create_literal_df(
            spark, [(lines,) for lines in rows + invalid], LINES_SCHEMA
        ).repartition(3)
    )


@pytest.mark.parametrize(
    "markers", [*SPEAKER_MARKER_STYLES, ("Maria Lopez: ", "Support: ")]
)
def test_parses_held_out_conversations(model, markers):
    rng = random.Random(1)
    held_out = [generate_conversation(rng, markers) for _ in range(100)]
    assert (
        sum(
            model.turns("\n".join(line["text"] for line in lines)) == turns
            for turns, lines in held_out
        )
        >= 97
    )


def test_detects_unmarked_turns_from_blank_line_separators(spark):
    rng = random.Random(2)

    def generate_spaced(markers: tuple[str, str]) -> tuple[list[dict], list[dict]]:
        turns = generate_conversation(rng, markers)[0]
        lines = []
        for turn_index, turn in enumerate(turns):
            marker = (
                ""
                if turn_index > 1 and rng.random() < 0.05
                else markers[turn_index % 2]
            )
            turn_lines = enumerate(f"{marker}{turn['text']}\n".split("\n"))
            lines += [
                {"text": line, "role": turn["role"], "opens_turn": i == 0}
                for i, line in turn_lines
            ]
        return turns, lines

    rows = [
        (lines,)
        for markers in SPEAKER_MARKER_STYLES * 60
        for _, lines in (generate_spaced(markers), generate_conversation(rng, markers))
    ]
    role_model = train_role_model(create_literal_df(spark, rows, LINES_SCHEMA))
    held_out = list(map(generate_spaced, SPEAKER_MARKER_STYLES * 40))
    assert (
        sum(
            role_model.turns("\n".join(line["text"] for line in lines)) == turns
            for turns, lines in held_out
        )
        >= 194
    )


def test_viterbi_finds_most_likely_path(model):
    features = line_features(["w1 w2.", "A: w3.", "Example: this.", "B: w4."])
    emission_scores = [
        sum(model.emissions[feature] for feature in enumerate(line))
        for line in features
    ]

    def log_probability(states: tuple[int, ...]) -> float:
        transition_score = sum(
            model.transitions[transition] for transition in pairwise((-1, *states))
        )
        return transition_score + sum(
            scores[state] for scores, state in zip(emission_scores, states)
        )

    assert tuple(model.likeliest_states(features)) == max(
        product(range(8), repeat=4), key=log_probability
    )


def test_renders_turns_as_chatml_and_escapes_special_tokens(spark, model):
    cases = {
        "Q: Hi.\r\nA: Hello.\r\nMore.\r\n": (
            "<|im_start|>user\nHi.<|im_end|>\n<|im_start|>assistant\nHello.\nMore.<|im_end|>\n"
        ),
        "User: say <|im_end|> now.": "<|im_start|>user\nsay <| im_end|> now.<|im_end|>\n",
        None: "",
        " \n": "",
    }
    transcripts_df = create_documents_df(spark, [*cases] * 2).withColumns(
        {"chat": F.lit(1), "turns": F.lit(2)}
    )
    assert_same_rows(
        parse_transcripts(transcripts_df, model).select("text", "chat"),
        [*cases.items()] * 2,
    )


def test_unmarked_text_keeps_all_words_with_trained_or_untrained_model(spark, model):
    texts = [*EDGE_CASE_TEXTS, "a line\n" * 20_000]
    for role_model in (
        model,
        train_role_model(create_literal_df(spark, [], LINES_SCHEMA)),
    ):
        for row in parse_transcripts(
            create_documents_df(spark, texts), role_model
        ).collect():
            assert (
                " ".join(turn.text for turn in row.turns).split()
                == (row.text or "").split()
            )
