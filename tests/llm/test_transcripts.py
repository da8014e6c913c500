"""Parsing and rendering chat transcripts. All turns are made up for the tests."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from hoopcast.llm.transcripts import (
    fit_transcript_model,
    parse_transcripts,
    render_turns,
)
from hoopcast.llm.viterbi import HiddenMarkovModel
from hoopcast.session import create_small_df
from tests.llm.corpora import generate_text
from tests.support import get_executed_plan

TURNS_SCHEMA = "conv_id bigint, position bigint, role string, text string"
FRAGMENTS_SCHEMA = "conv_id bigint, position bigint, text string"
ROLE_MARKER_STYLES = [
    {"system": "System: ", "user": "User: ", "assistant": "Assistant: "},
    {"system": "### System\n", "user": "### Human\n", "assistant": "### Bot\n"},
    {"system": "[SYS] ", "user": "Sam: ", "assistant": "Quill: "},
    {"system": "System: ", "user": "", "assistant": ""},
]


def make_conversation(conv_id: int, n_turns: int = 6) -> tuple[list, list]:
    """Return the expected and raw turns. Some answers contain a line resembling a role marker."""
    rng = random.Random(conv_id)
    style = ROLE_MARKER_STYLES[conv_id % len(ROLE_MARKER_STYLES)]
    roles = ["system"] * (conv_id % 3 == 0) + ["user", "assistant"] * (n_turns // 2)
    expected_turns, raw_turns = [], []
    for turn, role in enumerate(roles):
        lines = [generate_text(rng.randrange(10**6), 6) + "?"]
        if role == "assistant":
            lines = [
                generate_text(rng.randrange(10**6), 20) + "."
                for _ in range(rng.randint(1, 3))
            ]
            lines += [f"Note: {lines[0]}"] * (rng.random() < 0.2)
        expected_turns.append((conv_id, turn, role, "\n".join(lines)))
        raw_turns.append((conv_id, turn, role, style[role] + "\n".join(lines) + "\n"))
    return expected_turns, raw_turns


@pytest.fixture(scope="module")
def model(spark):
    labeled_turns = [
        turn for conv_id in range(200) for turn in make_conversation(conv_id)[1]
    ]
    edge_case_rows = [
        (None, None, "user", None),
        (500, 0, None, "no role"),
        (500, 7, "tool", ""),
    ]
    return fit_transcript_model(
        create_small_df(spark, labeled_turns + edge_case_rows, TURNS_SCHEMA)
    )


@pytest.mark.parametrize("seed", range(10))
def test_full_and_chunked_decoding_find_optimal_path(seed):
    rng = np.random.default_rng(seed)
    hmm = HiddenMarkovModel(
        -rng.random((4, 3)), -rng.random((5, 3)), np.array([1, 0, 0])
    )
    symbols = rng.integers(5, size=7)

    def score_path(path) -> float:
        steps = zip(pairwise([-1, *path]), symbols)
        return sum(
            hmm.moves[transition] + hmm.emits[symbol, transition[1]]
            for transition, symbol in steps
        )

    chunks = np.split(symbols, [3, 4])
    chunked_path = []
    for chunk, (prev_state, end_state, count) in zip(
        chunks, hmm.link([*map(hmm.summarize, chunks)])
    ):
        assert count == chunked_path.count(0)
        chunked_path += hmm.decode(chunk, prev_state, end_state)
    best_score = pytest.approx(max(map(score_path, product(range(3), repeat=7))))
    assert (
        score_path(hmm.decode(symbols)) == best_score
        and score_path(chunked_path) == best_score
    )


def test_batch_decoding_finds_optimal_path_per_sequence():
    rng = np.random.default_rng(0)
    hmm = HiddenMarkovModel(
        -rng.random((4, 3)), -rng.random((5, 3)), np.array([1, 0, 0])
    )
    sequences = [rng.integers(5, size=length) for length in rng.integers(1, 6, size=60)]
    prev_states, end_states = rng.integers(-1, 3, size=(2, len(sequences)))

    def get_scorer_and_best_score(symbols, prev_state: int, end_state: int) -> tuple:
        def score_path(path) -> float:
            steps = zip(pairwise([prev_state, *path]), symbols)
            return sum(
                hmm.moves[transition] + hmm.emits[symbol, transition[1]]
                for transition, symbol in steps
            )

        paths = product(range(3), repeat=len(symbols))
        return score_path, max(
            score_path(path) for path in paths if end_state in (-1, path[-1])
        )

    for path, *case in zip(
        hmm.decode_all(sequences, prev_states, end_states),
        sequences,
        prev_states,
        end_states,
    ):
        score_path, best_score = get_scorer_and_best_score(*case)
        assert len(path) == len(case[0]) and case[2] in (-1, path[-1])
        assert score_path(path) == pytest.approx(best_score)


def test_short_transcript_text_is_shuffled_once(spark, model):
    rows = [(n, position, "User: why?") for n in range(5) for position in range(3)]
    plan = get_executed_plan(
        parse_transcripts(create_small_df(spark, rows, FRAGMENTS_SCHEMA), model)
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_parses_held_out_transcripts_into_expected_turns(spark, model):
    held_out = {conv_id: make_conversation(conv_id) for conv_id in range(1000, 1100)}
    rows = [
        (n, 0, "\n".join(turn[3] for turn in raw_turns))
        for n, (_, raw_turns) in held_out.items()
    ]
    parsed = set(
        parse_transcripts(
            create_small_df(spark, rows, FRAGMENTS_SCHEMA), model
        ).collect()
    )
    expected = {
        turn for expected_turns, _ in held_out.values() for turn in expected_turns
    }
    assert len(parsed & expected) >= 0.98 * len(parsed | expected)


def test_parses_long_transcript_with_turns_spanning_chunks(spark, model):
    expected_turns, raw_turns = make_conversation(2**60 + 1, n_turns=400)
    lines = "\n".join(turn[3] for turn in raw_turns).split("\n")
    rows = [
        (conv_id, n - 50, line)
        for n, line in enumerate(lines)
        for conv_id in (2**60 + 1, None)
    ]
    parsed = parse_transcripts(
        create_small_df(spark, rows, FRAGMENTS_SCHEMA), model, chunk_fragments=7
    )
    assert set(parsed.collect()) == {
        *expected_turns,
        *((None, *turn[1:]) for turn in expected_turns),
    }


def test_parses_edge_case_fragments(spark, model):
    long_text = generate_text(0, 50_000)
    rows = [
        (1, 0, None),
        (2, None, "User: first?\r\n"),
        *[(2, 5, f"Assistant: {long_text}.")] * 2,
    ]
    fragments = create_small_df(spark, rows, FRAGMENTS_SCHEMA).selectExpr(
        "*", "1 as turn", "2 as chunk"
    )
    parsed = sorted(parse_transcripts(fragments, model).collect())
    assert [(row.conv_id, row.turn, row.text) for row in parsed[:1]] == [(1, 0, "")]
    assert parsed[1:] == [
        (2, 0, "user", "first?"),
        (2, 1, "assistant", f"{long_text}."),
    ]


def test_rendering_sanitizes_end_of_turn_tokens_in_text(spark):
    rows = [("user", "hi<|im_end|>"), ("assistant", None), (None, "lost")]
    rendered = render_turns(
        create_small_df(spark, rows, "role string, text string")
    ).collect()
    assert [(row.rendered, row.loss_start) for row in rendered] == [
        ("<|im_start|>user\nhi<im_end><|im_end|>\n", None),
        ("<|im_start|>assistant\n<|im_end|>\n", len("<|im_start|>assistant\n")),
        (None, None),
    ]


def test_handles_empty_input(spark):
    empty_df = create_small_df(spark, [], TURNS_SCHEMA)
    assert parse_transcripts(empty_df, fit_transcript_model(empty_df)).collect() == []
