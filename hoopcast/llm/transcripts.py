"""Parse raw chat transcripts into canonical turns.

Speaker labels are inconsistent or missing, and a line inside a turn may look like a role marker, so
lines cannot be classified in isolation. A hidden Markov model (HMM) combines each line's marker and
shape features with role transition probabilities, and Viterbi decoding assigns every line a role.

A transcript consists of fragments: rows of `conv_id`, `position` and `text` that each contain whole
lines. Line splitting and feature extraction run in Spark SQL; only the symbols are sent to Python.
"""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.numbers import floor_div
from hoopcast.llm.columns import let, text_or_empty
from hoopcast.llm.viterbi import HiddenMarkovModel, log_probabilities
from hoopcast.scratch import spool

# Speaker labels that map to each role.
ROLE_ALIASES = {
    "system": ("context", "instructions", "sys", "system"),
    "user": ("customer", "human", "prompt", "q", "question", "user"),
    "assistant": (
        "a",
        "agent",
        "ai",
        "answer",
        "assistant",
        "bot",
        "model",
        "response",
    ),
}
ROLES = list(ROLE_ALIASES)
# A speaker label at the start of a line, as in <|user|>, [user], ### User, **User:** or User:.
ROLE_MARKER_PATTERN = (
    r"\A(?:<\|im_start\|>\w++|<\|\w++\|>|\[\w++\]:?|#{1,4} ?\w++(?::|\z)|\*\*\w++:?\*\*:?|\w++:)"
    r"(?: |\z)"
)
# A line's features are its speaker and the first pattern its content matches in each group below.
LINE_LENGTH_PATTERNS = (r"\A\s*+\z", r"\A.{1,20}+\z", r"\A.{1,80}+\z", r"\A.{1,320}+\z")
LINE_SUFFIX_PATTERNS = (r"\?\z", r":\z", r"[.!]\z")
LINE_PREFIX_PATTERNS = (r"\A[\s>]", r"\A(?:[-*•]|[0-9]++[.)]) ")
FEATURE_SIZES = (
    len(ROLES) + 2,
    len(LINE_LENGTH_PATTERNS) + 1,
    len(LINE_SUFFIX_PATTERNS) + 1,
    len(LINE_PREFIX_PATTERNS) + 1,
)

# A hidden state is (role, whether the turn starts with a marker, the line's part of the turn).
OPENING, BODY, GAP = range(3)
STATES = list(product(ROLES, (False, True), (OPENING, BODY, GAP)))
CHUNK_KEYS = ["transcript", "chunk"]
FRAGMENTS_PER_CHUNK = 4096
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def fit_transcript_model(turns: DataFrame, smoothing: float = 0.1) -> HiddenMarkovModel:
    """Estimate the HMM's transition and emission probabilities from labelled `turns`.

    Each row is a fragment with one raw turn and its `role`; a transcript's positions count up from
    0. Rows with an unknown or null role are skipped. Only aggregated counts are collected.
    """
    valid_turns = turns.where(F.col("role").isin(ROLES))
    steps = let(_parse_lines(text_or_empty()), _labelled_steps)
    labelled = spool(
        valid_turns.select("conv_id", "position", steps.alias("steps")),
        "labelled-turns",
    )
    prev_end_states = labelled.groupBy(
        "conv_id", (F.col("position") + 1).alias("position")
    ).agg(F.max(F.element_at("steps", -1)["state"]).alias("ending"))
    entry_state = F.when(F.col("position") == 0, -1).otherwise(F.col("ending"))
    steps_with_prev = F.transform(
        "steps",
        lambda step, i: step.withField(
            "before", F.coalesce(F.get("steps", i - 1)["state"], entry_state)
        ),
    )
    joined = labelled.join(prev_end_states, ["conv_id", "position"], "left")
    counts = (
        joined.select(F.inline(steps_with_prev))
        .groupBy("before", "state", "symbol")
        .count()
    )

    transitions = np.zeros((len(STATES) + 1, len(STATES)))
    emissions = np.zeros((*FEATURE_SIZES, len(STATES)))
    for prev_state, state, symbol, count in counts.collect():
        emissions[np.unravel_index(symbol, FEATURE_SIZES)][state] += count
        if prev_state is not None:
            transitions[prev_state, state] += count
    # Assume features are independent given the state, so rare combinations need no examples.
    axes = set(range(len(FEATURE_SIZES)))
    feature_log_probs = (
        log_probabilities(
            emissions.sum(axis=tuple(axes - {axis}), keepdims=True), axis, smoothing
        )
        for axis in axes
    )
    return HiddenMarkovModel(
        log_probabilities(transitions, 1, smoothing) + _transition_mask(),
        sum(feature_log_probs).reshape(-1, len(STATES)),
        np.array([part == OPENING for _, _, part in STATES], np.int64),
    )


def parse_transcripts(
    fragments: DataFrame,
    model: HiddenMarkovModel,
    chunk_fragments: int = FRAGMENTS_PER_CHUNK,
) -> DataFrame:
    """Split transcripts into turns: `conv_id`, 0-based `turn`, `role` and marker-stripped `text`.

    Transcripts are processed in chunks of `chunk_fragments` positions, which does not affect the
    Viterbi path's score. Fragments are deduplicated and ordered by position (nulls first), then by
    text. Null text is treated as one empty line, so every transcript has at least one turn. Rows
    with a null `conv_id` form one transcript. Empty lines between turns are dropped.

    The text of a single-chunk transcript is shuffled once and never materialized. Only multi-chunk
    transcripts are materialized and linked, and need a second shuffle to merge their turns.
    """
    chunked_fragments = _assign_chunks(fragments, chunk_fragments)
    chunk_keys = chunked_fragments.select(*CHUNK_KEYS).distinct()
    multi_chunk_transcripts = (
        chunk_keys.groupBy("transcript").count().where("count > 1")
    )
    multi_chunk_keys = spool(
        chunk_keys.join(multi_chunk_transcripts, "transcript", "semi"), "chunks-to-link"
    )

    default_boundaries = {
        "before": F.lit(-1),
        "last": F.lit(-1),
        "earlier_turns": F.lit(0).cast("bigint"),
    }
    single_chunks = _chunk_lines(
        chunked_fragments.join(multi_chunk_keys, CHUNK_KEYS, "anti")
    ).withColumns(default_boundaries)
    turns = _turns_by_chunk(single_chunks, model).drop("chunk")
    if not multi_chunk_keys.isEmpty():
        chunks = spool(
            _chunk_lines(chunked_fragments.join(multi_chunk_keys, CHUNK_KEYS, "semi")),
            "transcript-chunks",
        )
        partial_turns = _turns_by_chunk(
            chunks.join(_resolve_chunk_boundaries(chunks, model), CHUNK_KEYS), model
        )
        texts = F.flatten(
            F.sort_array(F.collect_list(F.struct("chunk", "texts")))["texts"]
        )
        turns = turns.union(
            partial_turns.groupBy("conv_id", "turn", "role").agg(texts.alias("texts"))
        )
    return turns.select(
        "conv_id", "turn", "role", F.array_join("texts", "\n").alias("text")
    )


def render_turns(turns: DataFrame) -> DataFrame:
    """Add `rendered` (the turn in ChatML) and `loss_start` (the offset of the assistant's content).

    Concatenating the rendered turns in order gives the conversation. `loss_start` is in code points
    and is null for other roles. Pipes are stripped from control tokens in the text, so it cannot
    open or close a turn. Null text is treated as empty, and a null role renders as null.
    """
    header = F.concat(F.lit(TURN_START), "role", F.lit("\n"))
    sanitized_text = F.regexp_replace(
        text_or_empty(), r"<\|(im_start|im_end)\|>", "<$1>"
    )
    return turns.withColumns(
        {
            "rendered": F.concat(header, sanitized_text, F.lit(f"{TURN_END}\n")),
            "loss_start": F.when(F.col("role") == "assistant", F.length(header)),
        }
    )


def _parse_lines(text: Column) -> Column:
    """Parse each line into its `marker`, its `content` and a `symbol` that encodes its features."""

    def featurize_line(line: Column, marker: Column) -> Column:
        content = F.substr(line, F.length(marker) + 1)
        role_patterns = [
            rf"(?i)(?<!\w)(?:{'|'.join(aliases)})(?!\w)"
            for aliases in ROLE_ALIASES.values()
        ]
        symbol = _first_match_index(marker, (r"\A\z", *role_patterns))
        for patterns in (
            LINE_LENGTH_PATTERNS,
            LINE_SUFFIX_PATTERNS,
            LINE_PREFIX_PATTERNS,
        ):
            symbol = symbol * (len(patterns) + 1) + _first_match_index(
                content, patterns
            )
        return F.struct(
            marker.alias("marker"), content.alias("content"), symbol.alias("symbol")
        )

    return F.transform(
        F.split(text, r"\r?\n"),
        lambda line: let(
            F.regexp_extract(line, ROLE_MARKER_PATTERN, 0),
            lambda marker: featurize_line(line, marker),
        ),
    )


def _first_match_index(text: Column, patterns: tuple[str, ...]) -> Column:
    match_indices = (
        F.when(text.rlike(pattern), index) for index, pattern in enumerate(patterns)
    )
    return F.coalesce(*match_indices, F.lit(len(patterns)))


def _labelled_steps(lines: Column) -> Column:
    """Return the ground-truth `state` and the `symbol` per line of a turn with a known `role`."""
    role_index = (F.array_position(F.lit(ROLES), F.col("role")) - 1).cast("int")
    opening_state = 3 * (2 * role_index + (lines[0]["marker"] != "").cast("int"))
    non_blank_indices = F.transform(
        lines,
        lambda line, i: F.when(
            F.concat(line["marker"], line["content"]).rlike(r"\S"), i
        ),
    )

    def label_lines(last_non_blank: Column) -> Column:
        def label_line(line: Column, i: Column) -> Column:
            part = (
                F.when(i == 0, OPENING).when(i <= last_non_blank, BODY).otherwise(GAP)
            )
            return F.struct(
                (opening_state + part).alias("state"), line["symbol"].alias("symbol")
            )

        return F.transform(lines, label_line)

    return let(F.array_max(non_blank_indices), label_lines)


def _transition_mask() -> np.ndarray:
    """Return 0 for transitions that start a turn or continue the same one, and -inf otherwise."""
    allowed = [
        [
            target[2] == OPENING
            or (target[:2] == source[:2] and target[2] >= source[2])
            for target in STATES
        ]
        for source in (*STATES, (None, None, None))
    ]
    return np.where(allowed, 0.0, -np.inf)


def _assign_chunks(fragments: DataFrame, chunk_fragments: int) -> DataFrame:
    """Key each `fragment`, a struct of position and text, by `transcript` and `chunk`."""
    position = F.col("position").cast("bigint")
    return fragments.select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias("transcript"),
        F.coalesce(floor_div(position, chunk_fragments), F.lit(-(2**62))).alias(
            "chunk"
        ),
        F.struct(position.alias("position"), text_or_empty().alias("text")).alias(
            "fragment"
        ),
    )


def _chunk_lines(chunked_fragments: DataFrame) -> DataFrame:
    """Collect the ordered `lines` of each `transcript` and `chunk`."""
    texts = F.sort_array(F.collect_set("fragment"))["text"]
    return chunked_fragments.groupBy(*CHUNK_KEYS).agg(
        F.flatten(F.transform(texts, _parse_lines)).alias("lines")
    )


def _resolve_chunk_boundaries(chunks: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Compute each chunk's Viterbi boundary states (`before`, `last`) and `earlier_turns` count."""

    @F.pandas_udf("binary")
    def summarize_chunks(symbols: pd.Series) -> pd.Series:
        return symbols.map(lambda chunk: model.summarize(chunk).tobytes())

    def link_chunks(summaries: pd.DataFrame) -> pd.DataFrame:
        ordered = summaries.sort_values("chunk", ignore_index=True)
        boundaries = model.link(
            [np.frombuffer(serialized) for serialized in ordered["summary"]]
        )
        prev_states, last_states, earlier_turns = zip(*boundaries)
        chunk_keys = ordered[["name", "chunk"]]
        return chunk_keys.assign(
            before=prev_states, last=last_states, earlier_turns=earlier_turns
        )

    # Cast to string, because pandas loses precision on large ids in a column that contains nulls.
    conv_id_str = F.col("transcript.conv_id").cast("string").alias("name")
    summaries = chunks.select(
        conv_id_str, "chunk", summarize_chunks("lines.symbol").alias("summary")
    )
    schema = "name string, chunk bigint, before int, last int, earlier_turns bigint"
    boundaries = summaries.groupBy("name").applyInPandas(link_chunks, schema)
    transcript = F.struct(F.col("name").cast("bigint").alias("conv_id"))
    return boundaries.withColumn("transcript", transcript).drop("name")


def _turns_by_chunk(linked_chunks: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Decode chunks into one row per `chunk` and `turn`, with its `role` and line `texts`."""

    @F.pandas_udf("array<int>")
    def decode_paths(
        symbols: pd.Series, prev_states: pd.Series, last_states: pd.Series
    ) -> pd.Series:
        return pd.Series(
            model.decode_all(
                symbols.tolist(), prev_states.to_numpy(), last_states.to_numpy()
            )
        )

    path = F.col("path")
    roles = F.lit([role for role, _, _ in STATES])
    # A chunk may start in the middle of the previous chunk's last turn.
    first_turn = F.col("earlier_turns") - (_turn_part(path[0]) != OPENING).cast("int")

    def build_turns(parts: Column) -> Column:
        def build_turn(start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(parts["starts"], i + 1), F.size(path))
            return F.struct(
                (first_turn + i).alias("turn"),
                roles[path[start]].alias("role"),
                F.slice(parts["texts"], start + 1, end - start).alias("texts"),
            )

        return F.transform(parts["starts"], build_turn)

    starts = F.transform(
        path, lambda state, i: F.when((i == 0) | (_turn_part(state) == OPENING), i)
    )
    texts = F.zip_with("lines", path, _line_content)
    parts = F.struct(F.array_compact(starts).alias("starts"), texts.alias("texts"))
    decoded = linked_chunks.withColumn(
        "path", decode_paths("lines.symbol", "before", "last")
    )
    return decoded.select(
        "transcript.conv_id", "chunk", F.inline(let(parts, build_turns))
    )


def _line_content(line: Column, state: Column) -> Column:
    """Return the text a line adds to its turn, or null for a bare marker or a gap between turns."""
    marker, content = line["marker"], line["content"]
    opening_text = F.when((marker == "") | (content != ""), content)
    full_line = F.concat(marker, content)
    is_content = (_turn_part(state) == BODY) | full_line.rlike(r"\S")
    return F.when(_turn_part(state) == OPENING, opening_text).when(
        is_content, full_line
    )


def _turn_part(state: Column) -> Column:
    return F.lit([part for _, _, part in STATES])[state]
