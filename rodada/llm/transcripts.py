"""Turn raw chat transcripts into role-labelled turns in one canonical form.

Transcripts mark their speakers in many ways, and not every turn has a mark. Each line
shows a symbol: the kind of speaker marker it begins with and how the line looks. A
hidden Markov model, counted from transcripts with known roles, has a state for a first
and a state for a further line of each role; its likeliest path recovers the turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Speaker names that transcripts use for each role, in lower case.
SPEAKERS = {
    "system": ("system", "sys", "instructions", "context", "setting"),
    "user": ("user", "human", "q", "question", "customer", "me", "prompter", "client"),
    "assistant": ("assistant", "ai", "a", "answer", "bot", "agent", "model", "gpt", "chatbot", "response"),
}
_NAMES = {name: i + 1 for i, role in enumerate(ROLES) for name in SPEAKERS[role]}
_MARKER = re.compile(r"\s*(?:[#>*\[(<|_-]*\s*)(\w{1,12})\s*(?:[\])>|*_]*\s*[:>\]|]+[*_]*|\s*$)\s*")
_LOOKS = 12
STATES = 2 * len(ROLES)  # first line of each role, then further lines of each role


def read_line(line: str, after_blank: bool) -> tuple[int, str]:
    """A line's symbol and its text without the speaker marker."""
    marker = _MARKER.match(line)
    role = _NAMES.get(marker[1].lower(), 0) if marker else 0
    text = line[marker.end() :] if role else line
    look = (0 if not text.strip() else 1 if len(text) < 80 else 2) * 4 + 2 * text.rstrip().endswith("?") + after_blank
    return role * _LOOKS + look, text


def read_lines(transcript: str) -> tuple[np.ndarray, list[str]]:
    lines, symbols, texts, blank = transcript.split("\n"), [], [], True
    for line in lines:
        symbol, text = read_line(line, blank)
        symbols.append(symbol)
        texts.append(text)
        blank = not line.strip()
    return np.array(symbols), texts


def fit_roles(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of state changes (the last row starts a transcript) and of symbols.

    ``labelled`` has ``transcript`` and ``states``, a state for each line: the role's
    number for the first line of a turn, 3 more for its other lines. Counts are summed in
    Spark; rows whose lines and states differ in number are an error.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((STATES + 1, STATES + 4 * _LOOKS), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                if row["transcript"] is None or row["states"] is None:
                    continue
                symbols, _ = read_lines(row["transcript"])
                states = np.array(row["states"])
                if len(states) != len(symbols):
                    raise ValueError(f"{len(symbols)} lines, but {len(states)} states")
                np.add.at(counts, (np.append(STATES, states[:-1]), states), 1)
                np.add.at(counts, (states, STATES + symbols), 1)
        state, seen = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"state": state, "seen": seen, "n": counts[state, seen]})

    total = np.full((STATES + 1, STATES + 4 * _LOOKS), 0.1)
    rows = labelled.select("transcript", "states").mapInArrow(count, "state long, seen long, n long")
    for row in rows.groupBy("state", "seen").agg(F.sum("n").alias("n")).collect():
        total[row.state, row.seen] += row.n
    change, emit = total[:, :STATES], total[:STATES, STATES:]
    return np.log(change / change.sum(1, keepdims=True)), np.log(emit / emit.sum(1, keepdims=True))


def likeliest_states(symbols: np.ndarray, change: np.ndarray, emit: np.ndarray) -> list[int]:
    """The Viterbi path."""
    score, back = change[STATES] + emit[:, symbols[0]], []
    for symbol in symbols[1:]:
        ways = score[:, None] + change[:STATES]
        back.append(ways.argmax(0))
        score = ways.max(0) + emit[:, symbol]
    path = [int(score.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def render(turns: list[tuple[str, str]]) -> str:
    """Turns in canonical form; end marks inside a text are broken up so that they stay text."""
    return "".join(f"<|{role}|>\n{text.replace('<|', '< |')}\n<|end|>\n" for role, text in turns)


def parse_transcripts(raw: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``conv_id``, ``turns`` (list of ``role``, ``text``), ``chat`` for each row of ``raw`` (``conv_id``, ``transcript``).

    ``chat`` is the canonical rendering. A null or blank transcript has no turns and an
    empty rendering. Repeated rows are all returned. Other columns are not read.
    """
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = []
            for transcript in batch.column("transcript").to_pylist():
                turns: list[tuple[str, list[str]]] = []
                if transcript and transcript.strip():
                    symbols, texts = read_lines(transcript)
                    for state, text in zip(likeliest_states(symbols, *model), texts, strict=True):
                        if state < len(ROLES) or not turns:
                            turns.append((ROLES[state % len(ROLES)], []))
                        turns[-1][1].append(text)
                parsed.append([(role, "\n".join(lines).strip()) for role, lines in turns])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id"), pa.array([[{"role": r, "text": t} for r, t in turns] for turns in parsed], kind),
                    pa.array(map(render, parsed), pa.string()),
                ],
                ["conv_id", "turns", "chat"],
            )

    return raw.select("conv_id", "transcript").mapInArrow(
        parse, "conv_id long, turns array<struct<role: string, text: string>>, chat string"
    )
