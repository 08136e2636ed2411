"""Naive single-machine reference implementations used to validate the Spark jobs."""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow.parquet as pq


def parse_csv_records(text: str) -> list[list[str]] | None:
    """Parse CSV text character by character, returning None if a quoted field is unterminated."""
    text, pos = text.removeprefix("\ufeff"), 0
    records, fields, field, line_start = [], [], "", 0
    at_field_start = True
    while pos <= len(text):
        if at_field_start and text.startswith('"', pos):
            pos += 1
            while text.startswith('""', pos) or not text.startswith('"', pos):
                if pos >= len(text):
                    return None
                field += text[pos]
                pos += 2 if text[pos] == '"' else 1
            pos, at_field_start = pos + 1, False
        elif text.startswith(",", pos):
            fields = [*fields, field]
            field = ""
            pos = pos + 1
            at_field_start = True
        elif pos == len(text) or text.startswith(("\n", "\r\n"), pos):
            if pos > line_start:
                records.append([*fields, field])
            pos = line_start = pos + (2 if text.startswith("\r", pos) else 1)
            fields, field, at_field_start = [], "", True
        else:
            field = field + text[pos]
            pos = pos + 1
            at_field_start = False
    return records


def score_headline(
    title: str, valences: dict[str, float], modifier_kinds: dict[str, str]
) -> float:
    stripped = (raw_word.strip(string.punctuation) for raw_word in title.split())
    words = [word for word in stripped if len(word) > 1]
    tokens = [word.lower() for word in words]
    total = 0.0
    for i, word in enumerate(words):
        if tokens[i] not in valences:
            continue
        valence = valences[tokens[i]]
        if word.isupper() and not all(map(str.isupper, words)):
            valence += math.copysign(0.733, valence)
        for prev_token, weight in zip(tokens[max(i - 3, 0) : i][::-1], (1, 0.95, 0.9)):
            direction = {"booster": 1, "dampener": -1}.get(
                modifier_kinds.get(prev_token), 0
            )
            valence += direction * np.sign(valence) * 0.293 * weight
            valence *= -0.74 if modifier_kinds.get(prev_token) == "negator" else 1
        if "but" in tokens and i != tokens.index("but"):
            valence *= 0.5 if i < tokens.index("but") else 1.5
        total += valence
    if abs(total) <= 1e-9:
        return 0.0
    emphasis = (
        0.292 * min(title.count("!"), 4)
        + [0, 0, 0.36, 0.54, 0.96][min(title.count("?"), 4)]
    )
    total += math.copysign(emphasis, total)
    return round(total / math.sqrt(total * total + 15), 4)


def read_tensors(path: str) -> dict[str, np.ndarray]:
    return rows_to_tensors(pq.read_table(path).to_pylist())


def rows_to_tensors(rows: list) -> dict[str, np.ndarray]:
    return {
        row["tensor_name"]: np.reshape(row["weights"], (row["n_rows"], row["n_cols"]))
        for row in rows
    }


def compute_network_outputs(
    tensors: dict[str, np.ndarray], x: np.ndarray
) -> np.ndarray:
    """Run a standard LSTM forward pass on inputs of shape ``[sample, step, feature]``."""

    def sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-z.clip(-500, 500)))

    layers = sorted({name.partition("_")[0] for name in tensors})
    steps = list(np.asarray(x).swapaxes(0, 1))
    for layer in (name for name in layers if name.startswith("lstm")):
        kernel = tensors[f"{layer}_kernel"]
        recurrent = tensors[f"{layer}_recurrent"]
        h = c = np.zeros((len(x), len(recurrent)))
        for t, step in enumerate(steps):
            i, f, g, o = np.hsplit(
                step @ kernel + h @ recurrent + tensors[f"{layer}_bias"], 4
            )
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = steps[t] = sigmoid(o) * np.tanh(c)
    output = steps[-1]
    for layer in (name for name in layers if name.startswith("dense")):
        output = output @ tensors[f"{layer}_kernel"] + tensors[f"{layer}_bias"]
    return output[:, 0]


def compute_smoothing_errors(
    closes: np.ndarray, alpha: float | np.ndarray
) -> np.ndarray:
    """Return one-step-ahead exponential smoothing errors, starting at the second close."""
    level, errors = closes[0] + 0 * alpha, []
    for close in closes[1:]:
        errors.append(close - level)
        level = (1 - alpha) * level + alpha * close
    return np.array(errors)
