"""Text quality as a generalised additive model with pairwise interactions.

Every text becomes a dozen plain numbers. For each number, and for the pairs
that help most, boosting learns a lookup table: round after round it fits a
shallow tree to what is still unexplained, one feature at a time, and adds its
leaves to that feature's table. Scoring adds up one table entry per feature
and pair, so each part of a score can be read off.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.mapping import with_text_columns
from ledgerwise.llm.text_arrays import chunks_of, code_points, span_hashes, spans

FEATURES = (
    "log_words",
    "word_length",
    "distinct_words",
    "repeated_neighbours",
    "letters",
    "capitals",
    "digits",
    "marks",
    "marked_words",
    "capital_words",
    "lone_marks",
    "line_words",
)
_SPACE, _LETTER, _CAPITAL, _DIGIT, _STOP, _MARK = range(6)


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point; ordinary punctuation (_STOP) is no mark."""
    table = np.full(0x110000, _MARK, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isspace():
            table[code] = _SPACE
        elif char.isalpha():
            table[code] = _CAPITAL if char.isupper() else _LETTER
        elif char.isdigit():
            table[code] = _DIGIT
    table[[ord(c) for c in ".,;:'\"-()?’«»¿¡"]] = _STOP
    return table


def text_features(texts: Iterable[str | None], n: int) -> np.ndarray:
    """One row per text, one column for each of ``FEATURES``; zeros for a text without words."""
    sums = np.zeros((n, 12))
    for rows, pieces in chunks_of(texts):
        codes, starts = code_points([f"{p}\n" for p in pieces])
        kind = _kinds()[codes]
        begin, end = spans(kind != _SPACE, starts)
        if not len(begin):
            continue
        piece = np.searchsorted(starts, begin, "right") - 1
        row = rows[piece]

        def per_word(of: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(of)])
            return total[end] - total[begin]

        letters, capitals, digits, marks = (per_word(kind == k) for k in (_LETTER, _CAPITAL, _DIGIT, _MARK))
        word = span_hashes(codes, begin, end)
        again = np.concatenate([[False], (word[1:] == word[:-1]) & (piece[1:] == piece[:-1])])
        order = np.lexsort((word, piece))
        fresh = np.ones(len(word), bool)
        fresh[order[1:]] = (word[order[1:]] != word[order[:-1]]) | (piece[order[1:]] != piece[order[:-1]])
        all_letters = letters + capitals
        parts = (
            np.ones(len(word)),
            end - begin,
            fresh,
            again,
            all_letters,
            capitals,
            digits,
            marks,
            (marks > 0) & (all_letters > 0),
            (capitals > 1) & (letters == 0),
            (marks > 0) & (all_letters + digits == 0),
        )
        for k, part in enumerate(parts):
            sums[:, k] += np.bincount(row, part, n)
        lines = np.searchsorted(starts, np.flatnonzero(codes == 10), "right") - 1
        sums[:, 11] += np.bincount(rows[lines], minlength=n)
    words, chars = np.maximum(sums[:, 0], 1), np.maximum(sums[:, 1], 1)
    out = sums / words[:, None]
    out[:, 0] = np.log1p(sums[:, 0])
    out[:, [4, 6, 7]] = sums[:, [4, 6, 7]] / chars[:, None]
    out[:, 5] = sums[:, 5] / np.maximum(sums[:, 4], 1)
    out[:, 11] = np.log1p(sums[:, 0] / np.maximum(sums[:, 11], 1))
    return out * (sums[:, :1] > 0)


@dataclass(frozen=True)
class AdditiveModel:
    """``tables[f][bin]`` for single features, ``pair_tables[(f, g)][bin of f, bin of g]`` for pairs."""

    edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pair_tables: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row of features."""
        total = np.full(len(features), self.start)
        for column, edges, table in zip(features.T, self.edges, self.tables, strict=True):
            total += table[np.searchsorted(edges, column, "right")]
        coarse = [np.searchsorted(e, x, "right") for e, x in zip(self.pair_edges, features.T, strict=True)]
        for (f, g), table in self.pair_tables.items():
            total += table[coarse[f], coarse[g]]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.zeros(0)


def _leaves(gain: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A tree of the given depth over ordered bins; the Newton step of its leaf for every bin."""
    g, w = gain.cumsum(), weight.cumsum()
    if depth and len(gain) > 1:
        left, right = g[:-1] ** 2 / (w[:-1] + 1), (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
        cut = int((left + right).argmax()) + 1
        if (left + right)[cut - 1] > g[-1] ** 2 / (w[-1] + 1) + 1e-9:
            return np.concatenate(
                [_leaves(gain[:cut], weight[:cut], depth - 1), _leaves(gain[cut:], weight[cut:], depth - 1)]
            )
    return np.full(len(gain), g[-1] / (w[-1] + 1))


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    rounds: int = 150,
    rate: float = 0.15,
    bins: int = 32,
    pairs: int = 6,
) -> AdditiveModel:
    """Boost all single features in turn, ``rounds`` times, then the ``pairs`` pairs that explain most of the rest.

    Without labels of both kinds the model gives every text the same score:
    the smoothed share of label 1.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    edges = [_edges(x, bins) for x in features.T]
    coarse_edges = [_edges(x, 8) for x in features.T]
    tables = [np.zeros(len(e) + 1) for e in edges]
    if len(np.unique(labels)) < 2:
        return AdditiveModel(edges, start, tables, coarse_edges, {})
    fine = [np.searchsorted(e, x, "right") for e, x in zip(edges, features.T, strict=True)]
    coarse = [np.searchsorted(e, x, "right") for e, x in zip(coarse_edges, features.T, strict=True)]
    total = np.full(len(labels), start)

    def rest() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for bin_of, table in zip(fine, tables, strict=True):
            gain, weight = (np.bincount(bin_of, x, len(table)) for x in rest())
            step = rate * _leaves(gain, weight, 2)
            table += step
            total += step[bin_of]

    gain, weight = rest()
    cells = {
        (f, g): coarse[f] * (len(coarse_edges[g]) + 1) + coarse[g]
        for f, g in combinations(range(features.shape[1]), 2)
    }
    worth = {p: (np.bincount(c, gain) ** 2 / (np.bincount(c, weight) + 1)).sum() for p, c in cells.items()}
    chosen = sorted(worth, key=worth.get, reverse=True)[:pairs]
    flat = {p: np.zeros((len(coarse_edges[p[0]]) + 1) * (len(coarse_edges[p[1]]) + 1)) for p in chosen}
    for _ in range(rounds // 3):
        for pair in chosen:
            gain, weight = (np.bincount(cells[pair], x, len(flat[pair])) for x in rest())
            # A shallow tree over cells in the order of what they lack.
            order = np.argsort(gain / (weight + 1), kind="stable")
            step = np.empty(len(gain))
            step[order] = rate * _leaves(gain[order], weight[order], 2)
            flat[pair] += step
            total += step[cells[pair]]
    shaped = {p: t.reshape(len(coarse_edges[p[0]]) + 1, -1) for p, t in flat.items()}
    return AdditiveModel(edges, start, tables, coarse_edges, shaped)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    label: str = "quality",
    max_rows: int = 20_000,
) -> AdditiveModel:
    """Learn from about ``max_rows`` labelled rows at most, chosen by a hash of their key.

    Their features are computed by the tasks; the driver receives a dozen
    numbers for each of these rows and fits the tables.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30))).select(
        F.col(key).alias("key"), F.col(label).cast("double").alias("label")
    )
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    rows = texts.join(F.broadcast(chosen), "key").select("label", "text")

    def compute(texts: Iterable[str | None]) -> Iterator[list]:
        texts = list(texts)
        return [text_features(texts, len(texts)).tolist()]

    found = with_text_columns(rows, "text", ["label"], "features array<double>", compute).toPandas()
    features = np.array(found["features"].tolist(), float).reshape(len(found), len(FEATURES))
    order = np.lexsort((*features.T, found["label"]))  # the tasks' order must not matter
    return fit_additive_model(features[order], found["label"].to_numpy(float)[order])


def score_quality(
    docs: DataFrame, model: AdditiveModel, text: str = "text", keep: list[str] | None = None, accept: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``accept`` on) to the columns ``keep`` (default: all).

    Null and empty texts are scored like any other, with all features zero.
    """

    def compute(texts: Iterable[str | None]) -> list:
        texts = list(texts)
        score = model.score(text_features(texts, len(texts)))
        return [score, (score >= accept).astype(np.int32)]

    return with_text_columns(docs, text, keep or docs.columns, "score double, predicted int", compute)
