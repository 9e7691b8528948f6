"""A small convolutional network over characters, in numpy.

One layer of filters slides over the embedded characters, each filter keeps its
strongest response, and a linear layer turns these into a probability.
"""

from __future__ import annotations

import numpy as np

#: Characters told apart: printable ASCII, everything else, and padding.
CHARACTERS, WIDTH, DEPTH, SPAN, FILTERS = 97, 64, 8, 5, 24


def encode(windows: list[str]) -> np.ndarray:
    """Character numbers of each window, cut or padded to ``WIDTH``."""
    data = np.array([w[:WIDTH].ljust(WIDTH, "\0") for w in windows], f"<U{WIDTH}").view(np.uint32).reshape(-1, WIDTH)
    padded = np.pad(data, 0)
    return np.where(padded == 0, 96, np.where((padded >= 32) & (padded < 127), padded - 32, 95)).astype(np.int64)


class Network:
    """Weights of a network: ``letters``, ``filters``, ``bias``, ``out`` and ``out_bias``."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.weights = {"letters": draw.normal(0, 0.5, (CHARACTERS, DEPTH)), "filters": draw.normal(0, 0.15, (SPAN * DEPTH, FILTERS)),
                        "bias": np.zeros(FILTERS), "out": draw.normal(0, 0.2, FILTERS), "out_bias": np.zeros(1)}

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        letters = w["letters"][codes]
        patches = np.concatenate([letters[:, n:WIDTH - SPAN + 1 + n] for n in range(SPAN)], axis=2)
        response = patches @ w["filters"] + w["bias"]
        place = response.argmax(axis=1)
        strongest = np.maximum(np.take_along_axis(response, place[:, None], 1)[:, 0], 0)
        return strongest @ w["out"] + w["out_bias"][0], strongest, place, patches

    def logits(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([self.forward(codes[n:n + 512])[0] for n in range(0, len(codes), 512)] or [np.zeros(0)])

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        logit, strongest, place, patches = self.forward(codes)
        off = (1 / (1 + np.exp(-logit)) - labels) / len(labels)
        back = off[:, None] * w["out"] * (strongest > 0)
        rows = np.arange(len(codes))[:, None]
        seen = patches[rows, place]
        to_patch = np.einsum("nf,df->nfd", back, w["filters"]).reshape(-1, DEPTH)
        letters = np.zeros_like(w["letters"])
        np.add.at(letters, codes[rows[:, :, None], place[:, :, None] + np.arange(SPAN)].ravel(), to_patch)
        return {"letters": letters, "filters": np.einsum("nfd,nf->df", seen, back), "bias": back.sum(0),
                "out": strongest.T @ off, "out_bias": off.sum(keepdims=True)}

    def fit(self, codes: np.ndarray, labels: np.ndarray, rounds: int = 400, batch: int = 128, rate: float = 0.01) -> None:
        """Adam on batches that hold as many examples of either label, in random order.

        Takes ``rounds`` batches, or as many as it needs to see every example.
        """
        draw = np.random.default_rng(1)
        either = [np.flatnonzero(labels == value) for value in (0, 1)]
        rounds = max(rounds, *(-(-len(rows) // (batch // 2)) for rows in either))
        orders = [np.concatenate([draw.permutation(rows) for _ in range(-(-rounds * (batch // 2) // len(rows)))]) for rows in either]
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for n in range(1, rounds + 1):
            picked = np.concatenate([order[(n - 1) * (batch // 2):n * (batch // 2)] for order in orders])
            for k, g in self.gradients(codes[picked], labels[picked]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                self.weights[k] -= rate * mean[k] / (1 - 0.9 ** n) / (np.sqrt(square[k] / (1 - 0.999 ** n)) + 1e-8)
