"""The Adam update shared by the numpy models."""

from __future__ import annotations

import numpy as np


class Adam:
    """Updates a dict of parameters in place (Kingma and Ba, 2015)."""

    def __init__(self, params: dict[str, np.ndarray], rate: float) -> None:
        self.params, self.rate, self.steps = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in grads.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean = self.mean[k] / (1 - 0.9 ** self.steps)
            square = self.square[k] / (1 - 0.999 ** self.steps)
            self.params[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)
