"""AdamW with gradient clipping (Loshchilov and Hutter, arXiv:1711.05101)."""

import numpy as np

LEARNING_RATE = 1e-3
BETAS = (0.9, 0.999)
EPSILON = 1e-8
WEIGHT_DECAY = 0.01
MAX_GRADIENT_NORM = 1.0


class AdamW:
    """AdamW optimiser that updates `weights` in place."""

    def __init__(
        self, weights: np.ndarray, learning_rate: float = LEARNING_RATE
    ) -> None:
        self.weights = weights
        self.rate = learning_rate
        self.steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Clip the gradient by its L2 norm and apply one update."""
        gradient = gradient / max(
            1.0, float(np.linalg.norm(gradient)) / MAX_GRADIENT_NORM
        )
        self.steps += 1
        self._mean += (1 - BETAS[0]) * (gradient - self._mean)
        self._square += (1 - BETAS[1]) * (gradient * gradient - self._square)
        bias_correction1, bias_correction2 = (1 - beta**self.steps for beta in BETAS)
        self.weights *= 1 - self.rate * WEIGHT_DECAY
        self.weights -= (
            (self.rate / bias_correction1)
            * self._mean
            / (np.sqrt(self._square / bias_correction2) + EPSILON)
        )
