"""Divergence and stall detection for iterative algorithms."""

import logging
import math


class ConvergenceMonitor:
    """Raises if the error is not finite or has not improved for `patience` iterations."""

    def __init__(self, name: str, patience: int):
        self._name, self._patience = name, patience
        self._passes = 0
        self._lowest = math.inf
        self._lowest_at = 0

    def record(self, error: float) -> None:
        self._passes += 1
        logging.getLogger(__name__).debug(
            "%s, pass %d: error %g", self._name, self._passes, error
        )
        if not math.isfinite(error):
            raise ArithmeticError(f"{self._name} diverged in pass {self._passes}")
        if error < self._lowest:
            self._lowest, self._lowest_at = error, self._passes
        elif self._passes - self._lowest_at >= self._patience:
            raise ArithmeticError(
                f"{self._name} stalled at an error of {self._lowest:g}"
            )
