"""A linear-chain conditional random field (CRF) with two tags: outside and inside a span.

The score of a tag sequence is the sum of its inside tokens' scores, plus one transition weight for
each pair of adjacent inside tokens. With two tags, any transition matrix reduces to this form.
Sequences are batched by concatenating them with a transition weight of 0 at each boundary.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Clip log odds to this bound so that products of odds cannot overflow.
_LIMIT = 50


class Posterior(NamedTuple):
    inside: np.ndarray  # Marginal probability that each token is inside a span.
    continued: (
        np.ndarray
    )  # Probability that tokens i - 1 and i are both inside, for i >= 1.
    log_partition: float


def forward_backward(scores: np.ndarray, transitions: np.ndarray) -> Posterior:
    """Compute exact marginals and the log partition function.

    `transitions[i]` is the weight between tokens i - 1 and i, and must be 0 for i = 0.
    """
    odds, transition_factors = (
        np.exp(np.clip(values, -_LIMIT, _LIMIT)) for values in (scores, transitions)
    )
    # Probabilities saturate above the limit, but the clipped excess must count towards the log
    # partition, or training could increase scores without penalty.
    clipped_excess = sum(
        np.maximum(values - _LIMIT, 0).sum() for values in (scores, transitions)
    )
    forward = _compute_forward_odds(odds, transition_factors)
    backward = _compute_forward_odds(odds[::-1], np.roll(transition_factors, -1)[::-1])[
        ::-1
    ]
    joint = forward * backward
    pair_odds = forward[:-1] * backward[1:] * transition_factors[1:]
    return Posterior(
        inside=joint / (joint + odds),
        continued=pair_odds / (1 + forward[:-1] + backward[1:] + pair_odds),
        log_partition=np.log1p(forward).sum() + clipped_excess,
    )


def _compute_forward_odds(
    odds: np.ndarray, transition_factors: np.ndarray
) -> np.ndarray:
    """Compute each token's forward odds using x = odds * (transition_factor * x + 1) / (x + 1)."""
    return _solve_recurrence(odds * transition_factors, odds, np.ones(len(odds)))


def _solve_recurrence(p: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Return successive values of x = (p * x + q) / (r * x + 1), starting from x = 0.

    Two steps compose into one of the same form, so recursively combining pairs of steps avoids a
    loop over the tokens.
    """
    if len(q) < 2:
        return q
    (p1, q1, r1), (p2, q2, r2) = (
        [c[half] for c in (p, q, r)] for half in np.s_[:-1:2, 1::2]
    )
    scale = 1 / (r2 * q1 + 1)
    composed = (
        (p2 * p1 + q2 * r1) * scale,
        (p2 * q1 + q2) * scale,
        (r2 * p1 + r1) * scale,
    )
    values = q.copy()
    values[1::2] = _solve_recurrence(*composed)
    previous = values[1:-1:2]
    values[2::2] = (p[2::2] * previous + q[2::2]) / (r[2::2] * previous + 1)
    return values


def minimise_lbfgs(objective: Objective, params: np.ndarray, steps: int) -> np.ndarray:
    """Minimise a convex function using L-BFGS with backtracking line search.

    `objective` must return the function's value and gradient.
    """
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(steps):
        step = -_compute_lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 4
        grad_delta = trial[1] - gradient
        if step @ grad_delta <= 1e-9:
            break
        history.append((step, grad_delta))
        params, (value, gradient) = params + step, trial
    return params


def _compute_lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / max(np.abs(gradient).max(), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - (grad_delta @ direction) / (step @ grad_delta)) * step
    return direction
