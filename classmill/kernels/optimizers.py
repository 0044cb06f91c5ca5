"""In-place optimizer steps on a flat weight vector, using each optimizer's standard hyperparameters.

`moments` holds the two moment estimates an optimizer may need, and `step` is 1-based. Both `gradient` and
`scratch`, an optional buffer of the same length, are used as scratch space and may be overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

EPSILON = 1e-7

Vector = np.ndarray
Moments = Sequence[Vector]
ScratchBuffer = Vector | None


def adam(
    weights: Vector,
    gradient: Vector,
    moments: Moments,
    rate: float,
    step: int,
    scratch: ScratchBuffer = None,
) -> None:
    """Apply an Adam update using bias-corrected first and second moment estimates (Kingma and Ba 2015)."""
    first_moment, second_moment = moments
    first_moment *= 0.9
    first_moment += np.multiply(gradient, 0.1, scratch)
    _update_second_moment(second_moment, gradient, 0.999)
    np.sqrt(second_moment, out=gradient)
    gradient += EPSILON
    np.divide(first_moment, gradient, out=gradient)
    gradient *= rate * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
    weights -= gradient


def rmsprop(
    weights: Vector,
    gradient: Vector,
    moments: Moments,
    rate: float,
    step: int,
    scratch: ScratchBuffer = None,
) -> None:
    """Apply an RMSprop update, dividing the gradient by its moving root mean square."""
    update = np.multiply(gradient, rate, scratch)
    _update_second_moment(moments[1], gradient, 0.9)
    update /= np.sqrt(np.add(moments[1], EPSILON, gradient), gradient)
    weights -= update


def adagrad(
    weights: Vector,
    gradient: Vector,
    moments: Moments,
    rate: float,
    step: int,
    scratch: ScratchBuffer = None,
) -> None:
    """Apply an Adagrad update, with an initial value of 0.1 for the sum of squared gradients."""
    accumulator = moments[1]
    accumulator += np.multiply(gradient, gradient, scratch)
    gradient *= rate
    gradient /= np.sqrt(np.add(accumulator, 0.1 + EPSILON, scratch), scratch)
    weights -= gradient


def sgd(
    weights: Vector,
    gradient: Vector,
    moments: Moments,
    rate: float,
    step: int,
    scratch: ScratchBuffer = None,
) -> None:
    """Apply an SGD update with momentum 0.9."""
    velocity = moments[0]
    velocity *= 0.9
    velocity -= np.multiply(gradient, rate, scratch)
    weights += velocity


def _update_second_moment(
    second_moment: np.ndarray, gradient: np.ndarray, decay: float
) -> None:
    gradient *= gradient
    gradient *= 1 - decay
    second_moment *= decay
    second_moment += gradient


OPTIMIZERS = {
    optimizer.__name__: optimizer for optimizer in (adam, rmsprop, adagrad, sgd)
}
