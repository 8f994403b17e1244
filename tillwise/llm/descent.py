"""Loss minimisation with as few evaluations as possible, since each one runs a Spark job."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 20
_SUFFICIENT_DECREASE = 1e-4


def minimise(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    lower_bounds: np.ndarray,
    tolerance: float = 1e-5,
    max_evaluations: int = 200,
) -> np.ndarray:
    """Minimise a smooth convex loss subject to `lower_bounds`, using projected L-BFGS.

    Converges when the relative loss reduction of a full step is at most `tolerance`.
    """
    x, (loss, grad) = x0, loss_and_grad(x0)
    history = deque(maxlen=_HISTORY_SIZE)
    step_size = 1.0
    for _ in range(max_evaluations):
        is_free = (x > lower_bounds) | (grad < 0)
        new_x = np.maximum(
            x - step_size * _step(grad * is_free, history, is_free), lower_bounds
        )
        new_loss, new_grad = loss_and_grad(new_x)
        if new_loss > loss + _SUFFICIENT_DECREASE * min(grad @ (new_x - x), 0):
            step_size /= 4
            continue
        if step_size == 1 and loss - new_loss <= tolerance * loss:
            return new_x
        history.append((new_x - x, new_grad - grad))
        x = new_x
        loss = new_loss
        grad = new_grad
        step_size = 1.0
    return x


def _step(grad: np.ndarray, history: deque, is_free: np.ndarray) -> np.ndarray:
    """Apply the free parameters' approximate inverse Hessian to `grad` (two-loop recursion)."""
    pairs = [
        (delta_x * is_free, delta_grad * is_free) for delta_x, delta_grad in history
    ]
    pairs = [
        (delta_x, delta_grad, curvature)
        for delta_x, delta_grad in pairs
        if (curvature := delta_x @ delta_grad) > 0
    ]
    if not pairs:
        return grad / max(np.linalg.norm(grad), 1)
    step, alphas = grad, []
    for delta_x, delta_grad, curvature in reversed(pairs):
        alphas.append(delta_x @ step / curvature)
        step = step - alphas[-1] * delta_grad
    step = step * pairs[-1][2] / (pairs[-1][1] @ pairs[-1][1])
    for delta_x, delta_grad, curvature in pairs:
        step = step + (alphas.pop() - delta_grad @ step / curvature) * delta_x
    return step
