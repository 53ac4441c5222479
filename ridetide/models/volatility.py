"""GARCH models of forecast residuals (Bollerslev, 1986): a constant mean and an autoregressive conditional variance.

The likelihood is multimodal when the residuals include outages, so it is maximised by differential
evolution (Storn and Price, 1997), which evaluates the whole candidate population in one pass.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridetide.operators.per_series import Columns, to_single_row, per_series, vector
from ridetide.periods import Period

MAX_ORDER = 30

# Lower bound on the variance intercept, as a fraction of the residual variance.
MIN_OMEGA = 1e-6

POPULATION_SIZE = 96
GENERATIONS_PER_TERM = 25

_MODEL_SCHEMA = (
    "residual_variance double, mu double, omega double, alphas array<double>, betas array<double>,"
    " log_likelihood double, next_variance double"
)


def _apply_garch_recursion(arch_terms: np.ndarray, betas: np.ndarray) -> np.ndarray:
    """Compute `v[t] = arch_terms[t] + sum(betas[j - 1] * v[t - j])` over j = 1..q, with presample values of 1.

    The recursion is linear, so all time blocks are computed together from a zero state. Each is then corrected with
    the impulse responses to the previous block's final values. This takes about 2 * sqrt(n) steps for n hours.
    """
    (num_steps, num_candidates), q = arch_terms.shape, len(betas)
    block_size = max(q, math.isqrt(num_steps))
    num_blocks = math.ceil(num_steps / block_size)
    blocks = np.zeros((num_blocks + q, block_size, num_candidates))
    blocks.reshape(-1, num_candidates)[:num_steps] = arch_terms
    # The last `q` blocks compute the impulse responses: zero input and a one-hot initial state.
    states = [
        *np.eye(q, num_blocks + q, num_blocks)[:, :, None],
        *blocks.swapaxes(0, 1),
    ]
    for t in range(q, q + block_size):
        for j, beta in enumerate(betas, 1):
            states[t] += beta * states[t - j]
    previous_state = np.ones_like(betas)
    for block in blocks[:num_blocks]:
        for impulse_response, value in zip(blocks[num_blocks:], previous_state):
            block += impulse_response * value
        previous_state = block[-q:]
    return blocks.reshape(-1, num_candidates)[:num_steps]


class Garch(NamedTuple):
    """Candidate GARCH models for unit-variance residuals. The last axis indexes the candidates."""

    mu: np.ndarray
    omega: np.ndarray
    alphas: np.ndarray
    betas: np.ndarray

    @classmethod
    def at(cls, points: np.ndarray, arch_order: int) -> "Garch":
        """Map unit-cube points to valid models, with the finest resolution near the median and a persistence of 1."""
        raw_mu, raw_omega, *raw_terms = points
        remainder = np.cumprod(1 - np.sin(np.pi / 2 * np.array(raw_terms)) ** 2, axis=0)
        terms = -np.diff(remainder, axis=0, prepend=1) * (1 - 1e-12) + 0.0
        return cls(
            2 * (2 * raw_mu - 1) ** 3,
            MIN_OMEGA + 2 * raw_omega**4,
            terms[:arch_order],
            terms[arch_order:],
        )

    def variances(self, residuals: np.ndarray) -> np.ndarray:
        """Return each hour's conditional variance plus a one-step-ahead forecast. Presample terms are 1."""
        return self._variances_after(np.square(residuals[:, None] - self.mu))

    def _variances_after(self, squared_errors: np.ndarray) -> np.ndarray:
        arch_terms = np.tile(self.omega, (len(squared_errors) + 1, 1))
        for i, alpha in enumerate(self.alphas, 1):
            arch_terms[:i] += alpha
            arch_terms[i:] += alpha * squared_errors[: max(len(arch_terms) - i, 0)]
        return _apply_garch_recursion(arch_terms, self.betas)

    def log_likelihood(self, residuals: np.ndarray) -> np.ndarray:
        squared_errors = np.square(residuals[:, None] - self.mu)
        variances = self._variances_after(squared_errors)[:-1]
        squared_errors /= variances
        squared_errors += np.log(variances, out=variances)
        return -0.5 * (len(residuals) * np.log(2 * np.pi) + squared_errors.sum(axis=0))

    def bic(self, residuals: np.ndarray) -> np.ndarray:
        return (2 + len(self.alphas) + len(self.betas)) * np.log(
            len(residuals)
        ) - 2 * self.log_likelihood(residuals)


def _fit_max_likelihood(
    residuals: np.ndarray, arch_order: int, garch_order: int, seed: int
) -> Garch:
    rng = np.random.default_rng(seed)
    num_terms = arch_order + garch_order
    population = rng.random((2 + num_terms, POPULATION_SIZE))
    population[0, ::2] = 0.5
    fitness = Garch.at(population, arch_order).log_likelihood(residuals)
    for _ in range(GENERATIONS_PER_TERM * num_terms):
        base, sample_a, sample_b = (
            population[:, rng.permutation(POPULATION_SIZE)] for _ in range(3)
        )
        mutants = np.clip(
            base + rng.uniform(0.3, 0.9, POPULATION_SIZE) * (sample_a - sample_b), 0, 1
        )
        trials = np.where(rng.random(population.shape) < 0.9, mutants, population)
        trial_fitness = Garch.at(trials, arch_order).log_likelihood(residuals)
        population = np.where(trial_fitness > fitness, trials, population)
        fitness = np.maximum(trial_fitness, fitness)
    return Garch.at(population[:, [fitness.argmax()]], arch_order)


def fit_garch(
    errors: DataFrame,
    keys: Sequence[str],
    period: Period,
    orders: Sequence[tuple[int, int]] = ((1, 1),),
    seed: int = 42,
) -> DataFrame:
    """Fit a GARCH model to each series whose `residual` is complete and non-constant over `period`.

    `orders` lists (ARCH, GARCH) order pairs, and the one with the lowest BIC is selected. `mu` is a constant
    bias correction for the forecast, and `next_variance` is the error variance of the first hour after the period.
    """
    if not orders or not all(
        1 <= num_terms <= MAX_ORDER for order in orders for num_terms in order
    ):
        raise ValueError(
            f"At least one pair of orders is needed, each between 1 and {MAX_ORDER}"
        )

    def fit_series(table: pa.Table) -> Columns:
        residuals = vector(table, "residual")
        if len(residuals) < period.hours or np.ptp(residuals) == 0:
            return {}
        median = np.median(residuals)
        variance = residuals.var()
        scaled = (residuals - median) / np.sqrt(variance)
        model = min(
            (_fit_max_likelihood(scaled, *order, seed) for order in orders),
            key=lambda fit: fit.bic(scaled),
        )
        return to_single_row(
            residual_variance=variance,
            mu=median + model.mu[0] * np.sqrt(variance),
            omega=model.omega[0] * variance * (1 + 1e-9),
            alphas=model.alphas[:, 0],
            betas=model.betas[:, 0],
            log_likelihood=model.log_likelihood(scaled)[0]
            - len(scaled) * np.log(variance) / 2,
            next_variance=model.variances(scaled)[-1, 0] * variance,
        )

    residuals = errors.where(period.contains("timestamp_hour")).select(
        *keys, "timestamp_hour", "residual"
    )
    return per_series(residuals.dropna(), keys, fit_series, _MODEL_SCHEMA)
