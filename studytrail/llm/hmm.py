"""Scaled forward-backward algorithm for a hidden Markov model (Rabiner, 1989).

Sequences are batched longest first, so each time step is a single small matrix product.
A model and its expected counts share a layout with one column per state: row 0 is the initial
distribution, followed by one transition row per source state, then one emission row per symbol.
"""

from collections.abc import Iterator

import numpy as np

from studytrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

_INITIAL_SELF_TRANSITION_PROB = 0.999


def split_parameters(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return views of the start, transition and emission rows of a model or its counts."""
    n_states = params.shape[1]
    return params[0], params[1 : 1 + n_states], params[1 + n_states :]


def initialize_model(frequencies: np.ndarray, n_states: int, seed: int) -> np.ndarray:
    """Initialize a model with sticky transitions and randomly perturbed symbol frequencies."""
    noise = np.random.default_rng(seed).lognormal(0, 0.5, (len(frequencies), n_states))
    emissions = frequencies[:, None] * noise
    transitions = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states
    )
    return np.vstack(
        [
            np.full(n_states, 1 / n_states),
            transitions,
            emissions / emissions.sum(axis=0),
        ]
    )


def reestimate(counts: np.ndarray, pseudo_counts: np.ndarray) -> np.ndarray:
    """Run the Baum-Welch M-step, splitting each symbol's pseudo-count by state occupancy."""
    starts, transitions, emissions = split_parameters(counts)
    occupancy = emissions.sum(axis=0) + 1
    starts = starts + 0.5
    transitions = transitions + 0.5
    emissions = emissions + np.outer(pseudo_counts, occupancy / occupancy.sum())
    return np.vstack(
        [
            starts / starts.sum(),
            transitions / transitions.sum(axis=1, keepdims=True),
            emissions / emissions.sum(axis=0),
        ]
    )


def _forward(
    model: np.ndarray, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Run the forward pass over non-empty sequences sorted by descending length.

    Each step yields, for the sequences still active, the observed symbols, the prior and posterior
    state distributions, and each symbol's probability given the preceding ones. That probability
    is the scaling factor that prevents underflow.
    """
    initial, transitions, emissions = split_parameters(model)
    ones = np.ones(len(initial))
    prior = np.tile(initial, (len(starts), 1))
    for step, n_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
    ):
        observed = symbols[step:].take(starts[:n_active])
        posterior = emissions.take(observed, axis=0)
        posterior *= prior[:n_active]
        scale = posterior.dot(ones)
        posterior /= scale[:, None]
        yield observed, prior[:n_active], posterior, scale
        prior = posterior.dot(transitions)


def log10_likelihoods(
    model: np.ndarray, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each concatenated sequence's exact log10 likelihood over all state paths."""
    order = np.argsort(-lengths)
    starts = np.cumsum(lengths) - lengths
    totals = np.zeros(len(lengths))
    for *_, scale in _forward(model, symbols, starts[order], lengths[order]):
        totals[: len(scale)] += np.log10(scale)
    return totals[np.argsort(order)]


def add_expected_counts(
    counts: np.ndarray, model: np.ndarray, symbols: np.ndarray, lengths: np.ndarray
) -> None:
    """Add the sequences' expected start, transition and emission counts to `counts` (E-step)."""
    order = np.argsort(-lengths)
    starts = np.cumsum(lengths) - lengths
    observed, priors, posteriors, _ = zip(
        *_forward(model, symbols, starts[order], lengths[order])
    )

    # The backward pass converts filtered posteriors to smoothed posteriors in place.
    transitions = split_parameters(model)[1]
    transition_weights = np.zeros_like(transitions)
    for step in range(len(posteriors) - 1, 0, -1):
        posterior_ratio = posteriors[step] / priors[step]
        prev_posterior = posteriors[step - 1][: len(posterior_ratio)]
        transition_weights += prev_posterior.T.dot(posterior_ratio)
        prev_posterior *= posterior_ratio.dot(transitions.T)

    start_counts, transition_counts, emission_counts = split_parameters(counts)
    start_counts += posteriors[0].sum(axis=0)
    transition_counts += transition_weights * transitions
    emitted = np.concatenate(observed, dtype=np.intp)
    for state, state_probs in enumerate(np.concatenate(posteriors).T):
        emission_counts[:, state] += np.bincount(
            emitted, state_probs, len(emission_counts)
        )
