"""Naive single-machine reference implementations for validating the Spark learners."""

import numpy as np

from fitmill.layouts import CARD_FEATURES


def matrix(df, columns):
    """Collect the given DataFrame columns into a NumPy float matrix."""
    return df.select(*columns).toArrow().to_pandas().to_numpy(float)


def card_matrix(df):
    values = matrix(df, [*CARD_FEATURES, "class"])
    return values[:, :-1], values[:, -1]


def log_losses(margins, labels):
    return np.logaddexp(0, np.where(labels == 1, -margins, margins))


def balanced_weights(labels, fraud_rate=None):
    positive_rate = labels.mean() if fraud_rate is None else fraud_rate
    return np.where(labels == 1, 1 - positive_rate, positive_rate)


def fraud_weights(labels):
    return np.where(labels == 1, (labels == 0).sum() / labels.sum(), 1)


def compute_optimal_loss(x, labels, weights, intercept=True):
    """Return the minimum weighted mean log loss, found with the damped Newton method."""
    x = x / np.maximum(np.abs(x).max(axis=0), 1e-300)
    x = np.column_stack([x, np.ones(len(x))]) if intercept else x
    weights, beta = weights / weights.sum(), np.zeros(x.shape[1])

    def loss(coefficients):
        return weights @ log_losses(x @ coefficients, labels)

    for _ in range(60):
        p = 0.5 + 0.5 * np.tanh(x @ beta / 2)
        hessian = (x.T * (weights * p * (1 - p))) @ x
        step = np.linalg.lstsq(hessian, x.T @ (weights * (p - labels)))[0]
        beta = min((beta - step / 2**halvings for halvings in range(8)), key=loss)
    return loss(beta)


def standardise_with_intercept(x):
    return np.column_stack(
        [(x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1), np.ones(len(x))]
    )


def fit_sequential_adam(
    x, labels, sample_weights, epochs=10, batch_size=1024, learning_rate=0.001
):
    """Fit logistic regression with standard Adam on shuffled mini-batches; return the coefficients."""
    rng = np.random.default_rng(1)
    coefficients, m, v = np.zeros((3, x.shape[1]))
    step = 0
    for _ in range(epochs):
        for batch in np.split(
            rng.permutation(len(x)), range(batch_size, len(x), batch_size)
        ):
            p = 1 / (1 + np.exp(-x[batch] @ coefficients))
            gradient = (
                x[batch].T @ (sample_weights[batch] * (p - labels[batch])) / len(batch)
            )
            step += 1
            m = 0.9 * m + 0.1 * gradient
            v = 0.999 * v + 0.001 * gradient**2
            denominator = np.sqrt(v / (1 - 0.999**step)) + 1e-8
            coefficients = (
                coefficients - learning_rate * m / (1 - 0.9**step) / denominator
            )
    return coefficients


def relative_loss_reduction(margins, x, labels, sample_weights):
    """Return the loss reduction from zero coefficients, relative to that of sequential Adam."""
    z = standardise_with_intercept(x)
    initial_loss, actual_loss, reference_loss = (
        (sample_weights * log_losses(model_margins, labels)).mean()
        for model_margins in (
            0 * margins,
            margins,
            z @ fit_sequential_adam(z, labels, sample_weights),
        )
    )
    return (initial_loss - actual_loss) / (initial_loss - reference_loss)


def pairwise_auc(margins, labels):
    differences = margins[labels == 1][:, None] - margins[labels == 0][None, :]
    return ((differences > 0) + (differences == 0) / 2).mean()


def sse(labels):
    return ((labels - labels.mean()) ** 2).sum() if len(labels) else 0.0


def split_sse(labels, left_mask):
    return sse(labels[left_mask]) + sse(labels[~left_mask])


def fit_reference_equal_width_tree(x, labels, params, node_no=1):
    """Return {node_no: (n_rows, mean, (feature, threshold) or None)} by exhaustive split search."""
    best_split, best_error = None, sse(labels) - 1e-9
    for feature, values in enumerate(x.T if node_no < 2 ** params.max_depth else ()):
        for k in range(1, params.num_bins):
            threshold = (
                values.min() + (values.max() - values.min()) / params.num_bins * k
            )
            left = values <= threshold
            error = split_sse(labels, left)
            if (
                min(left.sum(), (~left).sum()) >= params.min_samples
                and error < best_error
            ):
                best_split = (feature, threshold)
                best_error = error * (1 - 1e-13)
    nodes = {node_no: (len(labels), labels.mean(), best_split)}
    if best_split:
        left = x[:, best_split[0]] <= best_split[1]
        nodes |= fit_reference_equal_width_tree(
            x[left], labels[left], params, 2 * node_no
        )
        nodes |= fit_reference_equal_width_tree(
            x[~left], labels[~left], params, 2 * node_no + 1
        )
    return nodes


def quartile_tree_sse(x, labels, depth=2, thresholds=None):
    """Return the SSE of a greedy tree whose candidate splits are the global quartiles."""
    thresholds = (
        np.quantile(x, [0.25, 0.5, 0.75], axis=0) if thresholds is None else thresholds
    )
    if not depth:
        return sse(labels)
    masks = [
        x[:, feature] <= threshold
        for feature in range(x.shape[1])
        for threshold in thresholds[:, feature]
    ]
    left = min(masks, key=lambda mask: split_sse(labels, mask))
    return sum(
        quartile_tree_sse(x[mask], labels[mask], depth - 1, thresholds)
        for mask in (left, ~left)
    )
