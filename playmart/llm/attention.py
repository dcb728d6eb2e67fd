"""A small causal self-attention language model over ids, trained and applied in numpy.

Every id has an embedding. At each place of a window one attention head looks back
over the embeddings so far; what it gathers, together with the last two embeddings, is
the state from which the next id is predicted. That takes several small steps, from
coarse classes to the id itself: ids are the leaves of a binary tree in which
frequent ones lie high, and at each branch the state decides between its two sides.
The chances of all ids therefore add up to one without being computed.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

CONTEXT = 32
DEPTH = 16


class Tree(NamedTuple):
    """The way to each id: ``nodes[starts[i] : starts[i + 1]]``, and the side taken at each."""

    starts: np.ndarray
    nodes: np.ndarray
    sides: np.ndarray  # 1 or -1


def build_tree(counts: np.ndarray) -> tuple[Tree, np.ndarray]:
    """A Huffman tree over ids, and the log odds of each node's first side by ``counts`` alone."""
    many = len(counts)
    weights = [*(np.asarray(counts, float) + 0.5).tolist(), *[0.0] * (many - 1)]
    parent, side = np.zeros(2 * many - 1, np.int64), np.zeros(2 * many - 1, np.int8)
    odds = np.zeros(many - 1, np.float32)
    heap = [(w, i) for i, w in enumerate(weights[:many])]
    heapq.heapify(heap)
    for node in range(many - 1):
        (low, a), (high, b) = heapq.heappop(heap), heapq.heappop(heap)
        parent[[a, b]], side[[a, b]] = node, (1, -1)
        odds[node] = np.log(low / high)
        heapq.heappush(heap, (low + high, many + node))
    nodes, sides, sizes = [], [], np.zeros(many, np.int64)
    at = np.arange(many)
    open_ = np.ones(many, bool) if many > 1 else np.zeros(many, bool)
    while open_.any():
        which = np.flatnonzero(open_)
        nodes.append((which, parent[at[which]]))
        sides.append(side[at[which]])
        sizes[which] += 1
        at[which] = many + parent[at[which]]
        open_ = at != 2 * many - 2
    ids = np.concatenate([w for w, _ in nodes]) if nodes else np.zeros(0, np.int64)
    order = np.argsort(ids, kind="stable")
    flat = np.concatenate([n for _, n in nodes])[order] if nodes else ids
    return Tree(np.r_[0, np.cumsum(sizes)], flat, np.concatenate(sides)[order] if sides else np.zeros(0, np.int8)), odds


class Weights(NamedTuple):
    """What training changes; models of equal shape can be averaged."""

    embedding: np.ndarray  # (ids, depth)
    query: np.ndarray  # (depth, depth), as are the next four
    key: np.ndarray
    value: np.ndarray
    last: np.ndarray
    before: np.ndarray  # for the last embedding but one
    recent: np.ndarray  # (context,), by distance
    branch: np.ndarray  # (nodes, depth)
    odds: np.ndarray  # (nodes,)


def new_weights(odds: np.ndarray, seed: int = 3) -> Weights:
    """Untrained weights, which predict by ``odds`` alone."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, DEPTH**-0.5, shape).astype(np.float32)
    square = [draw(DEPTH, DEPTH) for _ in range(5)]
    return Weights(draw(len(odds) + 1, DEPTH), *square, np.zeros(CONTEXT, np.float32), np.zeros((len(odds), DEPTH), np.float32), odds.copy())


DISTANCE = np.arange(CONTEXT)[:, None] - np.arange(CONTEXT)
MASK = np.where(DISTANCE >= 0, 0, -np.inf).astype(np.float32)


def attend(w: Weights, seen: np.ndarray) -> tuple[np.ndarray, ...]:
    """Embeddings, queries, keys, values, attention and state at each place of stacked windows."""
    e = w.embedding[seen]
    q, k, v = e @ (w.query * DEPTH**-0.5), e @ w.key, e @ w.value
    score = q @ k.transpose(0, 2, 1)
    score += w.recent[np.maximum(DISTANCE, 0)] + MASK
    score -= score.max(axis=2, keepdims=True)
    a = np.exp(score, out=score)
    a /= a @ np.ones((CONTEXT, 1), a.dtype)
    state = a @ v + e @ w.last
    state[:, 1:] += e[:, :-1] @ w.before
    return e, q, k, v, a, state


def way(tree: Tree, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each step to the targets, which target it belongs to and its place in the tree's lists."""
    sizes = tree.starts[targets + 1] - tree.starts[targets]
    owner = np.repeat(np.arange(len(targets)), sizes)
    return owner, np.arange(len(owner)) + np.repeat(tree.starts[targets] - (np.cumsum(sizes) - sizes), sizes)


def log_chances(w: Weights, tree: Tree, state: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The log chance of each target in its state."""
    owner, step = way(tree, targets)
    node = tree.nodes[step]
    z = np.einsum("nd,nd->n", w.branch.take(node, axis=0), state.take(owner, axis=0))
    z += w.odds[node]
    z *= -tree.sides[step]
    # Beyond 60, log(1 + exp(z)) is z.
    return -np.bincount(owner, np.log(1 + np.exp(np.minimum(z, 60))) + np.maximum(z - 60, 0), len(targets))


def scatter(rows: np.ndarray, values: np.ndarray, many: int) -> np.ndarray:
    """Sum ``values`` (n, depth) by row."""
    at = rows[:, None] * values.shape[1] + np.arange(values.shape[1])
    return np.bincount(at.ravel(), values.ravel(), many * values.shape[1]).reshape(many, -1).astype(np.float32)


def gradients(w: Weights, tree: Tree, seen: np.ndarray, target: np.ndarray) -> Weights:
    """Gradients of the mean loss over stacked windows."""
    e, q, k, v, a, state = attend(w, seen)
    flat = state.reshape(-1, DEPTH)
    owner, step = way(tree, target.ravel())
    node, side = tree.nodes[step], tree.sides[step]
    branch, of_step = w.branch[node], flat[owner]
    z = (np.einsum("nd,nd->n", branch, of_step) + w.odds[node]) * side
    g = (-side / (1 + np.exp(np.minimum(z, 60))) / target.size).astype(np.float32)
    d_state = scatter(owner, g[:, None] * branch, len(flat)).reshape(state.shape)
    d_a = d_state @ v.transpose(0, 2, 1)
    d_v = a.transpose(0, 2, 1) @ d_state
    d_score = a * (d_a - (a * d_a).sum(axis=2, keepdims=True))
    d_q, d_k = d_score @ k, d_score.transpose(0, 2, 1) @ q
    scale = DEPTH**-0.5
    d_e = d_q @ (w.query.T * scale) + d_k @ w.key.T + d_v @ w.value.T + d_state @ w.last.T
    d_e[:, :-1] += d_state[:, 1:] @ w.before.T
    square = lambda d, e=e: e.reshape(-1, DEPTH).T @ d.reshape(-1, DEPTH)
    recent = np.bincount(np.maximum(DISTANCE, 0).ravel(), d_score.sum(axis=0).ravel(), CONTEXT)
    return Weights(
        scatter(seen.ravel(), d_e.reshape(-1, DEPTH), len(w.embedding)), square(d_q) * scale, square(d_k), square(d_v), square(d_state), square(d_state[:, 1:], e[:, :-1]),
        recent.astype(np.float32), scatter(node, g[:, None] * of_step, len(w.branch)), np.bincount(node, g, len(w.odds)).astype(np.float32),
    )


def used_part(w: Weights, tree: Tree, used: np.ndarray) -> tuple[Weights, Tree, np.ndarray]:
    """The rows of the weights that the ids in ``used`` need, a tree over these, and the nodes they pass."""
    owner, step = way(tree, used)
    nodes, renamed = np.unique(tree.nodes[step], return_inverse=True)
    part = Tree(np.r_[0, np.cumsum(np.bincount(owner, minlength=len(used)))], renamed, tree.sides[step])
    return w._replace(embedding=w.embedding[used], branch=w.branch[nodes], odds=w.odds[nodes]), part, nodes


def train(w: Weights, tree: Tree, windows: np.ndarray, rate: float = 0.05, batch: int = 64, epochs: int = 1, seed: int = 3) -> Weights:
    """Fit the weights to windows of ``CONTEXT + 1`` ids with Adam, at a falling rate."""
    whole, (used, windows) = Weights(*(x.copy() for x in w)), np.unique(windows, return_inverse=True)
    w, tree, nodes = used_part(whole, tree, used)
    windows = windows.reshape(-1, CONTEXT + 1)
    means, squares = [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w]
    random, steps = np.random.default_rng(seed), epochs * -(-len(windows) // batch)
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for at in range(0, len(order), batch):
            some = windows[order[at : at + batch]]
            step += 1
            now = rate * (1 - (step - 1) / steps)
            for x, grad, mean, square in zip(w, gradients(w, tree, some[:, :-1], some[:, 1:]), means, squares, strict=True):
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                x -= now * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    whole.embedding[used], whole.branch[nodes], whole.odds[nodes] = w.embedding, w.branch, w.odds
    return w._replace(embedding=whole.embedding, branch=whole.branch, odds=whole.odds)


def score(w: Weights, tree: Tree, texts: list[np.ndarray], stride: int = 3 * CONTEXT // 4) -> np.ndarray:
    """The log10 probability of each text's ids and its end, the last id.

    Windows overlap; each id counts in the one that sees most of what precedes it.
    """
    end = len(w.embedding) - 1
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    line = np.concatenate([[end], *[x for t in texts for x in (t, [end])], np.full(CONTEXT, end)]).astype(np.int64)
    count = 1 + np.maximum(0, -(-(sizes - CONTEXT) // stride))
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    text = np.repeat(np.arange(len(texts)), count)
    start = (np.cumsum(sizes) - sizes)[text] + number * stride
    left = sizes[text] - number * stride
    place = np.arange(CONTEXT)
    total = np.zeros(len(texts))
    for at in range(0, len(start), 128):
        part = slice(at, at + 128)
        window = line[start[part, None] + np.arange(CONTEXT + 1)]
        counted = (place < left[part, None]) & ((place >= CONTEXT - stride) | (number[part, None] == 0))
        state = attend(w, window[:, :-1])[-1][counted]
        chance = log_chances(w, tree, state, window[:, 1:][counted])
        total += np.bincount(np.repeat(text[part], counted.sum(axis=1)), chance, len(texts))
    return total / np.log(10)
