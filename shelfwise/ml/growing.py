"""What tasks do to grow and read trees over a batch or a node of rows; apart, so that tasks load little."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrix(features) -> np.ndarray:
    """A column of feature arrays as one matrix."""
    return np.asarray(pc.list_flatten(features), np.float32).reshape(len(features), -1)


def chunks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in larger ones of at least ``rows`` each, but for the last."""
    held, n = [], 0
    for batch in batches:
        if len(batch):
            held.append(batch)
            n += len(batch)
        if n >= rows:
            yield pa.concat_batches(held)
            held, n = [], 0
    if held:
        yield pa.concat_batches(held)


def pack(values: np.ndarray) -> bytes:
    """The bytes of ``values``: the first byte of each row, then the second and so on, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpack(packs: Iterable[pa.BinaryScalar], kind: type, width: int = 1) -> np.ndarray:
    """The values of all ``packs`` one after the other, as rows if they have a ``width``."""
    row = np.dtype(kind).itemsize * width
    rows = np.concatenate([np.ascontiguousarray(np.frombuffer(p.as_buffer(), np.uint8).reshape(row, -1).T).view(kind) for p in packs])
    return rows if width > 1 else rows.ravel()


def sorted_parts(part: np.ndarray, rows: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Each part that occurs with its ``rows``."""
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    return list(zip(found.tolist(), np.split(rows[order], starts[1:])))


def descend(feature: np.ndarray, threshold: np.ndarray, child: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The last node that each row of ``x`` reaches: values up to the threshold go to the first child, others to the second."""
    at, moving = np.zeros(len(x), np.int64), np.arange(len(x))
    while len(moving := moving[feature[at[moving]] >= 0]):
        node = at[moving]
        at[moving] = child[node] + (x[moving, feature[node]] > threshold[node])
    return at


def best_feature(gains: np.ndarray, tried: int, luck: np.random.Generator) -> np.ndarray:
    """The feature with the largest of ``gains`` (feature by node) among ``tried`` random ones that can split the node; -1 if none can."""
    if tried < len(gains):
        order = np.where(gains > -np.inf, luck.random(gains.shape), np.inf)
        gains = np.where(order <= np.partition(order, tried - 1, axis=0)[tried - 1], gains, -np.inf)
    return np.where(gains.max(axis=0) > -np.inf, gains.argmax(axis=0), -1)


# Codes of a node for each of its rows up to which counting by code beats sorting.
CODES_PER_ROW = 4


def best_cuts(code: np.ndarray, sizes: np.ndarray, weight: np.ndarray, node: np.ndarray, drawn: np.ndarray, off: np.ndarray, leaf_rows: int) -> tuple:
    """``node, gain, low, high`` of each node's best cut by one feature, between the codes ``low`` and ``high``; only nodes that it can split.

    Rows stand by ``node``, which has codes below ``sizes`` and rows of ``weight`` in all, and ``off`` adds up to 0 in each.
    Rows of equal code are added up first: by counting if nodes have few codes for their rows, or else by sorting.
    """
    base, before = np.cumsum(sizes) - sizes, np.cumsum(weight) - weight
    cells, cell = int(sizes.sum()), base.take(node) + code
    if cells <= CODES_PER_ROW * len(node):
        counts = np.bincount(cell, drawn, cells)
        held = np.flatnonzero(counts)
        counts, sums, of = counts[held], np.bincount(cell, off, cells)[held], np.repeat(np.arange(len(sizes)), sizes)[held]
    else:
        bits = len(node).bit_length()
        if cells.bit_length() + bits < 63:  # numbers sort much faster than their places
            held = np.sort(cell << bits | np.arange(len(node)))
            order, held = held & ((1 << bits) - 1), held >> bits
        else:
            order = np.argsort(cell, kind="stable")
            held = cell[order]
        counts, sums, of = drawn.take(order), off.take(order), node  # sorting leaves each node's rows in their stretch
        heads = np.flatnonzero(np.append(True, held[1:] != held[:-1]))
        if len(heads) < len(held):
            counts, sums, held, of = np.add.reduceat(counts, heads), np.add.reduceat(sums, heads), held[heads], of[heads]
    total = weight.take(of)
    left = np.cumsum(counts) - before.take(of)
    right = total - left
    spots = np.flatnonzero(np.minimum(left, right) >= leaf_rows)
    if not len(spots):
        return spots, np.zeros(0), spots, spots
    of, shift = of.take(spots), np.cumsum(sums).take(spots)
    gain = shift * shift * (total / np.maximum(left * right, 1)).take(spots)
    first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
    most = np.maximum.reduceat(gain, first)
    best = np.flatnonzero(gain == np.repeat(most, np.diff(first, append=len(of))))
    best = best[np.append(True, of[best[1:]] != of[best[:-1]])]
    at, of = spots[best], of[best]
    return of, most, held[at] - base[of], held[at + 1] - base[of]


def grow(x: np.ndarray, y: np.ndarray, drawn: np.ndarray, tried: int, leaf_rows: int, luck: np.random.Generator) -> tuple:
    """``feature, threshold, child, value`` of the nodes of a full tree over some rows, each drawn so many times.

    All nodes of a level are split at once. Each looks at its features in turn, in random order if not all are
    ``tried``, until it has tried enough that can split it.
    """
    values, codes = [], np.empty(x.size, np.int32)  # by feature
    for f, column in enumerate(x.T):
        found, codes[f * len(x) : (f + 1) * len(x)] = np.unique(column, return_inverse=True)
        values.append(found)
    kinds = np.array([len(v) for v in values])
    starts_of, values = np.cumsum(kinds) - kinds, np.concatenate(values)
    rows, node, levels, above, count = np.arange(len(y)), np.zeros(len(y), np.int64), [], 0, 1
    while count:
        weights, labels = drawn[rows], y[rows]
        starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        weight = np.bincount(node, weights, count)
        mean = np.bincount(node, weights * labels, count) / weight
        low, high = np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)
        off = weights * (labels - mean[node])
        feature, threshold, most = np.full(count, -1), np.zeros(count, np.float32), np.full(count, -np.inf)
        turns = luck.random((len(kinds), count)).argsort(axis=0) if tried < len(kinds) else np.repeat(np.arange(len(kinds))[:, None], count, axis=1)
        more = np.where(low < high, tried, 0)
        looking = rows, node, weights, off
        for turn, choice in enumerate(turns):
            if (more[weight > 0] <= 0).any():
                weight = np.where(more > 0, weight, 0)
                still = (more > 0)[looking[1]]
                looking = tuple(column[still] for column in looking)
            if not len(looking[0]):
                break
            at = looking[0] + (choice * len(y)).take(looking[1]) if tried < len(kinds) else looking[0] + turn * len(y)
            of, gain, under, over = best_cuts(codes.take(at), np.where(weight > 0, kinds[choice], 0), weight, *looking[1:], leaf_rows)
            more[of] -= 1
            better = gain > most[of]
            of, under, over = of[better], under[better], over[better]
            most[of], feature[of] = gain[better], choice[of]
            under, over = values[starts_of[choice[of]] + under], values[starts_of[choice[of]] + over]
            middle = (under + over) / 2
            threshold[of] = np.where(middle < over, middle, under)
        split = feature >= 0
        place = 2 * (np.cumsum(split) - 1)
        levels.append((feature, threshold, np.where(split, above + count + place, -1), np.where(low < high, mean, low)))
        # Rows of nodes that are split move to the next level, where they stand by node again.
        kept = split[node]
        rows, node = rows[kept], node[kept]
        second = x[rows, feature[node]] > threshold[node]
        node = place[node] + second
        above, count = above + count, 2 * int(split.sum())
        stretches = np.repeat(np.arange(count) % 2 == 1, np.bincount(node, minlength=count))
        order = np.empty(len(rows), np.int64)
        order[~stretches], order[stretches] = np.flatnonzero(~second), np.flatnonzero(second)
        rows, node = rows[order], node[order]
    return tuple(np.concatenate(column) for column in zip(*levels))


def draws(tree: int, rows: np.ndarray, bootstrap: bool, seed: int) -> np.ndarray:
    """How often each row of a batch is drawn for ``tree``; the same whenever the batch is read."""
    return np.random.default_rng([seed, tree, int(rows[0])]).poisson(1.0, len(rows)) if bootstrap else np.ones(len(rows), np.int64)


def parts_table(parts: list) -> pa.Table:
    types = (pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.float32()), pa.list_(pa.int32()), pa.list_(pa.float64()))
    names = ("tree", "part", "feature", "threshold", "child", "value")
    return pa.table({name: pa.array(column, kind) for name, column, kind in zip(names, zip(*parts), types)})
