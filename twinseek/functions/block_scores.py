"""Cosines of many requests with many stored vectors, a block at a time.

The requests of a batch are held in every task, by tag. For each tag in a
block of stored vectors, the vectors that carry it are multiplied with its
requests: buckets that many of them have as dense matrices, the others product
by product. No posting leaves the task.

When only each request's best rows are wanted, most pairs are ruled out by a
bound. The buckets are dealt to a fixed number of cells, and each vector is
reduced to its norms in these cells. The product of two such rows is never below
the cosine of their vectors, and one matrix product gives it for many pairs. Only
pairs whose bound passes the best scores found so far are multiplied in full.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Functions here run in Python workers; shipping them by value lets them run
# where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Products and pairs held at a time.
MOST_PRODUCTS = 1 << 22

# Most stored vectors multiplied at a time.
MOST_DOCS = 1024

# One product by itself takes about as long as so many cells of a matrix product.
DENSE_GAIN = 150

# Scores that differ by more keep their order when they are rounded.
ROUNDING = 2e-6

# Cells that buckets are dealt to for bounds. The commonest buckets have half of them for themselves.
CELLS = 2048

# Error of a bound that comes from its single precision, at most.
BOUND_ERROR = 1e-5

# Stored vectors whose bounds are held at a time: at first, and at most.
FIRST_DOCS, BOUND_DOCS = 1 << 10, 1 << 14

# Pairs of a tag below which they are multiplied in full at once.
FEW_PAIRS = 128


def spans(begin: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The places begin, begin + 1, ... of several runs of length n, joined."""
    return np.repeat(begin - np.cumsum(n) + n, n) + np.arange(int(n.sum()))


def cuts(sizes: np.ndarray, most: int | None = None) -> Iterator[tuple[int, int]]:
    """Ranges of neighbours whose sizes add up to about ``most``."""
    most = most or MOST_PRODUCTS
    ends = np.cumsum(sizes)
    begin = 0
    while begin < len(sizes):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + most, "right")))
        yield begin, end
        begin = end


def cell_norms(row: np.ndarray, cell: np.ndarray, weight: np.ndarray, n_rows: int) -> np.ndarray:
    """The norm of each row's weights in each cell; ``row`` ascends."""
    out = np.empty((n_rows, CELLS), np.float32)
    for begin in range(0, n_rows, MOST_DOCS):
        end = min(begin + MOST_DOCS, n_rows)
        own = slice(*np.searchsorted(row, [begin, end]))
        sums = np.bincount((row[own] - begin) * CELLS + cell[own], weight[own] ** 2, (end - begin) * CELLS)
        out[begin:end] = np.sqrt(sums).reshape(-1, CELLS)
    return out


def rounded(scores: np.ndarray, decimals: int = 6) -> np.ndarray:
    """Scores in whole units of the last decimal, rounded as SQL's ``round`` does."""
    scaled = scores * 10.0 ** decimals
    out = np.floor(scaled + 0.5)
    for i in np.flatnonzero(np.abs(scaled - np.floor(scaled) - 0.5) < 1e-6):
        out[i] = float(Decimal(repr(float(scores[i]))).scaleb(decimals).quantize(Decimal(1), ROUND_HALF_UP))
    return out


class RequestBatch:
    """Request vectors, grouped by tag. The arguments have an entry per request.

    A request is held once for each of its tags. It is sent to the tasks only
    once, and they group the requests themselves.
    """

    def __init__(self, jobs: pa.Array, tags: list | pa.ListArray, indices: list | pa.ListArray, values: list | pa.ListArray, norms: np.ndarray):
        tags, indices, values = (x if isinstance(x, pa.Array) else pa.array(x, pa.list_(kind)) for x, kind in (
            (tags, pa.string()), (indices, pa.int32()), (values, pa.float64())))
        self.sent = jobs, tags, indices, values, norms
        self.jobs, self.norms = jobs, norms
        self.n_tags = pc.list_value_length(tags).to_numpy()
        self.tags = tags.flatten().unique()

    def __reduce__(self):
        return RequestBatch, self.sent

    @cached_property
    def by_tag(self) -> list[tuple]:
        """For each tag, its requests with their postings by bucket."""
        _, tags, indices, values, _ = self.sent
        names = tags.flatten()
        owner = np.repeat(np.arange(len(tags)), self.n_tags)
        place = pc.index_in(names, value_set=self.tags).to_numpy() if len(names) else np.empty(0, np.int64)
        first = np.cumsum(np.append(0, self.n_tags))
        lengths = pc.list_value_length(indices).to_numpy()
        starts = np.cumsum(np.append(0, lengths))
        all_buckets, all_weights = indices.flatten().to_numpy(), values.flatten().to_numpy()
        by_place = np.argsort(place, kind="stable")
        edges = np.searchsorted(place[by_place], np.arange(len(self.tags) + 1))
        groups = []
        for t in range(len(self.tags)):
            own = np.unique(owner[by_place[edges[t]:edges[t + 1]]])
            at = spans(starts[own], lengths[own])
            bucket, weight = all_buckets[at].astype(np.int64), all_weights[at]
            request = np.repeat(np.arange(len(own)), lengths[own])
            order = np.argsort(bucket, kind="stable")
            known, begin = np.unique(bucket[order], return_index=True)
            # The requests that have another tag as well, by that tag.
            row, other = np.repeat(np.arange(len(own)), self.n_tags[own]), place[spans(first[own], self.n_tags[own])]
            by_other = np.argsort(other, kind="stable")
            found, at = np.unique(other[by_other], return_index=True)
            others = [(u, rows) for u, rows in zip(found.tolist(), np.split(row[by_other], at[1:])) if u != t]
            groups.append((own, known, np.append(begin, len(order)), request[order], weight[order], others))
        return groups

    @cached_property
    def bounds(self) -> RequestBounds:
        return RequestBounds(self)

    def at_first_tag(self, tag: pa.Array, tags: pa.ListArray) -> pa.Array:
        """Whether each ``tag`` is the first of its vector's ``tags`` that a request has."""
        asked = pc.index_in(tags.flatten(), value_set=self.tags)
        here = np.flatnonzero(asked.is_valid().to_numpy(zero_copy_only=False))
        owner, first = np.unique(np.repeat(np.arange(len(tags)), pc.list_value_length(tags).to_numpy())[here], return_index=True)
        place = np.full(len(tags), -1)
        place[owner] = asked.take(pa.array(here[first])).to_numpy()
        return pa.array(place == pc.index_in(tag, value_set=self.tags).fill_null(-2).to_numpy())

    def scores(self, tags: pa.ListArray, buckets: pa.ListArray, weights: pa.ListArray, norms: np.ndarray,
               every_tag: bool, k: int | None = None, floor: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
        """doc, request, shared buckets, dot and cosine of each pair with a
        positive dot that shares a tag or, with ``every_tag``, all tags of the
        request. Docs are places in the block. With ``k``, pairs that are not
        among a request's k best may be left out; ``floor`` has a score that k
        pairs of each request are known to reach, and is raised here."""
        if k is not None:
            yield from self.bounds.best(tags, buckets, weights, norms, every_tag, k, floor)
            return
        first = np.cumsum(np.append(0, pc.list_value_length(buckets).to_numpy()))
        bucket, weight = (x.flatten().to_numpy().astype(kind) for x, kind in ((buckets, np.int64), (weights, np.float64)))
        place = pc.index_in(tags.flatten(), value_set=self.tags)
        doc = np.repeat(np.arange(len(norms)), pc.list_value_length(tags).to_numpy())[place.is_valid().to_numpy(zero_copy_only=False)]
        place, doc = np.divmod(np.unique(place.drop_null().to_numpy().astype(np.int64) * len(norms) + doc), max(len(norms), 1))
        edge = np.searchsorted(place, np.arange(len(self.by_tag) + 1))
        carries = np.zeros(len(norms), bool)
        for t in np.unique(place):
            own, known, *postings, others = self.by_tag[t]
            if not len(known):
                continue
            step = max(1, min(MOST_DOCS, MOST_PRODUCTS // len(own)))
            for begin in range(edge[t], edge[t + 1], step):
                docs = doc[begin:min(begin + step, edge[t + 1])]
                n = first[docs + 1] - first[docs]
                at = spans(first[docs], n)
                sums = PairSums(known, *postings, len(own), bucket[at], np.repeat(np.arange(len(docs)), n), weight[at], len(docs))
                dots = sums.dots()
                # A pair counts at the first tag that it shares.
                for u, rows in others:
                    if u > t and not every_tag:
                        break
                    if u < t and every_tag:
                        dots[rows] = 0
                        continue
                    with_other = doc[edge[u]:edge[u + 1]]
                    carries[with_other] = True
                    dots[rows] *= carries[docs] == every_tag
                    carries[with_other] = False
                request, at = np.nonzero(dots > 0)
                if len(request):
                    dot = dots[request, at]
                    yield (docs[at], own[request], sums.shared()[request, at], dot,
                           dot / (norms[docs[at]] * self.norms[own[request]]))


class RequestBounds:
    """The requests of a batch with what bounds their cosines."""

    def __init__(self, batch: RequestBatch):
        _, tags, indices, values, self.norms = batch.sent
        self.tags, self.n_tags = batch.tags, batch.n_tags
        self.n = pc.list_value_length(indices).to_numpy().astype(np.int64)
        self.first = np.cumsum(self.n) - self.n
        owner = np.repeat(np.arange(len(self.n)), self.n)
        known, self.bucket, many = np.unique(indices.flatten().to_numpy(), return_inverse=True, return_counts=True)
        self.weight = values.flatten().to_numpy()
        # Each bucket's place among those of the requests, -1 for others.
        self.place = np.full(int(known[-1]) + 2 if len(known) else 1, -1, np.int32)
        self.place[known] = np.arange(len(known))
        rank = np.empty(len(known), np.int64)
        rank[np.argsort(-many, kind="stable")] = np.arange(len(known))
        self.cell = np.where(rank < CELLS // 2, rank, CELLS // 2 + rank % (CELLS // 2))
        self.rows = cell_norms(owner, self.cell[self.bucket], self.weight / self.norms[owner], len(self.n))
        # Places of each request's tags, and the requests of each tag.
        self.tag = pc.index_in(tags.flatten(), value_set=self.tags).to_numpy().astype(np.int64)
        self.first_tag = np.cumsum(self.n_tags) - self.n_tags
        asked = np.unique(self.tag * len(self.n) + np.repeat(np.arange(len(self.n)), self.n_tags))
        self.asked_tag, self.asked = np.divmod(asked, max(len(self.n), 1))
        # The first posting of each request in each cell, and the next one after each posting.
        self.head = np.full((len(self.n), CELLS), -1, np.int32)
        self.next = np.full(len(owner), -1, np.int32)
        at = owner * CELLS + self.cell[self.bucket]
        order = np.argsort(at, kind="stable")
        again = np.flatnonzero(np.diff(at[order]) == 0)
        self.next[order[again]] = order[again + 1]
        self.head.ravel()[at[order[::-1]]] = order[::-1]

    def best(self, tags: pa.ListArray, buckets: pa.ListArray, weights: pa.ListArray, norms: np.ndarray,
             every_tag: bool, k: int, floor: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """As ``RequestBatch.scores`` with ``k``."""
        size = max(len(norms), 1)
        bucket = self.place[np.minimum(buckets.flatten().to_numpy(), len(self.place) - 1)]
        here = bucket >= 0
        owner = np.repeat(np.arange(len(norms)), pc.list_value_length(buckets).to_numpy())[here]
        docs = Docs(owner, bucket[here], self.cell[bucket[here]], weights.flatten().to_numpy()[here].astype(np.float64), norms)
        rows = cell_norms(owner, docs.cell, docs.weight / norms[owner], len(norms))
        place = pc.index_in(tags.flatten(), value_set=self.tags)
        carrier = np.repeat(np.arange(len(norms)), pc.list_value_length(tags).to_numpy())[place.is_valid().to_numpy(zero_copy_only=False)]
        carried = np.unique(place.drop_null().to_numpy().astype(np.int64) * size + carrier)
        place, doc = np.divmod(carried, size)
        edge = np.searchsorted(place, np.arange(len(self.tags) + 1))
        # Requests for several tags at once are looked up by their rarest one.
        alone = self.n_tags[self.asked] == 1 if every_tag else np.ones(len(self.asked), bool)
        asked = self.asked[alone]
        asked_edge = np.searchsorted(self.asked_tag[alone], np.arange(len(self.tags) + 1))
        n_docs, n_asked = np.diff(edge), np.diff(asked_edge)
        few = n_docs * n_asked < FEW_PAIRS

        def pairs() -> Iterator[np.ndarray]:
            if every_tag:
                yield from self._of_all_tags(carried, doc, edge, size)
            at = np.flatnonzero(few[place])
            for i, j in cuts(n_asked[place[at]], MOST_PRODUCTS // 4):
                own = at[i:j]
                yield asked[spans(asked_edge[place[own]], n_asked[place[own]])] * size + np.repeat(doc[own], n_asked[place[own]])
            for t in np.flatnonzero(~few):
                own = asked[asked_edge[t]:asked_edge[t + 1]]
                for i, j in cuts(np.full(len(own), min(n_docs[t], MOST_DOCS))):
                    yield from self._near(own[i:j], doc[edge[t]:edge[t + 1]], rows, docs, k, floor, size)

        # A pair that shares several tags is found for each.
        done, found = np.empty(0, np.int64), []
        for more in chain(pairs(), [None]):
            if more is not None:
                found.append(more)
            if not found or more is not None and sum(map(len, found)) < MOST_PRODUCTS // 4:
                continue
            new = np.sort(np.concatenate(found))
            new = new[np.diff(new, prepend=-1) != 0]
            if len(done):
                new = new[done[np.minimum(np.searchsorted(done, new), len(done) - 1)] != new]
            done, found = np.sort(np.append(done, new)) if more is not None else done, []
            request, at = np.divmod(new, size)
            shared, dot, score = self._scores(request, at, docs)
            live = (dot > 0) & (score > floor[request] - ROUNDING)
            if live.any():
                yield at[live], request[live], shared[live], dot[live], score[live]

    def _near(self, own: np.ndarray, carriers: np.ndarray, rows: np.ndarray, docs: Docs, k: int, floor: np.ndarray,
              size: int) -> Iterator[np.ndarray]:
        """Pairs of requests and the docs of their tag whose bound passes the floor."""
        left = self.rows[own]
        for begin in range(0, len(carriers), MOST_DOCS):
            at = carriers[begin:begin + MOST_DOCS]
            bound = left @ rows[at].T
            live = bound > np.maximum(floor[own] - ROUNDING - BOUND_ERROR, 0)[:, None]
            many = np.flatnonzero(np.count_nonzero(live, axis=1) > 4 * k) if len(at) > k else []
            if len(many):
                # The scores of k docs, which are likely good ones, raise the floor.
                likely = np.argpartition(bound[many], len(at) - k, axis=1)[:, len(at) - k:]
                reached = self._scores(np.repeat(own[many], k), at[likely.ravel()], docs)[2].reshape(-1, k).min(axis=1)
                floor[own[many]] = np.maximum(floor[own[many]], reached)
                live[many] &= bound[many] > np.maximum(floor[own[many]] - ROUNDING - BOUND_ERROR, 0)[:, None]
            request, other = np.nonzero(live)
            yield own[request] * size + at[other]

    def _of_all_tags(self, carried: np.ndarray, doc: np.ndarray, edge: np.ndarray, size: int) -> Iterator[np.ndarray]:
        """Pairs of requests for several tags and the docs that carry them all."""
        several = np.flatnonzero(self.n_tags > 1)
        if not len(several):
            return
        n, many = self.n_tags[several], np.diff(edge)
        tag = self.tag[spans(self.first_tag[several], n)]
        order = np.lexsort((many[tag], np.repeat(np.arange(len(several)), n)))
        rarest = tag[order][np.cumsum(n) - n]
        for i, j in cuts(many[rarest], MOST_PRODUCTS // 4):
            request = np.repeat(several[i:j], many[rarest[i:j]])
            at = doc[spans(edge[rarest[i:j]], many[rarest[i:j]])]
            for other in range(int(n[i:j].max())):
                wanted = self.tag[self.first_tag[request] + np.minimum(other, self.n_tags[request] - 1)] * size + at
                has = carried[np.minimum(np.searchsorted(carried, wanted), len(carried) - 1)] == wanted if len(carried) else np.zeros(0, bool)
                request, at = request[has], at[has]
            yield request * size + at

    def _scores(self, request: np.ndarray, at: np.ndarray, docs: Docs) -> tuple[np.ndarray, ...]:
        """Shared buckets, dot and cosine of pairs."""
        shared, dot = np.zeros(len(request), np.int64), np.zeros(len(request))
        n = docs.n[at]
        for i, j in cuts(n, MOST_PRODUCTS // 4):
            theirs = spans(docs.first[at[i:j]], n[i:j])
            own = self.head.ravel()[np.repeat(request[i:j] * CELLS, n[i:j]) + docs.cell[theirs]]
            live = np.flatnonzero(own >= 0)
            pair, own, theirs = np.repeat(np.arange(j - i), n[i:j])[live], own[live], theirs[live]
            while len(own):
                same = self.bucket[own] == docs.bucket[theirs]
                shared[i:j] += np.bincount(pair[same], minlength=j - i)
                dot[i:j] += np.bincount(pair[same], self.weight[own[same]] * docs.weight[theirs[same]], j - i)
                live = np.flatnonzero(~same & (self.next[own] >= 0))
                pair, own, theirs = pair[live], self.next[own[live]], theirs[live]
        return shared, dot, dot / (docs.norms[at] * self.norms[request])


class Docs:
    """Postings of stored vectors, in order of the vectors."""

    def __init__(self, owner: np.ndarray, bucket: np.ndarray, cell: np.ndarray, weight: np.ndarray, norms: np.ndarray):
        self.bucket, self.cell, self.weight, self.norms = bucket, cell, weight, norms
        self.n = np.bincount(owner, minlength=len(norms))
        self.first = np.cumsum(self.n) - self.n


class PairSums:
    """Sums over the buckets that requests and docs share, as matrices with a
    row per request and a column per doc. The postings of the requests are
    sorted by bucket; those of ``known[i]`` start at ``begin[i]``."""

    def __init__(self, known: np.ndarray, begin: np.ndarray, request: np.ndarray, value: np.ndarray, n_requests: int,
                 bucket: np.ndarray, doc: np.ndarray, weight: np.ndarray, n_docs: int):
        self.shape = n_requests, n_docs
        hit = np.minimum(np.searchsorted(known, bucket), len(known) - 1)
        here = known[hit] == bucket
        hit, doc, weight = hit[here], doc[here], weight[here]
        many = np.diff(begin)
        dense = np.bincount(hit, minlength=len(known)) * many * DENSE_GAIN > n_requests * n_docs
        column, self.n_dense = np.cumsum(dense) - 1, int(dense.sum())
        place = np.repeat(np.arange(len(known)), many)
        left, right = dense[place], dense[hit]
        self.left = request[left], column[place[left]], value[left]
        self.right = column[hit[right]], doc[right], weight[right]
        self.single = begin[hit[~right]], many[hit[~right]], doc[~right], weight[~right]
        self.request, self.value = request, value

    def _sums(self, kind: type, weighted: bool) -> np.ndarray:
        left, right = np.zeros((self.shape[0], self.n_dense), kind), np.zeros((self.n_dense, self.shape[1]), kind)
        for side, (row, column, value) in ((left, self.left), (right, self.right)):
            side[row, column] = value if weighted else 1
        out = left @ right
        begin, many, doc, weight = self.single
        ends = np.cumsum(many)
        cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, MOST_PRODUCTS), "right")
        for a, b in zip(cuts, [*cuts[1:], len(ends)]):
            to = spans(begin[a:b], many[a:b])
            cell = self.request[to] * self.shape[1] + np.repeat(doc[a:b], many[a:b])
            products = self.value[to] * np.repeat(weight[a:b], many[a:b]) if weighted else None
            out += np.bincount(cell, products, out.size).reshape(out.shape).astype(kind, copy=False)
        return out

    def dots(self) -> np.ndarray:
        return self._sums(np.float64, True)

    def shared(self) -> np.ndarray:
        """How many buckets each pair shares."""
        return self._sums(np.float32, False)


def best_of(requests: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each request's k best scores, rounded; ties go to the smaller id."""
    order = np.lexsort((ids, -rounded(scores), requests))
    new = np.flatnonzero(np.diff(requests[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(new, np.diff(np.append(new, len(order))))
    return order[rank < k]


def growing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in blocks that are small at first, so that the best scores of
    a few vectors rule out most pairs of the next."""
    most = FIRST_DOCS
    for batch in batches:
        begin = 0
        while begin < len(batch):
            yield batch.slice(begin, most)
            begin, most = begin + most, min(2 * most, BOUND_DOCS)


def scored_blocks(batches: Iterator[pa.RecordBatch], batch: RequestBatch, every_tag: bool, k: int | None,
                  by_tag: bool = False) -> Iterator[pa.RecordBatch]:
    """job, id, shared_terms, dot and score of all pairs of a task or, with
    ``k``, of those that are among its k best of a request. Vectors stored
    ``by_tag`` come once for each tag, in the column tag; their titles are
    returned, too."""
    def rows(found: list[np.ndarray]) -> pa.RecordBatch:
        requests, ids, shared, dots, scores, *titles = found
        return pa.RecordBatch.from_arrays([
            batch.jobs.take(pa.array(requests)), pa.array(ids), pa.array(shared.astype(np.int32)), pa.array(dots), pa.array(scores),
            *(pa.array(t, pa.string()) for t in titles)], ["job", "id", "shared_terms", "dot", "score", "title"][:len(found)])

    best: list[np.ndarray] | None = None
    floor = np.zeros(len(batch.norms))

    def merged(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
        found = [np.concatenate(x) for x in zip(*parts)]
        found = [x[keep] for keep in [best_of(found[0], found[1], found[4], k)] for x in found]
        request, begin, n = np.unique(found[0], return_index=True, return_counts=True)
        if len(request):
            full = n == k
            floor[request[full]] = np.maximum(floor[request[full]], np.minimum.reduceat(found[4], begin)[full])
        return found

    for block in growing(batches) if k else batches:
        if by_tag:
            block = block.filter(batch.at_first_tag(block.column("tag"), block.column("tags")))
        ids, norms = block.column("id").to_numpy(), block.column("norm").to_numpy()
        parts = [] if best is None else [best]
        for docs, requests, *numbers in batch.scores(*(block.column(c) for c in ("tags", "indices", "values")), norms, every_tag, k, floor):
            found = [requests, ids[docs], *numbers]
            if by_tag:
                found.append(block.column("title").to_numpy(zero_copy_only=False)[docs])
            if k is None:
                yield rows(found)
                continue
            parts.append(found)
            if sum(len(x[0]) for x in parts[1:]) > MOST_PRODUCTS // 4:
                parts = [merged(parts)]
        if parts:
            best = merged(parts)
    if best is not None:
        yield rows(best)
