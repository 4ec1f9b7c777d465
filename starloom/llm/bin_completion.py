"""Bin packing by bin completion (Korf, 2002 and 2003), for one bounded group of items.

The search takes the largest remaining item and branches on the undominated completions of its bin, fullest
first. A branch is pruned once its wasted space, plus a lower bound on future waste, rules out improving on
the best known packing. Best-fit decreasing provides the initial incumbent.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

Bin = tuple[int, ...]


class RemainingItems:
    """A multiset of unpacked items: their distinct ``sizes`` in ascending order, and the ``counts`` of each."""

    def __init__(self, items: Iterable[int]):
        self.counts = Counter(items)
        self.sizes = sorted(self.counts)

    def take(self, items: Iterable[int]) -> None:
        for size in items:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def put_back(self, items: Iterable[int]) -> None:
        for size in items:
            if not self.counts[size]:
                insort(self.sizes, size)
            self.counts[size] += 1


@dataclass
class _SearchFrame:
    """A bin on the search path. Alternative completions are only enumerated on backtracking."""

    largest: int
    filling: Bin
    others: Iterator[Bin | None] | None = None


def best_fit_decreasing(items: Iterable[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    residuals = []
    bins_by_residual = defaultdict(list)
    for size in sorted(items, reverse=True):
        index = bisect_left(residuals, size)
        residual = residuals.pop(index) if index < len(residuals) else capacity
        contents = bins_by_residual[residual].pop() if residual < capacity else []
        contents.append(size)
        bins_by_residual[residual - size].append(contents)
        insort(residuals, residual - size)
    return [tuple(contents) for bins in bins_by_residual.values() for contents in bins]


def waste_lower_bound(remaining: RemainingItems, capacity: int) -> int:
    """Return a lower bound on waste: the space smaller items cannot fill in bins with an item over half capacity."""
    ascending_sizes = iter(remaining.sizes)
    size = next(ascending_sizes, capacity)
    carryover = 0
    waste = 0
    for large_size in reversed(
        remaining.sizes[bisect_right(remaining.sizes, capacity // 2) :]
    ):
        while size <= capacity - large_size:
            carryover = carryover + size * remaining.counts[size]
            size = next(ascending_sizes, capacity)
        residual = (capacity - large_size) * remaining.counts[large_size]
        carryover, waste = max(carryover - residual, 0), waste + max(
            residual - carryover, 0
        )
    return waste


def complete_bins(items: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack all ``items``, with sizes from 1 to ``capacity``, minimising the number of bins.

    The result is optimal unless the search exhausts ``max_steps``, at one step per completion examined. In that
    case it is the best packing found so far, and never worse than best-fit decreasing.
    """
    best_packing, remaining, total_size = (
        best_fit_decreasing(items, capacity),
        RemainingItems(items),
        sum(items),
    )
    min_waste = waste_lower_bound(remaining, capacity)
    path, waste, advancing = [], 0, True

    def get_allowed_waste() -> int:
        return (len(best_packing) - 1) * capacity - total_size

    def get_next_completion(
        largest: int, completions: Iterator[Bin | None]
    ) -> Bin | None:
        """Return the next completion that could lead to a better packing."""
        nonlocal max_steps
        for completion in islice(completions, max(max_steps, 0)):
            max_steps -= 1
            if completion is not None:
                return (
                    completion
                    if waste + capacity - largest - sum(completion)
                    <= get_allowed_waste()
                    else None
                )
        return None

    while max_steps > 0 and get_allowed_waste() >= min_waste and (advancing or path):
        if advancing:
            frame = _SearchFrame(remaining.sizes[-1], ())
            remaining.take([frame.largest])
            frame.filling = get_next_completion(
                frame.largest, generate_completions(remaining, capacity - frame.largest)
            )
        else:
            frame = path.pop()
            remaining.put_back(frame.filling)
            waste -= capacity - frame.largest - sum(frame.filling)
            frame.others = frame.others or islice(
                generate_completions(remaining, capacity - frame.largest), 1, None
            )
            frame.filling = (
                get_next_completion(frame.largest, frame.others)
                if waste <= get_allowed_waste()
                else None
            )

        if frame.filling is None:
            remaining.put_back([frame.largest])
            advancing = False
            continue
        remaining.take(frame.filling)
        waste += capacity - frame.largest - sum(frame.filling)
        path.append(frame)
        if not remaining.sizes:
            best_packing = [
                (path_frame.largest, *path_frame.filling) for path_frame in path
            ]
        # The lower bound costs a pass over the sizes, so only compute it after backtracking, where it pays off.
        should_prune = (
            not advancing
            and waste + waste_lower_bound(remaining, capacity) > get_allowed_waste()
        )
        advancing = bool(remaining.sizes) and not should_prune
    return best_packing


def generate_completions(
    remaining: RemainingItems, residual: int
) -> Iterator[Bin | None]:
    """Yield undominated item sets that fit the ``residual`` capacity, fullest first, and None for each dominated set.

    Among sets with the same total, those without small items come first, since later bins need those to fill gaps.
    """
    feasible_sizes = remaining.sizes[: bisect_right(remaining.sizes, residual)][::-1]
    if (
        not feasible_sizes
        or feasible_sizes[0] == residual
        or 2 * feasible_sizes[-1] > residual
    ):
        yield tuple(feasible_sizes[:1])
        return

    # Bit s of subset_sums[i] is set if items of the i largest sizes can sum to s.
    counts = {size: remaining.counts[size] for size in feasible_sizes}
    subset_sums = [1]
    residual_mask = (2 << residual) - 1
    for size in feasible_sizes:
        reachable = subset_sums[-1]
        for _ in range(min(counts[size], residual // size)):
            reachable |= reachable << size
        subset_sums.append(reachable & residual_mask)
    available_mask = sum(1 << size for size in feasible_sizes)
    # The largest item that fits dominates every set whose total does not exceed its size.
    for total in range(residual, feasible_sizes[0] - 1, -1):
        for completion in _subsets_with_sum(total, feasible_sizes, counts, subset_sums):
            excluded_mask = available_mask - sum(
                1 << size
                for size in set(completion)
                if completion.count(size) == counts[size]
            )
            yield (
                None
                if _dominating_sizes_mask(completion, residual - total) & excluded_mask
                else completion
            )


def _subsets_with_sum(
    total: int, sizes: list[int], counts: dict[int, int], subset_sums: list[int]
) -> Iterator[Bin]:
    """Yield the item sets that sum to ``total``, in descending order of their smallest item."""
    if not total:
        yield ()
        return
    for index in range(
        bisect_left(subset_sums, 1, key=lambda reachable: reachable >> total & 1) - 1,
        len(sizes),
    ):
        size = sizes[index]
        for copies in range(1, min(counts[size], total // size) + 1):
            if subset_sums[index] >> (remainder := total - copies * size) & 1:
                yield from (
                    subset + (size,) * copies
                    for subset in _subsets_with_sum(
                        remainder, sizes[:index], counts, subset_sums
                    )
                )


def _dominating_sizes_mask(completion: Bin, slack: int) -> int:
    """Return a bitmask of dominating item sizes: those that could replace part of ``completion`` or be added to it."""
    # Bit s is set if a subset of the completion sums to s: two or more items for mask, any number for all_sums.
    mask, all_sums = 0, 1
    for size in completion:
        mask |= (all_sums & ~1) << size
        all_sums |= all_sums << size
    for gain in range(1, slack + 1):
        mask |= all_sums << gain
    return mask
