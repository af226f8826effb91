"""The search for a small packing, against trying everything."""

from __future__ import annotations

from collections import Counter
from functools import lru_cache
from itertools import product

import numpy as np

from ridelake.llm.packing import complete_bins, fewest_bins, fillings


def undominated(largest: int, counts: dict[int, int], room: int) -> set[tuple[int, ...]]:
    spare = {s: n - (s == largest) for s, n in counts.items()}
    found = set()
    for taken in product(*[range(n + 1) for n in spare.values()]):
        own = dict(zip(spare, taken, strict=True))
        waste = room - sum(s * n for s, n in own.items())
        unused = [s for s in spare if own[s] < spare[s]]
        if waste >= 0 and not any(0 < s - t <= waste for s in unused for t in [0, *[x for x in own if own[x]]]):
            found.add(tuple(s for s in sorted(own, reverse=True) for _ in range(own[s])))
    return found


def smallest_packing(sizes: tuple[int, ...], capacity: int) -> int:
    @lru_cache(None)
    def best(left: tuple[int, ...], rooms: tuple[int, ...]) -> int:
        if not left:
            return len(rooms)
        places = [tuple(sorted((*rooms[:i], r - left[0], *rooms[i + 1:]))) for i, r in enumerate(rooms) if r >= left[0]]
        return min(best(left[1:], p) for p in {*places, tuple(sorted((*rooms, capacity - left[0])))})
    return best(tuple(sorted(sizes, reverse=True)), ())


def test_every_undominated_filling_once_and_by_waste():
    random = np.random.default_rng(0)
    for _ in range(500):
        counts = Counter(random.integers(1, 25, random.integers(1, 9)).tolist())
        largest, room = max(counts), int(random.integers(0, 26))
        found = list(fillings(largest, counts, room))
        assert len(found) == len(set(found)) and set(found) == undominated(largest, counts, room)
        assert [sum(f) for f in found] == sorted((sum(f) for f in found), reverse=True)


def test_packings_are_the_smallest_there_are():
    random = np.random.default_rng(1)
    for _ in range(150):
        sizes = random.integers(1, 21, random.integers(1, 10)).tolist()
        packed = complete_bins(Counter(sizes), 20)
        assert Counter(s for pattern, n in packed for s in pattern * n) == Counter(sizes)
        assert fewest_bins(Counter(sizes), 20) <= sum(n for _, n in packed) == smallest_packing(tuple(sizes), 20)
