"""The three card rules stated plainly in Python, used to check the Spark jobs."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from itertools import accumulate


def haversine(lat1, lon1, lat2, lon2):
    dlat = math.radians(lat2 - lat1)
    dlon = math.radians(lon2 - lon1)
    h = math.sin(dlat / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(dlon / 2) ** 2
    if math.isnan(h):
        return float("nan")
    h = min(max(h, 0.0), 1.0)
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def score_sequence(events, freq_window_ms=60000, freq_threshold=6, loc_km=1500.0, loc_window_ms=900000, monotone_clock=False):
    """events: dicts with key, t, order, lat, lon, value, limit.  Returns {order: (hv, fr, lc, dist, gap, prev, clock)}.

    Every event is judged on its own, by looking back over the earlier events of its card.
    """
    cards = defaultdict(list)
    for e in sorted(events, key=lambda e: e["order"]):
        cards[e["key"]].append(e)
    out = {}
    for card in cards.values():
        clocks = [e["t"] for e in card]
        if monotone_clock:
            clocks = list(accumulate(clocks, max))
        places = [i for i, e in enumerate(card) if e["lat"] is not None and e["lon"] is not None]
        for i, e in enumerate(card):
            amount = 0.0 if e["value"] is None else e["value"]
            limit = 1e12 if e["limit"] is None else e["limit"]
            earlier = sum(c >= clocks[i] - freq_window_ms for c in clocks[:i])
            often = freq_threshold > 0 and freq_window_ms > 0 and earlier + 1 >= freq_threshold
            before = places[: bisect_left(places, i)]
            prev = dist = gap = None
            if before and i in places[len(before) : len(before) + 1]:
                from_ = card[before[-1]]
                prev = (from_["lat"], from_["lon"], clocks[before[-1]])
                dist, gap = haversine(prev[0], prev[1], e["lat"], e["lon"]), clocks[i] - prev[2]
            jump = dist is not None and loc_km > 0 and 0 < loc_window_ms >= gap and dist >= loc_km
            out[e["order"]] = (amount > limit, often, jump, dist, gap, prev, clocks[i])
    return out


def verdict(hv, fr, lc):
    types = [n for n, f in (("high_value", hv), ("frequent_transaction", fr), ("location_change", lc)) if f]
    return ",".join(types), bool(types), (types[0] if types else None)
