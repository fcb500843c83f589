"""Minimal perfect hashing of 64-bit keys: n keys to n slots, without storing the keys."""

from __future__ import annotations

import numpy as np


def mixed(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """Keys stirred into unsigned 64-bit numbers that differ for every seed."""
    x = keys.astype(np.uint64) + (np.atleast_1d(seed).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits by which a slot tells its own key from one that was never stored."""
    return (mixed(keys, 0) >> np.uint64(32)).astype(np.uint32)


def build(keys: np.ndarray) -> np.ndarray:
    """One number per bucket (as many as keys) that leads each of the distinct ``keys`` to a slot of its own.

    Keys are dealt to buckets. From the largest buckets down, each tries seeds until
    its keys fall on free slots; buckets of one key take what is left and store
    the slot itself, as a negative number.
    """
    n = len(keys)
    seeds = np.zeros(n, np.int32)
    bucket = (mixed(keys, 0) % np.uint64(max(1, n))).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found, first, sizes = np.unique(bucket[order], return_index=True, return_counts=True)
    taken, owner = np.zeros(n, bool), np.zeros(n, np.int64)
    for size in np.unique(sizes[sizes > 1])[::-1]:
        waiting = np.flatnonzero(sizes == size)
        members = keys[order[first[waiting][:, None] + np.arange(size)]]
        seed = 0
        while len(waiting):
            seed += 1
            slots = (mixed(members, seed) % np.uint64(n)).astype(np.int64)
            place = np.arange(slots.size).reshape(slots.shape)
            owner[slots] = place
            free = ((owner[slots] == place) & ~taken[slots]).all(axis=1)  # every slot is this key's alone
            taken[slots[free]] = True
            seeds[found[waiting[free]]] = seed
            waiting, members = waiting[~free], members[~free]
    seeds[found[sizes == 1]] = -1 - np.flatnonzero(~taken)
    return seeds


def slots(seeds: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The slot of each key; some slot for keys that were never stored."""
    n = np.uint64(len(seeds))
    seed = seeds[(mixed(keys, 0) % n).astype(np.int64)]
    return np.where(seed < 0, -1 - seed.astype(np.int64), (mixed(keys, np.maximum(seed, 0)) % n).astype(np.int64))
