"""Surrogate keys and arrival order."""

ARRIVAL_TYPE = "STRUCT<fetched_at TIMESTAMP, origin_id BIGINT, pos BIGINT>"


def surrogate_key(*values: str) -> str:
    """Build a deterministic 16-byte hash key from ``values`` that any task can compute without a lookup or sequence.

    Two differently seeded hashes are concatenated because 64-bit hashes start to collide at a few billion rows. Null
    flags are hashed too, since ``xxhash64`` skips nulls and would give ``(1, null)`` and ``(null, 1)`` the same key.
    """
    hash_inputs = ", ".join(f"isnull({value}), {value}" for value in values)
    hex_hashes = ", ".join(
        f"lpad(hex(xxhash64({seed}, {hash_inputs})), 16, '0')" for seed in (1, 2)
    )
    return f"unhex(concat({hex_hashes}))"


def arrival(origin_id: str, pos: str = "0") -> str:
    """Build an arrival-order sort key: a struct of ``fetched_at``, the source payload id and the position within it."""
    return f"named_struct('fetched_at', fetched_at, 'origin_id', {origin_id}, 'pos', {pos})"


def stable_fraction(key: str, seed: int) -> str:
    """Hash ``key`` and ``seed`` to a pseudo-random number in [0, 1), independent of row order and partitioning."""
    return f"(shiftrightunsigned(xxhash64({seed}, {key}), 11) / {2**53}D)"
