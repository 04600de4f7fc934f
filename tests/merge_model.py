"""Pure-Python reference implementation of the merge. A row is (key, content) and a version is (in, out, key, content)."""

import random

from loadledger.operators.versions import OPEN_BATCH_ID


def merge_sequentially(
    versions: list[tuple], batches: dict[int, list[tuple]]
) -> list[tuple]:
    """Per batch, close versions that differ from a staged row with the same key, then insert rows matching no open version."""
    for batch_id, rows in batches.items():
        updated = []
        for batch_in, batch_out, key, content in versions:
            is_changed = any(
                key is not None and key == staged_key and content != staged_content
                for staged_key, staged_content in rows
            )
            updated.append(
                (
                    batch_in,
                    (
                        batch_id - 1
                        if batch_out == OPEN_BATCH_ID and is_changed
                        else batch_out
                    ),
                    key,
                    content,
                )
            )
        open_rows = [
            (key, content)
            for _, batch_out, key, content in updated
            if batch_out == OPEN_BATCH_ID and key is not None
        ]
        versions = updated + [
            (batch_id, OPEN_BATCH_ID, *row) for row in rows if row not in open_rows
        ]
    return versions


def random_batches(batch_ids: range, seed: int) -> dict[int, list[tuple]]:
    """Generate batches with duplicate, conflicting, missing and null keys, and keys that revert to earlier content."""
    rng = random.Random(seed)
    keys = [None, *range(150)]
    contents = [None, "a", "a", "a", "b"]
    return {
        batch_id: [(rng.choice(keys), rng.choice(contents)) for _ in range(200)]
        for batch_id in batch_ids
    }
