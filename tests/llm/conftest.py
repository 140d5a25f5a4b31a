"""The corpus operators' tests share the session and folders of all tests."""

from __future__ import annotations

import pytest

WORDS = [f"{a}{b}{c}" for a in "bdfgklmn" for b in "aeiou" for c in ("r", "st", "nd", "x", "lo")]


@pytest.fixture(scope="session")
def prose():
    """Made-up prose: ``prose(seed, n)`` gives the same n words for the same seed."""
    import random

    return lambda seed, n: [random.Random(f"{seed}/{i}").choice(WORDS) for i in range(n)]
