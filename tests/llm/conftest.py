"""Helpers that state the word rule once more, in plain Python."""

import random
import re

import pytest

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.fixture
def words():
    return lambda text: WORD.findall((text or "").translate(LOWER))


@pytest.fixture
def prose():
    """Invented text: n words out of a vocabulary of 3,000."""
    source = random.Random(4)
    return lambda n: [f"v{source.randrange(3000)}" for _ in range(n)]
