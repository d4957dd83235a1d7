"""Made-up texts for the tests."""

import random

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "nu", "re") for b in ("s", "t", "v", "") for c in ("an", "el", "or", "is", "um")]


def prose(seed: int, count: int) -> str:
    """Made-up words in lines of twelve."""
    words = random.Random(seed).choices(WORDS, k=count)
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, count, 12))
