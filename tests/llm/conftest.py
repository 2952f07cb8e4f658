import random

import pytest


@pytest.fixture()
def words():
    """Made-up words for test texts, the same in every run."""
    draw = random.Random(7)
    return lambda n: [draw.choice("bcdfglmnprst") + draw.choice("aeiou") + draw.choice("bdgklmnrst") + draw.choice("aeiou") for _ in range(n)]
