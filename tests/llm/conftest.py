import hashlib
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up documents: null, empty, blank, repeated, short, with clashing extra columns."""
    base = " ".join(f"w{i}" for i in range(130))
    changed = base.replace("w7 ", "x ").replace("w100 ", "Y ")
    return [(1, None), (2, ""), (3, " \t\n "), (4, base), (5, base), (6, changed), (7, base.upper()), (8, "one two"),
            (9, "one  two"), (10, "a " * 200), (11, "a " * 130), (12, "start " + base[60:400] + " end ünïcode"),
            (13, "ünïcode " + base[60:] + " tail"), (-5, "solo text é x"), (40, "one\x0btwo\x1cthree")]
