"""Small made-up documents for the tests."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


def prose(seed: int, words: int) -> str:
    """Invented words in sentences."""
    pick = random.Random(seed)
    syllables = "ka ro mi ten sul vor bi lan dre os pu wen tar gi mo".split()
    made = ["".join(pick.choice(syllables) for _ in range(pick.randint(1, 4))) for _ in range(words)]
    return " ".join(w + ("." if i % 12 == 11 else "") for i, w in enumerate(made))


def odd_documents(spark):
    """Nulls in every column, empty, blank and long texts, repeated rows, and extra columns
    that bear the names of results."""
    rows = [
        (1, prose(1, 80), "en", "a", 10),
        (1, prose(1, 80), "en", "a", 10),
        (2, None, None, None, None),
        (3, "", "en", None, 0),
        (4, " \t\n", "en", "b", 3),
        (5, "é", "fr", "b", 1),
        (None, prose(2, 60), "en", "a", 5),
        (None, None, None, None, None),
        (6, prose(3, 30_000), "en", "c", 7),
        (7, prose(1, 80), "de", "b", 10),
    ]
    extra = ", score double, label int, size int, mix string, component_id int, fingerprint string, taken int, row_id int"
    return spark.createDataFrame([(*r, 0.5, 1, 2, "x", 3, "y", 4, 5) for r in rows], SCHEMA + extra)
