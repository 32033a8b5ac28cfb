import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size int, row string, shard string, runs int, key string"
WORDS = "amber birch cedar dune ember fjord grove haze iris jade kelp lark moss nook opal pine quill reed sage tarn".split()


def prose(seed: int, n: int, words: list[str] = WORDS) -> str:
    """Made-up prose of ``n`` words."""
    r = random.Random(seed)
    return " ".join(r.choice(words) + (".\n" if i % 9 == 8 else "") for i in range(n))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, lang, source), with extra columns whose
    names operators might use themselves."""
    def make(rows):
        return spark.createDataFrame([(*r, 7, "x", "y", 1, "z") for r in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows with NULLs, empty and long texts, ties and repeated rows."""
    base = [(i, prose(i, 30 + 13 * i), "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None) for i in range(1, 25)]
    return [
        *base,
        base[3], base[3],
        (30, base[4][1], "en", "s1"), (31, base[4][1], "de", "s2"),
        (32, prose(99, 60) + " " + base[5][1] + " " + prose(98, 40), "en", "s1"),
        (33, base[6][1].replace("amber", "basalt", 1), "en", "s1"),
        (34, None, None, None), (35, "", "en", "s1"), (36, " \t\n\x0b ", "en", "s1"), (37, "one", "en", "s1"),
        (38, "tick " * 700, "en", "s1"), (39, prose(7, 30_000), "en", "s0"), (40, "é ü 語  x   y", "fr", "s3"),
        (None, base[7][1], "en", "s1"), (None, None, None, None),
    ]
