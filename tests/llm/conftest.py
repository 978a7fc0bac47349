"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b + c for a in ("ta", "mi", "ro", "ke", "lu") for b in ("n", "s", "r", "l")
         for c in ("a", "o", "it", "em")]
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "size string, copies int, row string, host string")


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and blank texts, repeated rows and ids, one
    very long text; and extra columns named as operators name theirs."""
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randint(3, 60)), "en", f"s{i % 4}", None, "big", -1, "r", "h")
            for i in range(60)]
    rows += [(60, None, None, None, None, None, None, None, None),
             (61, "", "en", "s1", 0, "", 0, "", ""), (62, " \n\t ", "en", "s1", 4, "", 0, "", ""),
             (None, prose(rng, 20), "en", "s2", 9, "x", 1, "r", "h"),
             (63, prose(rng, 60_000), "de", "s3", 1, "x", 1, "r", "h"),
             (64, "x" * 3_000_000, "de", None, 1, "x", 1, "r", "h"),
             rows[5], rows[5], (7, prose(rng, 12), "fr", "s0", 1, "x", 1, "r", "h"),
             (-3, rows[9][1], "fr", "s0", 1, "x", 1, "r", "h")]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
