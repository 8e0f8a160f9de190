"""Helpers for tests on small tables that the tests build themselves."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts: copies, edited copies, shared passages, repeats, odd and empty ones."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    base, passage = prose(120), prose(40)
    edited = [" ".join(w if rng.random() > share else word() for w in base.split(" ")) for share in (.01, .02, .03, .05, .3)]
    return [None, "", " \n\t ", "one", "Two words", base, base, base.upper(), *edited, prose(30) + " " + passage,
            passage + "\n" + prose(30), passage + passage, "same line\n" * 40, "x" * 3000, "a b " * 400, "# | * $ <b> & " * 20,
            "tab\tand\x0bfeed\x0c end \x1c\xa0", prose(3000), *[prose(rng.randrange(60)) for _ in range(30)]]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table with clashing extra columns, null sources and doc_ids out of order."""
    rows = [(i * 7 % len(texts), t, f"s{i % 4}" if i % 5 else None, "en", i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, size int, node string")
