"""Synthetic text data for tests."""

import random
import re

from pyspark.sql.functions import lit


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_texts():
    """Return null, empty, blank, multibyte, repetitive and very long texts, and a very long word."""
    return [
        None,
        "",
        " \t\r\n\n",
        "one",
        "Ünï cödé 語 🙂 \x00 ▁",
        "same " * 500,
        generate_text("long", 30_000),
        "x" * 5000,
    ]


def add_conflicting_columns(docs, *names):
    """Add columns whose names collide with an operator's own, plus one that needs quoting."""
    return docs.select(
        "*", *(lit("mine").alias(name) for name in (*names, "row", "odd.name"))
    )
