"""Token counts of prefixes against the tokenizer library, which encodes each prefix anew."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickvane.llm.token_counts import longest_prefix, token_steps, tokens_before

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    parts = [*"abcdehinorst'''  ..!?-AESTRVMLD019éßσΣ漢각กİ\n\t\x1c—👩‍💻", "<|endoftext|>", "<|start", "text|>"]
    parts += ["the", "ing", "'ll", "'re", " and ", "----", "aaaa"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(150)]
    return [None, "", " \n", "one", "one", "x" * 300, *texts]


def test_every_prefix_has_its_count(spark, count):
    texts = list(enumerate(made_up_texts())) + [(None, "no id")]
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id int, text string, n_tokens string")
    found = {r["doc_id"]: r for r in token_steps(rows, PATH).collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts:
        row, text = found[doc_id], text or ""
        assert row["n_bytes"] == len(text.encode())
        counts = [sum(row["steps"][:n]) for n in range(len(text) + 1)]
        assert row["n_tokens"] == counts[-1] == count(text)
        # A letter that lower case turns into two has no prefix that ends within it.
        assert counts == [count(text[:n]) for n in range(len(text) + 1)]


def test_places_within_joined_characters_count_them_all(spark, count):
    text = "café 한 z"
    rows = spark.createDataFrame([(1, text)], "doc_id int, text string")
    steps = token_steps(rows, PATH).first()["steps"]
    counts = [sum(steps[:n]) for n in range(len(text) + 1)]
    assert counts[4] == counts[5] == count("café")
    assert counts[7] == counts[8] == counts[9] == count(text[:9])
    assert counts[-1] == count(text)


def test_budgets_are_answered_from_the_steps(spark, count):
    text = "incomprehensibilities are well-known; isn't that odd?"
    rows = spark.createDataFrame([(1, text)], "doc_id int, text string")
    steps = F.col("steps")
    asked = token_steps(rows, PATH).select(
        F.array(*[tokens_before(steps, n) for n in range(len(text) + 1)]).alias("before"),
        F.array(*[longest_prefix(steps, n) for n in range(12)]).alias("longest"),
    )
    row = asked.first()
    counts = [count(text[:n]) for n in range(len(text) + 1)]
    assert row["before"] == counts
    assert row["longest"] == [max(n for n, c in enumerate(counts) if c <= budget) for budget in range(12)]


def test_long_text_is_read_in_slices(spark, count):
    text = "Some words, 12 numbers & more. " * 9_000
    rows = spark.createDataFrame([(1, text)], "doc_id int, text string")
    assert token_steps(rows, PATH).first()["n_tokens"] == count(text)


def test_empty_table_and_other_tokenizers(spark):
    rows = spark.createDataFrame([], "doc_id int, text string")
    assert token_steps(rows, PATH).count() == 0
    with pytest.raises(Exception, match="no byte-pair encoding with word ends"):
        other = os.path.join(os.path.dirname(PATH), "byte_bpe_50k.json")
        token_steps(spark.createDataFrame([(1, "a")], rows.schema), other).collect()
