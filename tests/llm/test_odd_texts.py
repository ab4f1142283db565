"""Texts and columns that once stopped a job or made it take very long."""

import random
import time

import numpy as np
import pytest

from faultline.llm import line_dedup, pii, secrets, toxicity
from faultline.llm.jobs import vocabulary
from faultline.llm.tokens import TextEncoder
from faultline.llm.words import SPACES, hash_words


def twins(length):
    """Two different words whose polynomial hashes modulo 2**64 agree."""
    bits = [bin(k).count("1") % 2 for k in range(length)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


def test_long_words_built_to_collide_are_told_apart():
    first, second = twins(4096)
    data = np.frombuffer(f"{first} {second} {first.upper()}".encode(), np.uint8)
    hashes, *_ = hash_words(data, np.array([0, len(data)]), SPACES)
    assert hashes[0] == hashes[2] != hashes[1]
    encoder = TextEncoder(vocabulary())
    ids = list(encoder.encode([first, second]))
    assert ids[0].tolist() != ids[1].tolist() == encoder._tokenizer.encode(second, add_special_tokens=False).ids


# Addresses and numbers are made up for the test.
@pytest.mark.parametrize(
    "part, count",
    [("ACGT", 250_000), ("10.0.0.1 host-77 ", 40_000), ("77 ", 200_000), ("a1", 300_000)],
)
def test_identifier_search_takes_time_in_proportion(part, count):
    start = time.perf_counter()
    pii._scan(part * count)
    assert time.perf_counter() - start < 20


def test_addresses_with_leading_zeros():
    text = "0" * 5000 + "1.002.3.0255 and 0.0.0.0 and 1.2.3.256"
    assert [text[a:b][-12:] for kind, a, b in pii.known_entities(text) if kind == 1] == ["1.002.3.0255", "0.0.0.0"]


def test_identifiers_keep_clear_of_known_ones():
    text = "write to ann@mail.example now, or call desk-4711x; card x9"
    _, strings = pii._scan(text)
    assert [(s["value"], s["context"], s["seed"]) for s in strings] == [("ann@mail.example", "write to", True), ("desk-4711x", "or call", False)]


def test_many_widespread_lines_and_clashing_columns(spark):
    lines = [f"line {k}" for k in range(40_000)]
    rows = [(k, "\n".join([*lines, f"own {k}"]), f"site{k}", "x", k) for k in range(4)] + [(9, None, "site1", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, cut_places string, row_a long")
    start = time.perf_counter()
    found = {r["doc_id"]: r for r in line_dedup.remove_boilerplate(table, min_sites=4, min_sites_long=4).collect()}
    assert time.perf_counter() - start < 60
    assert {k: r["text"] for k, r in found.items()} == {**{k: f"own {k}" for k in range(4)}, 9: None}
    assert found[2]["removed_lines"] == 40_000 and (found[2]["cut_places"], found[2]["row_a"]) == ("x", 2)


def test_many_checksums_and_clashing_columns(spark):
    # The checksums are made up for the test.
    text = ("deadbeef" * 4 + " ") * 20_000
    start = time.perf_counter()
    row = secrets.find_secrets(spark.createDataFrame([(1, text, "x")], "doc_id long, text string, kinds string")).first()
    assert time.perf_counter() - start < 60
    assert [tuple(s)[::2] for s in row["spans"]] == [(33 * k, 33 * k + 32) for k in range(20_000)]


def test_toxicity_scores_do_not_depend_on_the_size_of_the_table(spark):
    """One mix of labels in a small and a large table, of which the sample sees very different shares."""
    rng = random.Random(6)

    def labelled(count):
        rows = []
        for k in range(count):
            words = [f"w{rng.randrange(300)}" for _ in range(20)]
            # A word that every third clean text has too, so that its weight depends on the mix.
            toxic = k % 10 == 0
            if toxic or k % 3 == 0:
                words[3] = "grumblo"
            rows.append((k, " ".join(words), int(toxic)))
        return spark.createDataFrame(rows, "doc_id long, text string, toxic int")

    asked = spark.createDataFrame([(1, "w1 grumblo w2"), (2, "w1 w2")], "doc_id long, text string")
    scores = []
    for count in (800, 8000):
        table = labelled(count)
        model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"), most_documents=750)
        scores.append({r["doc_id"]: r["score"] for r in toxicity.score(asked, model).collect()})
    small, large = scores
    assert small[1] == pytest.approx(large[1], abs=0.08) and small[1] < 0.5 and large[1] < 0.5
    assert small[2] < 0.05 and large[2] < 0.05
