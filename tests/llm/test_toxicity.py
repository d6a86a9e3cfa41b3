"""The insults and their obfuscated variants are synthetic test data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product
from random import Random

import pyarrow as pa
import pytest

from starloom.llm.deobfuscation import WORD_START, Deobfuscator, build_lattice
from starloom.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    documents_from_texts,
    random_text,
)
from tests.support import make_df, values

INSULTS = ["idiot", "moron", "loser", "worthless"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "IDIIIIOOOT!!!": "idiot",
    "i d i o t": "idiot",
    "i.d.i.o.t": "idiot",
    "!diot,": "idiot",
    "iddiot": "idiot",
    "m*r*n": "moron",
    "m 0 r 0 n.": "moron",
    "mo\N{ZERO WIDTH SPACE}ron": "moron",
    "m\N{CYRILLIC SMALL LETTER O}ron": "moron",
    "1o$3r": "loser",
    "ｌｏｓｅｒ": "loser",
    "w0rth-le55": "worthless",
    "worthlesssss": "worthless",
}


def labels(spark, rows: list[tuple]):
    return make_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = Random(1)
    words = (rng.choice(INSULTS) if n % 4 == 0 else "coffee" for n in range(400))
    texts = [f"{random_text(rng, 20)} a {word} {random_text(rng, 9)}" for word in words]
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)]
    label_rows += [(0, 1), (1, None), (None, 1), (400, 0), (10**9, 1)]
    return ToxicityModel.train(
        documents_from_texts(spark, texts + EDGE_CASE_TEXTS), labels(spark, label_rows)
    )


def test_restores_obfuscated_words_and_preserves_plain_words(model):
    plain_cases = {
        "A Coffee, 2024.": "a coffee",
        "coffee-moron": "coffee moron",
        "": "",
        "?! 42": "",
    }
    cases = (
        OBFUSCATED_INSULTS
        | plain_cases
        | {"badefi a m o r o n badefi": "badefi a moron badefi"}
    )
    assert (
        dict(zip(cases, model.restorer.restore(pa.array([*cases])).to_pylist()))
        == cases
    )


@pytest.mark.parametrize("written", ["1d1.0t", "c0ff33!", "ba**d", "l|l-1a"])
def test_viterbi_matches_brute_force_search(model, written):
    def score_path(path: tuple) -> tuple[float, str]:
        words = "".join(character for character, _ in path).split()
        cost = sum(cost for _, cost in path)
        for padded in (f"{WORD_START}{word} " for word in words):
            for n in range(3, len(padded)):
                cost -= math.log(
                    model.restorer.probability(padded[n - 3 : n], padded[n])
                )
        return cost, " ".join(words)

    assert (
        model.restorer.read(written)
        == min(map(score_path, product(*build_lattice(written))))[1]
    )


def test_rare_ngram_counts_are_preserved_in_large_vocabulary(spark):
    # Synthetic words of random ideographs, yielding over 300,000 distinct 4-grams.
    rng = Random(3)
    alphabet = [*map(chr, range(0x4E00, 0x5200)), "\U00020000"]
    words = ["".join(rng.choices(alphabet, k=8)) for _ in range(40_000)] * 2 + ["žluva"]
    texts = [" ".join(words[n : n + 1000]) for n in range(0, len(words), 1000)]
    deobfuscator = Deobfuscator.train(documents_from_texts(spark, texts))
    ngram_counts = defaultdict(Counter)

    def extract_ngrams(word: str) -> list[tuple[str, str]]:
        padded = f"{WORD_START}{word} "
        return [(padded[n - 3 : n], padded[n]) for n in range(3, len(padded))]

    def reference_probability(context: str, character: str) -> float:
        backoff = reference_probability(context[1:], character) if context else 1e-3
        counts = ngram_counts[context]
        total, distinct = counts.total(), len(counts)
        return (
            (counts[character] + distinct * backoff) / (total + distinct)
            if total
            else backoff
        )

    for word in words:
        for (context, character), start in product(extract_ngrams(word), range(4)):
            ngram_counts[context[start:]][character] += 1
    queries = [
        ngram
        for word in [*words[::2000], "unseen", "\U00020000a"]
        for ngram in extract_ngrams(word)
    ]
    expected = [reference_probability(*ngram) for ngram in queries]
    assert [deobfuscator.probability(*ngram) for ngram in queries] == expected
    assert deobfuscator.read("ž1uv4") == "žluva"
    memory_limited = replace(deobfuscator, memory_bytes=1)
    assert [memory_limited.probability(*ngram) for ngram in queries] == expected
    assert len(memory_limited._loaded) == 1 < len(memory_limited.names)


def test_deobfuscator_trains_on_corpus_without_words(spark):
    assert (
        Deobfuscator.train(documents_from_texts(spark, [None, "42"])).read("ab-c")
        == "abc"
    )


def test_detects_held_out_toxic_text_despite_obfuscation_or_padding(spark, model):
    rng = Random(2)
    toxic = [
        f"{random_text(rng, 15)} {word} {random_text(rng, 5)}"
        for word in [*INSULTS, *OBFUSCATED_INSULTS]
    ]
    toxic.append(random_text(rng, 200_000) + " m0r0n")
    clean = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 200_000),
        *(random_text(rng, 30) for _ in range(50)),
    ]
    scores = values(
        model.score(documents_from_texts(spark, toxic + clean)), "doc_id", "score"
    )
    assert [score >= 0.5 for _, score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert all(0 < score < 1 for _, score in scores)


def test_detects_full_leetspeak_without_flagging_numbers(spark):
    rng = Random(4)
    words = ["coffee" if n % 4 else "ass" for n in range(400)]
    texts = [f"{random_text(rng, 20)} {word} {random_text(rng, 9)}" for word in words]
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    model = ToxicityModel.train(documents_from_texts(spark, texts), labels_df)
    toxic = ["@$$", "455", "4 5 5", "@$$!", "(@$$)", "@.$.$", "@$$$$$"]
    clean = [
        "2024",
        "42",
        "45",
        "$5",
        "3.14159",
        "1000000",
        "1 2 3",
        "555-0145",
        "$$$",
        "!!!",
    ]
    restored = model.restorer.restore(pa.array(toxic + clean)).to_pylist()
    assert restored == ["ass"] * len(toxic) + [""] * len(clean)
    docs = documents_from_texts(
        spark, [f"{random_text(rng, 9)} {span} coffee" for span in toxic + clean]
    )
    scores = values(model.score(docs), "doc_id", "score")
    assert [score >= 0.5 for _, score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    docs = documents(
        spark, [(None, "Coffee"), (1, None), (2, "x"), (2, "x"), (3, "you 1diot")]
    )
    assert values(model.drop_toxic(docs)) == values(docs)[:-1]


def test_drops_nothing_when_trained_without_toxic_examples(spark):
    docs = documents_from_texts(spark, ["idiot", None, "coffee"])
    model = ToxicityModel.train(docs, labels(spark, [(2, 0)]))
    assert model.drop_toxic(docs).count() == 3
