"""Synthetic test documents and reference implementations of shared operator logic."""

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "!!!",
    "x",
    "İstanbul ǅ 日本語 🙂\x00",
    "one two\r\n",
    None,
    "!!!",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "root",
    "count",
    "rank",
    "row",
    "document",
    "lines",
    "removed",
    "numbers",
    "keep",
    "score",
    "shard",
    "slot",
    "size",
    "length",
    "start",
    "edges",
    "bucket",
    "a.dotted name",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu él ñor sch".split()
_STOP_WORDS = "a of the in to and is".split()


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    words = generate_words(rng, num_words)
    sentences = (
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def perturb_words(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").replace("İ", "i").lower())


def compute_shared_word_masks(
    texts: Iterable[tuple[int, str | None]], size: int
) -> dict[int, bytearray]:
    """Return per-document masks marking words in a ``size``-gram shared with another document."""
    words_by_doc = {doc_id: tuple(split_words(text)) for doc_id, text in texts}

    def hash_ngrams(words):
        return (
            hash(words[start : start + size]) for start in range(len(words) - size + 1)
        )

    doc_freq = Counter(
        gram for words in words_by_doc.values() for gram in set(hash_ngrams(words))
    )
    masks = {doc_id: bytearray(len(words)) for doc_id, words in words_by_doc.items()}
    for doc_id, words in words_by_doc.items():
        for start, gram in enumerate(hash_ngrams(words)):
            if doc_freq[gram] > 1:
                masks[doc_id][start : start + size] = b"\1" * size
    return masks


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of texts with IDs from 0 and conflicting column names."""
    docs = frame(spark, enumerate(texts), "doc_id long, text string").repartition(3)
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def add_edge_case_rows(docs: DataFrame) -> DataFrame:
    """Append duplicates of the first two rows, plus null-text and null-ID copies of the first."""
    first_doc = docs.filter("doc_id = 0")
    return (
        docs.union(docs.filter("doc_id < 2"))
        .union(first_doc.withColumn("text", F.lit(None).cast("string")))
        .union(first_doc.withColumn("doc_id", F.lit(None).cast("long")))
    )


def find_component_roots(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
