"""Small synthetic test corpora and pure-Python reference implementations of the corpus operators."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from foldwise.runtime import create_small_df

SYLLABLES = {
    "en": ["th", "er", "on", "ing", "wh", "sh", "ed", "ly", "ea", "ou"],
    "de": ["sch", "ung", "ei", "ß", "ä", "keit", "pf", "ch", "ver", "zu"],
    "fr": ["eau", "é", "oi", "è", "aux", "ç", "que", "elle", "ê", "ier"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "a b\x0bc\x1cd",
    "🙂 ́ 中文 İ",
    "x" * 3000,
    "ab " * 400,
]


def generate_text(rng: random.Random, n_words: int, language: str = "en") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice(["\n", "  "] + [" "] * 20) for word in words
    ).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    parts = text.split(" ")
    for _ in range(n_edits):
        parts[rng.randrange(len(parts))] = generate_text(rng, 1, "fr")
    return " ".join(parts)


def generate_corpus_with_duplicates(seed: int) -> list[tuple[int, str | None]]:
    """Generate (doc_id, text) rows for deduplication tests.

    Includes unrelated texts, exact and near duplicates, a chain of revisions, a shared passage, one long document
    and edge cases.
    """
    rng = random.Random(seed)
    texts = [
        generate_text(rng, rng.randint(1, 250), rng.choice(list(SYLLABLES)))
        for _ in range(30)
    ]
    passage, original, revision, long_text = (
        generate_text(rng, 110, "de"),
        generate_text(rng, 200),
        generate_text(rng, 150),
        generate_text(rng, 15_000),
    )
    texts += [
        f"{generate_text(rng, rng.randint(0, 25))} {passage} {generate_text(rng, rng.randint(0, 25))}"
        for _ in range(25)
    ]
    texts += [original] * 10 + [
        apply_random_edits(rng, original, rng.randint(1, 9)) for _ in range(30)
    ]
    texts += [revision := apply_random_edits(rng, revision, 3) for _ in range(15)]
    texts += [
        long_text,
        long_text[30_000:36_000],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def documents(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, text string")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def deduplicate_word_spans(rows, window_size: int) -> dict[int, list[str]]:
    first_seen, deduplicated = {}, {}
    for doc_id, text in sorted(rows):
        words, duplicate_indices = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + window_size]), doc_id)
                < doc_id
            ):
                duplicate_indices.update(range(start, start + window_size))
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_indices
        ]
    return deduplicated


def find_repeated_byte_ranges(rows, length: int) -> dict[int, list[tuple[int, int]]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in rows}
    counts = Counter(
        data[i : i + length]
        for data in encoded.values()
        for i in range(len(data) - length + 1)
    )
    ranges = {}
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        ranges[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return ranges


def jaccard_components(
    rows, percent: int = 75, n_words: int = 5
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and connected component ID, using all-pairs Jaccard similarity."""
    shingles, neighbours = {}, defaultdict(set)
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + n_words])
            for i in range(max(len(words) - n_words + 1, bool(words)))
        }
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingles.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= percent * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            neighbours[id_a].add(id_b)
            neighbours[id_b].add(id_a)
    components = {}
    for root in sorted(shingles):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in components:
                components[node] = (len(shingles[node]), root)
                frontier += neighbours[node]
    return components
