"""Small test corpora and plain Python reference implementations of the operators. All texts are synthetic."""

import random
import re
import zlib
from collections import defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

import numpy as np
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import jobs
from tests.support import table

TextsById = dict[int, str | None]

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "kept",
    "count",
    "row",
    "fields",
    "digest",
    "edges",
    "ids",
    "start",
    "label",
    "grade",
    "a.b",
)


def create_documents_df(
    spark: SparkSession, texts: TextsById, num_partitions: int = 3
) -> DataFrame:
    return table(spark, "doc_id bigint, text string", texts.items()).repartition(
        num_partitions
    )


def create_dirty_documents_df(spark: SparkSession, texts: TextsById) -> DataFrame:
    """Create a documents DataFrame with a duplicate row, a duplicate ID, a null ID and conflicting column names."""
    min_id, max_id = min(texts), max(texts)
    rows = [
        *texts.items(),
        (min_id, texts[min_id]),
        (max_id, None),
        (None, texts[min_id]),
    ]
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        table(spark, "doc_id bigint, text string", rows)
        .withColumns(extra_columns)
        .repartition(3)
    )


def generate_random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(random.Random(rng.randrange(vocab_size)).choices("aeioustnrlé", k=5))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def edge_case_texts() -> TextsById:
    """Return null, empty, blank, very long, unusual and duplicate texts, keyed by IDs spanning the int64 range."""
    passage = generate_random_text(1, 60)
    texts = [
        passage,
        None,
        "",
        " \t\r\n",
        "word",
        "WORD",
        f"  {passage}\n",
        passage.replace(" ", " \x0b\x0c"),
        passage.replace(" ", "\xa0"),
        passage.upper(),
        f"{generate_random_text(2, 30)}\n{passage}\r\n\n{generate_random_text(3, 30)}",
        "It's 12345 ΟΔΟΣ İ é ́ 😀\x00\x1c 中文    \x85x 　 <|endoftext|> we'll  \n\n go ",
        "la " * 3000,
        "x" * 100_000,
        generate_random_text(4, 30_000),
        None,
        passage,
    ]
    return dict(
        zip([-(2**63), *range(-3, len(texts) - 5), 2**63 - 1], texts, strict=True)
    )


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_token_ids(
    texts: TextsById, path: str | None = None
) -> dict[int, list[int]]:
    tokenizer = tokenizers.Tokenizer.from_file(path or jobs.load_word_tokenizer().path)
    return {
        doc_id: [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            jobs.END_ID,
        ]
        for doc_id, text in texts.items()
    }


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(as_bytes(ids))


def reference_substring_dedup(
    texts: TextsById, window_size: int
) -> dict[int, list[str]]:
    seen_windows, retained_words = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = words_of(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen_windows:
                removed_positions.update(range(start, start + window_size))
            seen_windows.add(window)
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return retained_words


def reference_connected_components(nodes, edges) -> dict[int, int]:
    neighbors, root_by_node = defaultdict(set), {}
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in root_by_node:
                root_by_node[node] = root
                stack += neighbors[node]
    return root_by_node


def reference_near_duplicates(
    texts: TextsById, shingle_size: int, threshold: str
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        >= Fraction(threshold)
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in reference_connected_components(texts, edges).items()
    ]
