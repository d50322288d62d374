"""Test documents. All texts, words, insults and addresses here are synthetic."""

import random
from collections.abc import Sequence

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"
SYLLABLES = "ka lo mi re su ten dor vi pa nel is om ut ber".split()

# Column names that collide with the columns the operators add.
COLLIDING_COLUMNS = (
    "key row size order slice start block blocks bucket buckets score label count weight root node pivot digest "
    "n_words factors others reference taken shard items kept host page classes slots lang_pred findings own"
).split()
EDGE_CASE_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string, source string, n_chars bigint, {' int, '.join(COLLIDING_COLUMNS)} int"


class TextGenerator(random.Random):
    """Generates synthetic words with enough variety that long sequences never repeat by chance."""

    def words(self, count: int, syllables: Sequence[str] = SYLLABLES) -> list[str]:
        return [
            "".join(self.choices(syllables, k=self.randint(1, 3))) for _ in range(count)
        ]

    def text(self, count: int, syllables: Sequence[str] = SYLLABLES) -> str:
        return " ".join(self.words(count, syllables))

    def edited(self, words: Sequence[str], num_edits: int) -> list[str]:
        edited_words = list(words)
        for i in self.sample(range(len(words)), num_edits):
            edited_words[i] = f"x{self.randrange(10**6)}"
        return edited_words


def make_edge_case_documents() -> list[tuple]:
    """Return ``EDGE_CASE_SCHEMA`` rows covering nulls, empty and very long texts, ties and duplicate rows."""
    gen = TextGenerator(0)
    duplicate_row_text = gen.text(60)
    shared_text = gen.text(70)
    rows = [
        (1, None, "aa", "web", 5),
        (2, "", None, None, None),
        (3, " \t\n\x0b\x0c\r", "aa", "web", 6),
        *[(4, duplicate_row_text, "aa", "web", 1)] * 2,
        (5, gen.text(30_000), "aa", "books", 0),
        (6, "é" * 100_000, "bb", None, 0),
        (7, "İß ΟΔΟΣ 日本語 \U0001f600 a\0b no\xa0break", "bb", "", 0),
        (-8, shared_text, "aa", "web", 0),
        (2**63 - 1, shared_text, "aa", "books", 0),
        (None, shared_text, "aa", "web", 0),
        (None, None, None, None, None),
    ]
    return [(*row, *range(len(COLLIDING_COLUMNS))) for row in rows]
