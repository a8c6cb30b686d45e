"""Synthetic text samples for the tests."""

import random

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka lo mi nu pe ta ri so".split(),
    "bb": "sch ung ber eit ach ött zw ig".split(),
    "cc": "ра зо ви ну ще ты ли ко".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "\x00",
    "12 + 3 = 15!",
    "İstanbul ÉCOLE Straße",
    "no break wide\u0085next\x1cfile",
    "日本語 🌱 é नमस्ते",
    " edges ",
]


def generate_text(seed: int, num_words: int = 60, lang: str = "aa") -> str:
    """Generate reproducible random text in a synthetic language."""
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
