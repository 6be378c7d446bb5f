"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random

import pyarrow as pa

from tests.support import append_parquet_file, make_arrow_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th the ing wh sh ed ly and ou ea".split(),
    "de": "sch ein ich ung ver ß ä keit pf tz".split(),
    "fr": "eau é è oi que ç eux ment ai elle".split(),
}
# Extra input columns whose names collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row key size count score position fingerprint component_id parent pieces group block spans "
    "before draw target schedule identity time held_out kept part cost token_ids chunks a.b"
).split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 34 !?",
    "one",
    "Two Words",
    "  padded   with\tall\x0bkinds\x0cof\r\nspace ",
    "no\u00a0break\u2003here\x1cor\x85here",
    "İSTANBUL ΟΔΟΣ e\u0301 \u0301x 😀😀 𝒜𝒷 日本語のテキスト",
    "<|endoftext|> it's<|startoftext|>I'LL 'em\x00 \ufeff",
    "again " * 300,
    "x" * 3000,
)


def words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    syllables = SYLLABLES[lang]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    return " ".join(words(random.Random(seed), n_words, lang))


def make_edge_case_documents() -> list[tuple]:
    """Build rows with clean text, exact and near duplicates, shared passages, PII and edge cases."""
    rng = random.Random(1)
    languages = [*SYLLABLES] * 20
    texts = [
        (generate_text(n, rng.randint(40, 500), lang), lang)
        for n, lang in enumerate(languages)
    ]
    long_text = generate_text(100, 9000)
    shared_passage = generate_text(101, 70)
    texts += [
        (long_text, "en"),
        (long_text, "en"),
        (long_text.replace(" the ", " The ", 3) + " more", None),
    ]
    texts += [
        (
            f"{generate_text(200 + n, 5 * n)} {shared_passage}\n{generate_text(300 + n, 30)}",
            "en",
        )
        for n in range(9)
    ]
    pii_text = "mail ann@example.com, call +1 (555) 010-9999, card 4111 1111 1111 1111 at 192.0.2.1"
    texts += [(f"{generate_text(400, 80)} {pii_text} {generate_text(401, 80)}", "en")]
    texts += [(text, lang) for text in EDGE_CASE_TEXTS for lang in ("en", None)]
    doc_ids = rng.sample(range(-50, 500), len(texts) - 1) + [2**62]
    sources = ["web"] * 4 + ["Books", "news", "éditions", "", None]
    return [
        (doc_id, text, lang, rng.choice(sources), None if text is None else len(text))
        for doc_id, (text, lang) in zip(doc_ids, texts, strict=True)
    ]


def write_table(tables_dir, name: str, table: pa.Table) -> str:
    """Write a table as two Parquet files and return the tables directory."""
    append_parquet_file(tables_dir, name, table[: len(table) // 2])
    append_parquet_file(tables_dir, name, table[len(table) // 2 :])
    return str(tables_dir)


def write_documents(tables_dir, rows: list[tuple]) -> str:
    return write_table(
        tables_dir, "documents", make_arrow_table(DOCUMENTS_SCHEMA, rows)
    )
