"""Small corpora for the tests. All texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rankweave.session import create_small_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id tag row kept score group n_words locator size key epoch _metadata a.b".split()
)


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words, ten per line."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )
    return "".join(
        word + " \n"[index % 10 == 9] for index, word in enumerate(words)
    ).rstrip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def corpus(spark, rows: list[tuple], n_parts: int = 3) -> DataFrame:
    """Build documents from ``(doc_id, text[, lang[, source]])``, adding ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    extra_cols = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return (
        create_small_dataframe(spark, padded_rows, SCHEMA)
        .repartition(n_parts)
        .select("*", *extra_cols)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in each column, empty or huge texts, extreme ids and duplicates."""
    return [
        (-(2**63), random_text(900, 70), "en", "web"),
        (9001, None, "en", "web"),
        (9002, "", None, "web"),
        (9003, " \t\n\v\f\r ", "en", None),
        (9004, "Größe 漢字 🙂\u00a0nbsp \x00 İ" * 12, None, None),
        (9005, random_text(901, 110_000), "en", "web"),
        (9006, "x" * 3000, "en", "web"),
        (9007, random_text(902, 80), "en", "web"),
        (9007, random_text(902, 80), "en", "web"),
        (9008, "spam " * 400, "en", "web"),
        (2**63 - 2, random_text(903, 60), "en", "web"),
        (None, random_text(903, 60), "en", "web"),
        (None, None, None, None),
    ]


def sort_by_doc_id(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def make_shingles(words: list[bytes], width: int = 5) -> set[tuple]:
    words = [word.lower() for word in words]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }
