"""Small test corpora. All texts, pages and benchmark items are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from millrace.frames import local_frame

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """
    offset size start end first at count kept spans tokens words hash root group shard block digest fingerprint
    n_words n_bytes payload refers_to is_target score epoch rank _range
    """.split()


def generate_text(seed, n_words):
    """Generate random words mixed with English stop words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.2
            else "".join(rng.choices("bdgklmnprstaeiou", k=rng.randint(3, 8)))
        )
        for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_text_df(spark, texts, schema="doc_id long, text string"):
    """Build a multi-partition DataFrame from rows or an ID-to-text dict, adding columns to expose name collisions."""
    df = local_frame(spark, texts.items() if isinstance(texts, dict) else texts, schema)
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in _CONFLICTING_COLUMNS)
    ).repartition(3)


def edge_case_texts():
    shared_passage = generate_text("shared", 70)
    original = generate_text("original", 300)
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One",
        "two words",
        "123 456 !!!",
        "a\x00b \x1c c d e",
    ]
    texts += [
        "İSTANBUL ΟΔΟΣ Straße ﬁn é 😀 <|endoftext|> it's " * 9,
        "漢字かな交じり文" * 40,
        "x" * 70_000,
    ]
    texts += [
        "ha " * 900,
        "tick tock tack " * 200,
        "same line\n\n same line\nsame line\r\nsame line\n \n \n" + shared_passage,
    ]
    texts += [
        original,
        original,
        original.upper(),
        original.replace(" ", "\n"),
        original + " " + original,
    ]
    texts += [
        apply_random_edits(original, seed, n_edits)
        for seed, n_edits in enumerate([1, 3, 10, 16, 17, 18, 40])
    ]
    texts += [
        f"{generate_text(seed, seed % 90)} {shared_passage} {generate_text(-seed, 60)}"
        for seed in range(100, 130)
    ]
    texts += [
        generate_text("long", 60_000),
        generate_text("long", 30_000) + " " + generate_text("longer", 100),
        generate_text("clean", 200),
    ]
    return dict(enumerate(texts, start=-5)) | {
        2**63 - 1: original,
        -(2**63): shared_passage,
    }


def edge_case_tables():
    texts = edge_case_texts()
    sources = ["big", "big", None, "", "Zed", "émile", "😀", "￿"]
    languages = ["en", "en", None]
    urls = [None, "", "http://a.example/x y\r\nB: é"]
    html_bodies = [
        None,
        "",
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        "WARC/1.1\r\n\r\n" * 20,
        *texts.values(),
    ]
    return {
        "documents": [
            (doc_id, text, languages[doc_id % 3], sources[doc_id % 8], None)
            for doc_id, text in texts.items()
        ],
        "labels": [
            (doc_id, [1, 1, 1, 0, None][doc_id % 5]) for doc_id in range(-9, 40)
        ],
        "benchmark": [
            (1, generate_text("longer", 30)),
            (1, generate_text("longer", 30)),
            (2, None),
            (3, ""),
            (None, "Too short"),
        ],
        "pages": [
            (9 - index, urls[index % 3], html) for index, html in enumerate(html_bodies)
        ],
    }


def write_tables(output_dir, tables):
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns.items())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
