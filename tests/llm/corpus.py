"""Small synthetic corpora and Python reference implementations for checking Spark results."""

import hashlib
import os
import random
import re
import string
import struct
import zlib
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

SCHEMAS = {
    "documents": pa.schema(
        dict(
            doc_id="int64",
            text="string",
            lang="string",
            source="string",
            n_chars="int64",
        )
    ),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document key row size node root part shard slot words lines votes kept quality "
    "clean ids start "
    "tie queue head capture payload hash findings n_words segment _range _salt"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random words; texts with different seeds share no passages."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(random_words))


def replace_words(text: str, positions, prefix: str = "x") -> str:
    """Replace the words at the given positions with numbered placeholders."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def ids_crc32(ids: list[int]) -> int:
    return zlib.crc32(pack_ids(ids))


@cache
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))


def encode_text(file: str, text: str | None, eos_id: int) -> list[int]:
    return [*_tokenizer(file).encode(text or "", add_special_tokens=False).ids, eos_id]


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "web"
) -> dict:
    return dict(
        doc_id=doc_id,
        text=text,
        lang="en",
        source=source,
        n_chars=text and len(text) or 0,
    )


def make_documents(texts) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def table(spark, rows: list[dict], name: str = "documents"):
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[name]))


def write_corpus(
    output_dir: Path, extra_columns: list[str] = (), **tables: list[dict]
) -> str:
    """Write all three tables, empty if omitted. Each extra column is filled with its own name."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        for column in extra_columns:
            arrow_table = arrow_table.append_column(
                column, pa.array([column] * len(arrow_table), pa.string())
            )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


BENCHMARK_TEXT = generate_text(900, 30)
LONG_TEXT = f"{generate_text(1, 60_000)} {BENCHMARK_TEXT} All rights reserved."
EDGE_CASE_BENCHMARK = [
    dict(item_id=item_id, text=text)
    for item_id, text in [
        (9, BENCHMARK_TEXT),
        (9, BENCHMARK_TEXT),
        (10, BENCHMARK_TEXT.upper()),
        (11, "Tiny, item!"),
        (None, "nameless item here"),
        (12, None),
        (13, " ... "),
    ]
]
# The credentials in these texts are fake.
EDGE_CASE_DOCUMENTS = [
    make_document(1, None, None),
    make_document(2, ""),
    make_document(3, " \n\t\n"),
    make_document(4, "!!! ???"),
    make_document(5, "tiny item"),
    make_document(
        6, "İß ΟΔΟΣ naïve 中文 😀 é \x00 it's <|endoftext|>  a nameless item here\r\n"
    ),
    make_document(7, LONG_TEXT),
    make_document(8, replace_words(LONG_TEXT, {5, 30_000})),
    make_document(-(2**63), generate_text(2, 80)),
    make_document(2**63 - 1, generate_text(2, 80), "books"),
    *[make_document(20, generate_text(3, 60))] * 3,
    make_document(21, generate_text(4, 50)),
    make_document(21, f"{generate_text(5, 50)} {BENCHMARK_TEXT}"),
    make_document(None, generate_text(6, 40), None),
    make_document(None, f"{BENCHMARK_TEXT} {generate_text(7, 40)}"),
    make_document(
        30, f'{generate_text(8, 40)} 😀 Token = "{"ab12" * 10}" CC-BY cc by by', "books"
    ),
    make_document(
        31, "same line here\nsame line here\n\n \n \nsame line here \n" + "go on " * 30
    ),
    {"doc_id": 32, "text": generate_text(9, 25)},
]
_PAGE_TEMPLATE = (
    "<nav><a href='/'>Home</a></nav><article><h1>Tïtle</h1><p>{}</p></article>"
)
EDGE_CASE_PAGES = [
    dict(page_id=page_id, url=url, html=html)
    for page_id, url, html in [
        (5, "http://a.example/", None),
        (4, None, ""),
        (3, "", " "),
        (
            9,
            "https://www.A.example:443/x/?b=2&a=1#top",
            _PAGE_TEMPLATE.format("One 😀."),
        ),
        (7, "http://a.example/x?a=1&b=2", _PAGE_TEMPLATE.format("One 😀.")),
        (7, "http://a.example/x?a=1&b=2", _PAGE_TEMPLATE.format("One 😀.")),
        (None, "http://[broken/ü \r\nWARC-Type: x", _PAGE_TEMPLATE.format("One 😀.")),
        (None, "http://b.example", _PAGE_TEMPLATE.format("Two.\r\n\r\nWARC/1.1\r\n")),
        (0, "http://b.example", _PAGE_TEMPLATE.format(LONG_TEXT)),
        (11, "http://b.example", _PAGE_TEMPLATE.format(LONG_TEXT)),
    ]
]
