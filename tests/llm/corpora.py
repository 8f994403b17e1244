"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "two words",
    "It's  CAFÉ time,\r\n\r\n  'twas 1234 o'clock ",
    "ΟΔΟΣ İstanbul e\u0301 \u0301x \ufeffmark",
    "漢字だけの文章。\u3000次の文\u00a0 nbsp \u2003 em \x85 next \x1c sep",
    "🙂🙂 emoji \x00 nul",
    "a <|endoftext|>b  <|endoftext|> c <|startoftext|>",
    "x" * 5000,
    "again and " * 3000,
]


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text by sampling synthetic words uniformly from a fixed vocabulary."""
    syllables = "ba de fi go ku la mé ni po ru sa tü ve wo xi yo za".split()

    def build_word(word_id: int) -> str:
        return "".join(syllables[word_id // 17**position % 17] for position in range(3))

    return " ".join(build_word(rng.randrange(vocabulary)) for _ in range(num_words))


def table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def load_texts_by_id(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in table_rows(data_dir, "documents")
    }


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
