"""Small sample documents for testing the corpus operators. All texts are synthetic."""

import os
import random
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "  two\twords\n",
    "É é İ ß ΟΔΟΣ é 😀😀 漢字かな no break wide　　gap next\x85line\x1cfile",
    "it's we'll I'M ''s 'd' x're 12'5 ' s\n'tis",
    "nul\x00byte <|endoftext|> a<|endoftext|><|startoftext|>b <s> </s>",
    "line\nline\n\nline\r\nline\n \n \n",
    "a a a a a a a a",
    "#1 <b>50% & more</b> | $3 **",
    "x" * 3000 + " " * 70 + "y",
]


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    """Generate random text from synthetic words mixed with English stop words."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu".split()

    def generate_word() -> str:
        if rng.random() < 0.2:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(
            syllables[int(digit)] for digit in str(rng.randrange(vocabulary))
        )

    return " ".join(generate_word() for _ in range(words))


def split_words(text: str | None, lower: bool = True) -> list[str]:
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def make_edge_case_rows(*extra_texts: str) -> list[tuple[int | None, str | None]]:
    """Build rows from the edge-case texts and `extra_texts`, plus a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *extra_texts]))
    return [
        *rows,
        rows[-1],
        (3, "another text under a used id"),
        (None, "a text without an id"),
    ]


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Build a documents DataFrame with up to three partitions, setting each extra column to the literal `own`."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return docs.withColumns({name: lit("own") for name in extra_columns})


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
