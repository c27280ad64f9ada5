"""Synthetic test documents: nulls, blanks, duplicates, Unicode edge cases and very long texts."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": {
        "doc_id": "i8",
        "text": "str",
        "lang": "str",
        "source": "str",
        "n_chars": "i8",
    },
    "labels": {"doc_id": "i8", "quality": "i4", "toxic": "i4"},
    "benchmark": {"item_id": "i8", "text": "str"},
    "pages": {"page_id": "i8", "url": "str"},
    "blocklist": {"entry": "str"},
}
SYLLABLES = {
    "aa": "ka lo mi ne ru sa ti vo".split(),
    "bb": "sch ung öch tz ein pf är ge".split(),
}
# Output and intermediate column names used by the operators.
CLASHING_NAMES = """
    score lang_pred toxic toxic_probability spam ids decoded n_tokens lossless kept n_words words
    fingerprint component_id place key found sketch item_id contaminated shard slot block first
    host path rule verdict listed row part rest count tokens lot seat
""".split()


def generate_text(seed, num_words, lang="aa"):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    *(
        None,
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c",
        "a",
        "A b",
        "12 34 !?",
        "▁",
        " ▁ a▁▁b  ",
        "<s> </s>",
    ),
    "ÀB İı ΣΑΣ ß x y\x1cz\x85w \x00 nul",
    "漢字かな交じり文 🙂🙃 \U0010fffd é �",
    "#*$%&|<> same\nsame\n\n \nsame\nsame\r\n#*$%&|<> same",
    " ".join(["echo"] * 8),
    " ".join(["echo"] * 9),
    f"{generate_text(1, 10)} gap {generate_text(1, 9)} {generate_text(2, 30)} {generate_text(1, 8)}",
    " " * 700 + "x" + "ab" * 20_000,
    generate_text(3, 40_000),
    *[generate_text(4, 50, "bb")] * 3,
]
EDGE_CASE_DOCS = [
    (index - 2, text, ("aa", "bb", None)[index % 3], ("web", None)[index % 2], None)
    for index, text in enumerate(EDGE_CASE_TEXTS)
]
# Add two rows with null ids and one duplicate row.
EDGE_CASE_DOCS += [
    (None, generate_text(5, 30), "aa", "web", 1),
    (None, None, None, None, None),
    EDGE_CASE_DOCS[-1],
]


def make_arrow_table(name, rows):
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_documents(spark, texts):
    return table(spark, "documents", enumerate(texts))


def with_clashing_columns(df):
    return df.withColumns({name: lit("mine") for name in [*CLASHING_NAMES, "a.b c"]})


def make_edge_case_documents(spark):
    return with_clashing_columns(table(spark, "documents", EDGE_CASE_DOCS))


def assert_other_columns_preserved(result, *output_columns):
    """Assert each clashing column appears once and is unchanged unless in ``output_columns``."""
    passthrough_columns = [
        name for name in [*CLASHING_NAMES, "a.b c"] if name not in output_columns
    ]
    assert len(result.columns) == len(set(result.columns))
    assert set(
        result.select(*[f"`{name}`" for name in passthrough_columns]).first()
    ) == {"mine"}


def write_corpus(data_dir, **tables):
    for name in ("documents", "labels", "benchmark", "pages"):
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
