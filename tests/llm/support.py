"""Shared helpers for building small test corpora."""

import random
from html.parser import HTMLParser

import pyarrow.parquet as pq

from linkloom.core.frames import create_local_df

TEXT_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def texts_table(spark, documents):
    return create_local_df(spark, documents, TEXT_SCHEMA)


def read_table_rows(data_dir, table, *columns):
    """Read the given columns of a Parquet table as a list of row tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def random_text(seed, n_words):
    """Generate deterministic synthetic text from random syllables."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra si to vu wé".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_conflicting_columns(df, *names):
    """Add extra columns that an operator must ignore, even if their names collide with its own."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "odd.name"))
    )


def component_min_labels(labels, edges):
    """Return the smallest non-null label in each node's connected component.

    ``edges`` holds pairs of indices into ``labels``.
    """
    components = [{node} for node in range(len(labels))]
    for left, right in edges:
        if components[left] is not components[right]:
            larger, smaller = sorted(
                (components[left], components[right]), key=len, reverse=True
            )
            larger |= smaller
            for node in smaller:
                components[node] = larger
    return [
        min({labels[node] for node in component} - {None}, default=None)
        for component in components
    ]


def write_table_dir(df, folder, table):
    """Write ``df`` as a Parquet table under ``folder`` and return the folder path."""
    df.write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


class VisibleTextParser(HTMLParser):
    """Extract a page's visible text with the standard library HTML parser."""

    def __init__(self, html):
        super().__init__()
        self.text, self._hidden = "", False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        self._hidden = tag in ("script", "style", "title")

    def handle_endtag(self, tag):
        self._hidden = False

    def handle_data(self, data):
        self.text += "" if self._hidden else data
