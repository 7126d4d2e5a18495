"""Synthetic text generators and reference implementations shared by the operator tests."""

import re

import pyarrow.parquet as pq

from claimcast.sources.tables import create_local_dataframe

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()


def generate_text(rng, num_words, syllables=SYLLABLES):
    """Generate random words from a vocabulary large enough to avoid accidental passage overlap."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(rng, text, num_replacements):
    """Return the text with `num_replacements` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def create_dataframe(spark, rows, schema=DOCS_SCHEMA):
    """Create a DataFrame with three partitions from local rows."""
    return create_local_dataframe(spark, rows, schema).repartition(3)


def read_table_rows(data_dir, table_name):
    """Read a Parquet table from `data_dir` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def tokenize_words(text):
    """Split text into lowercase alphanumeric tokens."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_connected_components(ids, has_edge):
    """Map each id to its degree and the minimum id in its component by comparing all pairs."""
    neighbours = {a: [b for b in ids if a != b and has_edge(a, b)] for a in ids}
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (vertex := stack.pop()) not in component_ids:
                component_ids[vertex] = root
                stack += neighbours[vertex]
    return {a: (len(neighbours[a]), component_ids[a]) for a in ids}
