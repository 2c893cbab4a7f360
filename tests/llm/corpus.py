"""Helpers for building small test corpora of synthetic text in two invented languages."""

import random

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsift.runtime import create_local_dataframe

DOCUMENT_COLUMNS = "doc_id long, text string, lang string"
SYLLABLES = {
    "north": "sk ar th un kv eld org ist".split(),
    "south": "ma li ño pe zu bía co fi".split(),
}
COMMON_WORDS = {"north": "og at en er til".split(), "south": "la de y mi po".split()}

# Inputs every operator must handle: null, empty, whitespace-only, single-character, non-BMP and very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\ufeff😀 \x00é",
    "w" * 70_000,
    "ab " * 30_000,
]


def generate_text(seed, n_words, lang="north"):
    """Generate seeded random text in which about a third of the words are the language's common words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.35:
            return rng.choice(COMMON_WORDS[lang])
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(n_words))


def table(spark, rows, schema_ddl):
    """Create a DataFrame from tuples, filling missing trailing values with null."""
    schema = StructType.fromDDL(schema_ddl)
    return create_local_dataframe(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def make_documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), DOCUMENT_COLUMNS)


def with_conflicting_columns(df, *names):
    """Add null columns whose names collide with columns that an operator creates."""
    return df.select("*", *(F.lit(None).cast("string").alias(name) for name in names))


def find_reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
