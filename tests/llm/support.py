"""Helpers for generating small synthetic corpora and writing them to data directories."""

import random

from shelfpulse.llm.tables import SCHEMAS

# Syllables for each synthetic test language.
SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "ne", "sa", "ki", "no"],
    "gr": ["gr", "osch", "tz", "ung", "pf", "ächt", "br", "eil"],
    "ру": ["ро", "ду", "ши", "ля", "го", "вы", "жи", "мя"],
}


def generate_text(language, num_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def add_conflicting_columns(df, *column_names):
    """Add dummy columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in column_names))


def write_corpus(spark, output_dir, **tables):
    """Write the corpus tables as Parquet and return the directory. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def find_connected_components(node_ids, edges):
    """Map each node ID to the minimum ID in its connected component."""
    component_ids = {node: node for node in node_ids}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
